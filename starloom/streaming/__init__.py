"""Structured Streaming jobs that update tables incrementally as source files arrive.

Rows can be redelivered or arrive arbitrarily late, so no watermark could safely evict state.
State is therefore kept in the stored tables, where scans benefit from data skipping and adaptive
query execution handles skewed keys. Each micro-batch ends in a single commit, and replaying a
batch after a restart is idempotent.
"""
