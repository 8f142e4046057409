"""Business analytics queries over a ``Star``.

Facts are pre-aggregated by key before dimension lookups, so a hot key such as a best-selling
product or a large customer is reduced to one row and does not skew the join.
"""
