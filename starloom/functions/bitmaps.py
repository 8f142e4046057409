"""SQL expressions for bitmaps of integer ids, stored as one indexed 64-bit word per row."""

from __future__ import annotations

# Broadcast size limit for a bitmap, and the estimated size of each word and value.
MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_WORD = 96
BYTES_PER_VALUE = 8


def word_index_sql(key: str) -> str:
    """Return SQL for the index of the word that contains an id."""
    return f"shiftright(bigint({key}), 6)"


def word_bits_agg_sql(key: str) -> str:
    """Return SQL that aggregates the ids of one word into a bitmask."""
    return f"bit_or(shiftleft(1L, int({key} & 63)))"


def has_bit_sql(bits: str, key: str) -> str:
    """Return SQL that tests whether an id's bit is set in its word, ``bits``."""
    return f"getbit({bits}, int({key} & 63)) = 1"


def bit_rank_sql(bits: str, key: str) -> str:
    """Return SQL that counts the set bits below an id's position in its word, ``bits``."""
    return f"bit_count({bits} & ~shiftleft(-1L, int({key} & 63)))"


def fits_broadcast(words: int, num_values: int = 0) -> bool:
    """Return whether a bitmap's words and associated values fit within the broadcast limit."""
    return words * BYTES_PER_WORD + num_values * BYTES_PER_VALUE <= MAX_BROADCAST_BYTES
