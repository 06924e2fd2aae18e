"""A table of bits that tells which keys are in a set, with a size that does not depend on the set.

It is small enough to send to every executor, so a wide table can be filtered by the keys of
another one where it is read, without a shuffle.  A key may share its bit with one of
the set and pass by chance; an exact join on what is left takes those out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB
_CHUNK = 1 << 15  # bits in one collected row


def bit_of(key: Column) -> Column:
    """The bit of an integer key; neighbouring keys have neighbouring bits."""
    return key.cast("long").bitwiseXOR(F.shiftrightunsigned(key.cast("long"), 27)).bitwiseAND(BITS - 1)


def bit_table(df: DataFrame, key: str) -> dict[int, bytes]:
    """The parts of the table in which a bit is set, by number."""
    bits = df.select(bit_of(F.col(key)).alias("bit")).where(F.col("bit").isNotNull())
    parts = bits.groupBy(F.floor(F.col("bit") / _CHUNK).alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % _CHUNK).alias("bits"))
    return {row["part"]: bytes(row["bits"]) for row in parts.collect()}  # at most BITS / _CHUNK rows


def is_set(table: dict[int, bytes], bits: np.ndarray) -> np.ndarray:
    """Whether each of ``bits`` is set."""
    found = np.zeros(len(bits), bool)
    parts = bits // _CHUNK
    for part in set(parts.tolist()) & table.keys():
        here = parts == part
        inside = bits[here] % _CHUNK
        found[here] = (np.frombuffer(table[part], np.uint8)[inside >> 3] >> (inside & 7)) & 1 > 0
    return found
