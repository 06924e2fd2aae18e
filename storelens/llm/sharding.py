"""Deal records to weighted shards by rendezvous hashing of their keys.

Every shard draws a number from the key's hash, stretched by the shard's
weight, and the highest draw takes the record. The draws of one shard do not
depend on the others: a new shard only takes records to itself, in proportion
to its weight, and a removed shard's records spread over the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import numbered, saved


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a record with this key; records with a null key share one shard.

    A shard of weight 0 gets nothing. Weights must not be negative, and one must be above 0.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be above 0")

    def draw(shard: int) -> Column:
        # 53 bits of the hash as a number strictly between 0 and 1
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.lit(-float(weights[shard])) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(shard) for shard, weight in enumerate(weights) if weight > 0]
    best = draws[0] if len(draws) == 1 else F.greatest(*draws)
    return best["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text",
                    next_weight: float | None = None) -> DataFrame:
    """The shard and the place in it of every document.

    Returns ``key``, ``size`` (UTF-8 bytes of the text, null counts as none, plus
    8 for the key), ``text_crc32``, ``shard``, ``slot`` (from 0 without gaps in
    each shard) and ``grown_shard``: the shard if one more shard of
    ``next_weight`` (the mean weight by default) is added. Equal rows each get
    their own slot; an empty table gives an empty result.
    """
    body = F.coalesce(F.encode(F.col(text).cast("string"), "UTF-8"), F.lit("").cast("binary"))
    more = [*weights, sum(weights) / len(weights) if next_weight is None else next_weight]
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        shard_of(F.col(key), weights).alias("shard"),
        shard_of(F.col(key), more).alias("grown_shard"),
    )
    slots = numbered(saved(rows), "shard", ["key", "text_crc32"], "slot")
    return slots.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")
