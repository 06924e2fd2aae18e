"""Pack token sequences into padded batches with little padding.

Sequences are padded to the upper length of their bucket. The bucket borders
come from the histogram of all sequence lengths: dynamic programming finds the
borders with the least padding in total. Inside each bucket, batches are filled
up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import numbered, saved


def token_count(text: Column) -> Column:
    """Words and single punctuation marks of a text, and one end token."""
    pieces = r"[\p{L}\p{M}\p{N}]++|[^\s\p{L}\p{M}\p{N}]"
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(pieces)) + 1


def best_borders(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding in total.

    ``lengths`` must be distinct and ascending. With ``best[j]`` the least padding
    of the first j lengths, one more bucket that ends at length j and begins after
    length i costs ``best[i]`` plus the padding of what lies between.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(lengths * counts, dtype=np.float64)])
    best = np.concatenate([[0.0], np.full(n, np.inf)])
    choices = []
    for _ in range(min(buckets, n)):
        following, choice = best.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            cost = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            i = int(np.argmin(cost))
            if cost[i] < following[j]:
                following[j], choice[j] = cost[i], i
        choices.append(choice)
        best = following
    borders, j = [], n
    for choice in reversed(choices):
        if choice[j] >= 0:
            borders.append(int(lengths[j - 1]))
            j = int(choice[j])
    return borders[::-1]


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", length: Column | None = None,
                   max_length: int = 4096, buckets: int = 16, batch_tokens: int = 65536) -> DataFrame:
    """The batch and the place in it of every document, or part of a long document.

    ``length`` counts a document's tokens, at least 1 (default: ``token_count``).
    Documents longer than ``max_length`` are cut into parts of that length, so the
    histogram has at most ``max_length`` entries. Returns ``key``, ``part`` and
    ``first_token`` (both from 0), ``n_tokens``, ``bucket_length`` (to pad to),
    ``batch`` (from 0 in each bucket), ``row`` (in the batch) and ``padding``.
    A null or empty text has its end token only; equal rows are packed separately.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must hold at least one sequence of max_length tokens")
    total = F.greatest((token_count(F.col(text)) if length is None else length).cast("long"), F.lit(1))
    parts = (
        docs.select(F.col(key).alias("key"), total.alias("total"))
        .select("key", "total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / max_length))).alias("part"))
        .select("key", "part", (F.col("part") * max_length).alias("first_token"),
                F.least(F.col("total") - F.col("part") * max_length, F.lit(max_length)).cast("int").alias("n_tokens"))
    )
    parts = saved(parts)
    histogram = parts.groupBy("n_tokens").count().orderBy("n_tokens").collect()  # at most max_length rows
    borders = best_borders(np.array([r["n_tokens"] for r in histogram], np.int64),
                           np.array([r["count"] for r in histogram], np.int64), buckets)
    upper = F.lit(max_length)
    for border in reversed(borders):
        upper = F.when(F.col("n_tokens") <= border, border).otherwise(upper)
    rows = numbered(parts.withColumn("bucket_length", upper), "bucket_length", ["key", "part"], "place")
    capacity = F.floor(F.lit(batch_tokens) / F.col("bucket_length"))
    return rows.select(
        F.col("key").alias(key), "part", "first_token", "n_tokens", "bucket_length",
        F.floor(F.col("place") / capacity).alias("batch"),
        (F.col("place") % capacity).cast("int").alias("row"),
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
    )
