"""Find phrases of two or three words that come together more often than chance, per language.

The counts come as stripes: each prefix of one or two words has a counter of the words
that follow it. A task builds the stripes of its own texts; stripes of the same prefix are
then merged by adding up their counters. A merged stripe gives at once how often the
prefix comes (the sum of its counter), the longer phrases that begin with it (the
entries) and the most frequent of them (the largest entry).

Stripes of two-word prefixes are built only where both word pairs of a phrase are frequent
enough, told by a bit table of fixed size: nothing frequent is lost, and pairs let through
by chance fall out when they are counted. The stripe of a prefix that is on a large share of
all places, such as a very common word, is cut into slices by the next word, so no task has
to merge it alone.

Words are told apart by 64-bit hashes of language and word; only words of phrases found in
the end are looked up as text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.batches import gather, saved
from storelens.llm.words import KINDS, LETTER, MARK, SPACE, mix, words_of

_END = 0  # follows the last word of a piece
_BITS = 1 << 26  # of a table of frequent phrases, 8 MB
_CHUNK = 1 << 15  # bits of it in one row
_SLICES = 64
_HOT_SHARE = 1 / 4096  # prefixes on a larger share of all places have their stripes cut
_BLOCK_WORDS = 1_000_000  # whose stripes are built together

_KINDS = np.full_like(KINDS, LETTER)  # words end at spaces and tabs only; the marks end a piece
_KINDS[[0x20, 0x09]] = SPACE
_KINDS[[*b".,;:!?\n\v\f\r"]] = MARK


class _Tokens:
    """The words of a block of texts as numbers, and whether the next word follows in the same piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array) -> None:
        self.words = words_of(texts, lower=True, marks=False, kinds_of=_KINDS)
        coded = langs.dictionary_encode()
        self.names = coded.dictionary
        seeds = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in self.names.to_pylist()], np.uint64)
        text_of = self.words.text_of
        self.lang = coded.indices.to_numpy()[text_of]
        self.seeds = seeds.view(np.int64)
        self.ids = mix(self.words.hashes() ^ seeds[self.lang]).view(np.int64)
        breaks = np.concatenate([[0], np.cumsum(_KINDS[self.words.data] == MARK)])
        self.joined = np.zeros(len(self.ids), bool)
        self.joined[:-1] = (breaks[self.words.starts[1:]] == breaks[self.words.ends[:-1]]) & (text_of[1:] == text_of[:-1])


def _bit_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of a word pair in a table; ``_bit_column`` is the same for Spark columns."""
    return ((first.view(np.uint64) ^ (second.view(np.uint64) >> np.uint64(20))) & np.uint64(_BITS - 1)).astype(np.int64)


def _bit_column(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(F.shiftrightunsigned(second, 20)).bitwiseAND(_BITS - 1)


def _bit_table(bits: DataFrame) -> np.ndarray:
    """The table with every ``bit`` of the rows set; its size does not depend on their number."""
    chunks = bits.groupBy(F.floor(F.col("bit") / _CHUNK).alias("chunk")).agg(
        F.bitmap_construct_agg(F.col("bit") % _CHUNK).alias("bits")).toArrow()
    table = np.zeros((_BITS // _CHUNK, _CHUNK // 8), np.uint8)
    for chunk, held in zip(chunks["chunk"].to_pylist(), chunks["bits"].to_pylist()):
        table[chunk] = np.frombuffer(held, np.uint8)
    return table.ravel()


def _is_set(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 > 0


def _in_blocks(docs: DataFrame, schema: str, collect: Callable[[_Tokens], tuple[np.ndarray, ...]],
               combine: Callable[..., pa.RecordBatch]) -> DataFrame:
    """What ``combine`` makes of the arrays that ``collect`` takes from many texts together."""

    def run(blocks: Iterator[tuple[pa.Array, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for texts, rows in blocks:
            held.append(collect(_Tokens(texts, rows.column(0))))
            if sum(len(arrays[0]) for arrays in held) >= _BLOCK_WORDS:
                yield combine(*map(np.concatenate, zip(*held)))
                held = []
        if held:
            yield combine(*map(np.concatenate, zip(*held)))

    return gather(docs, ["lang"], schema, run)


def _pair_id(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first.view(np.uint64)) ^ second.view(np.uint64)).view(np.int64)


def _language_sizes(docs: DataFrame) -> DataFrame:
    """How many words each language has: ``lang``, its hash ``seed``, and ``n``."""

    def run(blocks: Iterator[tuple[pa.Array, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
        for texts, rows in blocks:
            tokens = _Tokens(texts, rows.column(0))
            counts = np.bincount(tokens.lang, minlength=len(tokens.names))
            yield pa.RecordBatch.from_arrays([tokens.names, pa.array(tokens.seeds), pa.array(counts)], ["lang", "seed", "n"])

    return gather(docs, ["lang"], "lang string, seed long, n long", run).groupBy("lang", "seed").agg(F.sum("n").alias("n"))


def _hot_prefixes(docs: DataFrame, words: int) -> np.ndarray:
    """All words and word pairs on more than ``_HOT_SHARE`` of all places, and at most twice as many others.

    Such a prefix has half that share at least in some blocks, and those blocks hold half
    of its places, so rarer ones need not be counted.
    """

    def collect(tokens: _Tokens) -> tuple[np.ndarray, ...]:
        return tokens.ids, _pair_id(tokens.ids, np.roll(tokens.ids, -1))

    def combine(ids: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
        keys, n = map(np.concatenate, zip(*(np.unique(k, return_counts=True) for k in (ids, pairs))))
        often = n >= len(ids) * _HOT_SHARE / 2
        return pa.RecordBatch.from_arrays([pa.array(keys[often]), pa.array(n[often])], ["key", "n"])

    counts = _in_blocks(docs, "key long, n long", collect, combine).groupBy("key").agg(F.sum("n").alias("n"))
    return np.sort(counts.filter(F.col("n") >= words * _HOT_SHARE / 2).select("key").toArrow()["key"].to_numpy())


def _merged_stripes(docs: DataFrame, hot: np.ndarray, least: int, frequent_pairs: np.ndarray | None = None) -> DataFrame:
    """The stripes of all one-word prefixes, or of two-word prefixes if ``frequent_pairs`` is given.

    Columns ``seed`` (the hash of the language), ``first`` and ``second`` (the prefix; ``second`` is 0 for one word), ``slice``,
    ``total`` (the sum of the counter), ``longest`` (its largest entry) and ``longer`` (the
    next words that came ``least`` times or more, and how often).
    """
    shared = docs.sparkSession.sparkContext.broadcast((hot, frequent_pairs))

    def collect(tokens: _Tokens) -> tuple[np.ndarray, ...]:
        ids, joined, pairs = tokens.ids, tokens.joined, shared.value[1]
        following = np.where(joined, np.roll(ids, -1), _END)
        if pairs is None:
            return tokens.seeds[tokens.lang], ids, np.zeros_like(ids), following
        good = joined & _is_set(pairs, _bit_of(ids, following))
        at = np.flatnonzero(good[:-1] & good[1:])
        return tokens.seeds[tokens.lang[at]], ids[at], ids[at + 1], ids[at + 2]

    def combine(seed: np.ndarray, first: np.ndarray, second: np.ndarray, following: np.ndarray) -> pa.RecordBatch:
        prefix = _pair_id(first, second) if pairs_given else first
        cut = np.isin(prefix, shared.value[0])
        slices = np.where(cut, following & (_SLICES - 1), -1)
        order = np.lexsort((following, slices, second, first)) if len(first) else np.zeros(0, np.int64)
        columns = [column[order] for column in (first, second, slices, following)]
        new = np.ones(len(order), bool)  # whether a prefix or slice begins here
        new[1:] = False
        for column in columns[:3]:
            new[1:] |= column[1:] != column[:-1]
        groups = np.flatnonzero(new)
        new[1:] |= columns[3][1:] != columns[3][:-1]
        entries = np.flatnonzero(new)
        borders = pa.array(np.searchsorted(entries, np.append(groups, len(order))).astype(np.int32))
        counts = np.diff(np.append(entries, len(order))).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.array(seed[order[groups]]), *(pa.array(column[groups]) for column in columns[:3]),
            pa.ListArray.from_arrays(borders, pa.array(columns[3][entries])), pa.ListArray.from_arrays(borders, pa.array(counts)),
        ], ["seed", "first", "second", "slice", "next", "n"])

    pairs_given = frequent_pairs is not None
    stripes = _in_blocks(docs, "seed long, first long, second long, slice long, next array<long>, n array<int>", collect, combine)
    prefix = ["seed", "first", "second", "slice"]
    entries = stripes.repartition(*prefix).select(*prefix, F.inline(F.arrays_zip("next", "n")))
    sums = entries.groupBy(*prefix, "next").agg(F.sum("n").alias("n"))
    follows = F.col("next") != _END
    return saved(sums.groupBy(*prefix).agg(
        F.sum("n").alias("total"), F.max(F.when(follows, F.col("n"))).alias("longest"),
        F.collect_list(F.when(follows & (F.col("n") >= least), F.struct("next", "n"))).alias("longer"),
    ).filter((F.col("total") >= least) | (F.col("slice") >= 0)))


def _spellings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``id`` and ``word`` of the words in a bit table, and of some others."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(blocks: Iterator[tuple[pa.Array, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.int64)
        for texts, rows in blocks:
            tokens = _Tokens(texts, rows.column(0))
            ids, example = np.unique(tokens.ids, return_index=True)
            new = _is_set(shared.value, _bit_of(ids, np.zeros_like(ids))) & ~np.isin(ids, known, assume_unique=True)
            ids, example = ids[new], example[new]
            known = np.union1d(known, ids) if len(known) < _BLOCK_WORDS else ids
            words = [tokens.words.text(tokens.words.starts[i], tokens.words.ends[i]) for i in example]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(words, pa.string())], ["id", "word"])

    return gather(docs, ["lang"], "id long, word string", run).groupBy("id").agg(F.first("word").alias("word"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))`` without rounding in between."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _strongest(phrases: DataFrame, limit: int) -> DataFrame:
    """The phrases of each language down to the level of score that holds the last of the first ``limit``.

    Phrases are counted by level, a sixteenth of a doubling of the score, so no task orders
    all phrases of a language.
    """
    phrases = phrases.withColumn("level", F.floor(16 * F.log2(F.col("score") + 1)))
    higher = Window.partitionBy("seed").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    levels = phrases.groupBy("seed", "level").count().withColumn("before", F.coalesce(F.sum("count").over(higher), F.lit(0)))
    return phrases.join(levels.filter(F.col("before") < limit).select("seed", "level"), ["seed", "level"]).drop("level")


def find_collocations(docs: DataFrame, least: int = 10, limit: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The first ``limit`` phrases of every language, the strongest ties first.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces
    and tabs, with A to Z in lower case. A phrase has two or three words of one piece and
    comes ``least`` times or more (``a``). Cut in two, its parts come ``l`` and ``r`` times,
    and ``score`` is a million times ``a * a / (l * r)``, rounded down, for the cut where it
    is lowest, the first of equal ones. A phrase goes if a longer one that holds it comes
    half as often or more.

    Returns ``lang``, ``rank`` (from 1, by score, ``a`` and phrase), ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``. Documents without a language count as
    ``und``; null and empty texts have no words; repeated rows count again. An empty table
    gives an empty one.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    sizes = saved(_language_sizes(docs))
    hot = _hot_prefixes(docs, sizes.agg(F.sum("n")).first()[0] or 0)

    after_one = _merged_stripes(docs, hot, least)
    words = after_one.groupBy("seed", "first").agg(F.sum("total").alias("f")).filter(F.col("f") >= least)
    pairs = after_one.select("first", F.inline("longer")).select("first", F.col("next").alias("second"), F.col("n").alias("a"))
    frequent = _bit_table(pairs.select(_bit_column(F.col("first"), F.col("second")).alias("bit")))
    after_two = _merged_stripes(docs, hot, least, frequent)
    triples = after_two.select("first", "second", F.inline("longer")).select(
        "first", "second", F.col("next").alias("third"), F.col("n").alias("a"))

    count = lambda key, into, *more: words.select(F.col("first").alias(key), F.col("f").alias(into), *more)
    longest = after_two.select("first", "second", "longest").union(triples.select("second", "third", "a"))
    longest = longest.groupBy("first", "second").agg(F.max("longest").alias("longest"))
    two = (
        pairs.join(longest.filter(F.col("longest") >= least), ["first", "second"], "left")
        .filter(F.coalesce(100 * F.col("longest") < 50 * F.col("a"), F.lit(True)))
        .join(count("first", "l", "seed"), "first").join(count("second", "r"), "second")
        .select("seed", "first", "second", F.lit(None).cast("long").alias("third"), "a", "l", "r",
                _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))
    )
    part = lambda first, second, into: pairs.select(F.col("first").alias(first), F.col("second").alias(second), F.col("a").alias(into))
    three = (
        triples.join(count("first", "l1", "seed"), "first").join(part("second", "third", "r1"), ["second", "third"])
        .join(part("first", "second", "l2"), ["first", "second"]).join(count("third", "r2"), "third")
        .withColumn("s1", _score(F.col("a"), F.col("l1"), F.col("r1")))
        .withColumn("s2", _score(F.col("a"), F.col("l2"), F.col("r2")))
    )
    cut = lambda one, two: F.when(F.col("s1") <= F.col("s2"), F.col(one)).otherwise(F.col(two))
    phrases = two.unionByName(three.select(
        "seed", "first", "second", "third", "a", cut("l1", "l2").alias("l"), cut("r1", "r2").alias("r"), cut("s1", "s2").alias("score")))

    phrases = saved(_strongest(saved(phrases), limit))
    used = phrases.select(F.explode(F.array("first", "second", "third")).alias("id")).filter("id is not null")
    spelled = saved(_spellings(docs, _bit_table(used.select(_bit_column(F.col("id"), F.lit(0).cast("long")).alias("bit")))))
    word = lambda key: spelled.select(F.col("id").alias(key), F.col("word").alias(f"{key}_word"))
    rank = F.row_number().over(Window.partitionBy("seed").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase")))
    return (
        phrases.join(word("first"), "first").join(word("second"), "second").join(word("third"), "third", "left")
        .withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
        .withColumn("rank", rank.cast("long")).filter(F.col("rank") <= limit)
        .join(sizes, "seed").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
