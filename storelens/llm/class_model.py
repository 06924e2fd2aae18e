"""Score texts with a class-based bigram model of their own corpus.

Words are dealt to classes so that the class of a word tells much about the class
of the next. A text's probability is, word by word, that of the step from the last
class to the word's class, times that of the word within its class.

The exchange algorithm finds the classes of the most frequent words: each word in
turn moves to the class where the likelihood of all class pairs is highest. The
pairs of so few words fit into one matrix. Every other word that was seen a few
times joins the class that suits its neighbours' classes best, counted over the
whole corpus. Rarer words share one class, in which their own counts tell them apart.

Only the most frequent words, a fixed number, are sent to the driver and the
executors. All others stay in a table with their classes and counts, which grows with
the vocabulary and is joined. As the word before, they all count as rare, so no text
has to be read again when their classes are known.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import gather, measure, saved
from storelens.llm.words import words_of

_END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text
_FLUSH = 2_000_000  # sums held by a task before it passes them on
_CODES = 128  # the last bits of a word's hash make room for a neighbour's class


@dataclass(frozen=True)
class ClassModelSizes:
    exchanged_words: int = 1_000  # classes found by exchange
    least_count: int = 5  # other words seen so often get a class by their neighbours' classes
    counted_words: int = 200_000  # at most so many are sent to every executor, the most frequent ones
    classes: int = 32  # at most 61
    rounds: int = 8  # of exchange
    passes: int = 2  # over the texts to give the other frequent words their classes


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed lower-case words of every text, each text followed by its end, and where each text begins."""
    words = words_of(texts, lower=True)
    ends = words.offsets[1:]
    return np.insert(words.hashes(), ends, _END), words.offsets + np.arange(len(words.offsets))


def _task_sums(docs: DataFrame, keys: Callable[[pa.Array], np.ndarray], text: str) -> DataFrame:
    """How often each number comes in what ``keys`` returns for the texts of a task: columns ``key`` and ``n``."""

    def run(blocks: Iterator[tuple[pa.Array, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            numbers, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return numbers, np.bincount(place, weights=np.concatenate([n for _, n in held])).astype(np.int64)

        def batches(part: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(part[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[at : at + 100_000]) for x in part], ["key", "n"])

        size = 0
        for texts, _ in blocks:
            held.append(np.unique(keys(texts).view(np.int64), return_counts=True))
            size += len(held[-1][0])
            if size > _FLUSH:
                held = [merged()]
                size = len(held[0][0])
                if size > _FLUSH // 2:
                    yield from batches(held[0])
                    held, size = [], 0
        if held:
            yield from batches(merged())

    return gather(docs, [], "key long, n long", run, text)


def _sum_keys(docs: DataFrame, keys: Callable[[pa.Array], np.ndarray], text: str) -> DataFrame:
    """The same for all texts together."""
    return _task_sums(docs, keys, text).groupBy("key").agg(F.sum("n").alias("n"))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int) -> np.ndarray:
    """The class of each word from counts of adjacent words (row: first word, column: next).

    Stops after ``rounds`` rounds, or earlier if no word moved.
    """
    n = len(pairs)
    group = np.arange(n) % classes
    steps = np.zeros((classes, classes))
    np.add.at(steps, (group[:, None], group[None, :]), pairs)
    weight = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(rounds):
        moved = 0
        for word in range(n):
            after = np.bincount(group, weights=pairs[word], minlength=classes)
            before = np.bincount(group, weights=pairs[:, word], minlength=classes)
            itself, old = pairs[word, word], group[word]
            after[old] -= itself
            before[old] -= itself
            steps[old] -= after
            steps[:, old] -= before
            steps[old, old] -= itself
            rows, columns = steps.sum(1), steps.sum(0)
            own = np.diag(steps)
            gain = (
                (weight(steps + after) - weight(steps)).sum(1) + (weight(steps + before[:, None]) - weight(steps)).sum(0)
                # The class's step to itself gets both parts at once.
                - weight(own + after) - weight(own + before) + weight(own) + weight(own + after + before + itself)
                - weight(rows + before + after.sum() + itself) + weight(rows + before)
                - weight(columns + after + before.sum() + itself) + weight(columns + after)
            )
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = int(old)
            steps[new] += after
            steps[:, new] += before
            steps[new, new] += itself
            group[word] = new
            moved += new != old
        if not moved:
            break
    return group


@dataclass
class ClassModel:
    """Class ``other`` holds the words that are too rare for a class, the last class is the end of a text."""

    words: np.ndarray  # sorted hashes of the most frequent words
    counts: np.ndarray
    word_class: np.ndarray
    class_total: np.ndarray  # counts of each class's words together, those outside ``words`` included
    steps: np.ndarray  # log10 of the chance of a class after another
    total: int
    different: int
    other_different: int  # words of class ``other``

    @property
    def other(self) -> int:
        return len(self.steps) - 2

    @property
    def end(self) -> int:
        return len(self.steps) - 1

    @property
    def other_norm(self) -> float:
        """Log10 of what the smoothed counts of class ``other`` add up to, an unseen word included."""
        return float(np.log10(self.class_total[self.other] + 0.5 * (self.other_different + 1)))


def _find(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash, or -1.

    Hashes are spread evenly, so the first bits of one nearly tell its place; a binary
    search for each token would take longer than all else that is done with it.
    """
    last = len(sorted_hashes) - 1
    if last < 0:
        return np.full(len(hashes), -1)
    bits = int(last).bit_length() + 1
    shift = np.uint64(64 - bits)
    sizes = np.bincount((sorted_hashes >> shift).astype(np.int64), minlength=1 << bits)
    place = np.minimum((np.cumsum(sizes) - sizes)[(hashes >> shift).astype(np.int64)], last)
    behind = np.flatnonzero(sorted_hashes[place] < hashes)
    for _ in range(8):
        if not len(behind):
            break
        place[behind] = np.minimum(place[behind] + 1, last)
        behind = behind[(sorted_hashes[place[behind]] < hashes[behind]) & (place[behind] < last)]
    if len(behind):  # many hashes with the same first bits
        place[behind] = np.minimum(np.searchsorted(sorted_hashes, hashes[behind]), last)
    return np.where(sorted_hashes[place] == hashes, place, -1)


def _classes_of(hashes: np.ndarray, words: np.ndarray, word_class: np.ndarray, other: int) -> np.ndarray:
    return _classes_at(_find(words, hashes), hashes, word_class, other)


def _classes_at(place: np.ndarray, hashes: np.ndarray, word_class: np.ndarray, other: int) -> np.ndarray:
    """The classes of words whose places ``_find`` has told."""
    found = np.where(place >= 0, word_class[place].astype(np.int64) if len(word_class) else other, other)
    return np.where(hashes == _END, other + 1, found)


def _word(key: Column) -> Column:
    """A word's hash without the bits that hold a neighbour's class."""
    return key.bitwiseAND(F.lit(-_CODES))


def _by_neighbours(docs: DataFrame, words: np.ndarray, word_class: np.ndarray, skipped: np.ndarray, only: bool,
                   steps: np.ndarray, text: str) -> DataFrame:
    """The class that suits the neighbours of each word best.

    Of all words but the ``skipped`` ones; with ``only``, of those in ``words``. Returns
    ``word``, its count ``n``, its ``class``, and how often it follows each class (``after``,
    ``times``). One word's sums are few: two for each class and task.
    """
    classes, size = len(steps) - 2, len(steps)
    shared = docs.sparkSession.sparkContext.broadcast((words, word_class, skipped))

    def neighbours(texts: pa.Array) -> np.ndarray:
        known, known_class, left_out = shared.value
        hashes = _tokens(texts)[0]
        place = _find(known, hashes)
        near = _classes_at(place, hashes, known_class, classes)
        wanted = ((place if left_out is known else _find(left_out, hashes)) < 0) & (hashes != _END)
        if only:
            wanted &= place >= 0
        at = np.flatnonzero(wanted)
        name = hashes[at] & ~np.uint64(_CODES - 1)
        before = np.where(at > 0, near[at - 1], size - 1).astype(np.uint64)
        return np.concatenate([name | before, name | (near[at + 1] + size).astype(np.uint64)])

    follow = np.log(steps + 0.5) - np.log(steps.sum(1) + 0.5 * size)[:, None]
    enter = np.log(steps + 0.5) - np.log(steps.sum(0) + 0.5 * size)[None, :]
    fit = np.concatenate([enter[:, :classes], follow[:classes].T])  # [neighbour's side and class, own class]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sums = batch.column(1)
            first, pairs = sums.offsets.to_numpy() - sums.offsets[0].as_py(), sums.flatten()
            code, n = pairs.field("code").to_numpy(), pairs.field("n").to_numpy()
            best = np.add.reduceat(fit[code] * n[:, None], first[:-1]).argmax(1)
            left = code < size
            count = np.add.reduceat(np.where(left, n, 0), first[:-1])
            borders = pa.array(np.concatenate([[0], np.cumsum(left)])[first].astype(np.int32))
            lists = [pa.ListArray.from_arrays(borders, pa.array(x[left])) for x in (code, n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count), pa.array(best.astype(np.int32)), *lists], ["word", "n", "class", "after", "times"])

    # Dealt by word first, so that a word's sums meet without a second shuffle.
    sums = _task_sums(docs, neighbours, text).select(
        _word(F.col("key")).alias("word"), F.col("key").bitwiseAND(F.lit(_CODES - 1)).cast("int").alias("code"), "n")
    sums = sums.repartition("word").groupBy("word", "code").agg(F.sum("n").alias("n"))
    lists = sums.groupBy("word").agg(F.collect_list(F.struct("code", "n")).alias("sums"))
    return lists.mapInArrow(choose, "word long, n long, class int, after array<int>, times array<long>")


def train_class_model(docs: DataFrame, sizes: ClassModelSizes = ClassModelSizes(),
                      text: str = "text") -> tuple[ClassModel, DataFrame]:
    """The model of all texts of ``docs``, and a table of the words that it does not hold itself.

    The table has the columns ``word`` (its hash without the last seven bits), ``n`` and ``class``.
    """
    context = docs.sparkSession.sparkContext
    counts = saved(_sum_keys(docs, lambda texts: _tokens(texts)[0], text))
    # The least count that leaves at most ``counted_words`` words, from a histogram of eighths of powers of two.
    level = F.floor(F.log2("n") * 8)
    histogram = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n"))
    least, total, different = 10_000, 0, 0
    for row in sorted(histogram.collect(), key=lambda r: -r["level"]):
        total, different = total + row["n"], different + row["words"]
        if different <= sizes.counted_words:
            least = row["level"]
    table = counts.where((level >= least) | (F.col("key") == int(_END.view(np.int64)))).toArrow()
    frequent, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    by_hash = np.argsort(frequent)
    frequent, n = frequent[by_hash], n[by_hash]
    order = np.lexsort((frequent, -n))
    top = frequent[order[frequent[order] != _END][: sizes.exchanged_words]]
    other = sizes.classes

    # Exchange on the matrix of adjacent frequent words.
    place = np.argsort(top)
    shared = context.broadcast((top[place], place, len(top)))

    def adjacent(texts: pa.Array) -> np.ndarray:
        words, rank, size = shared.value
        found = _find(words, _tokens(texts)[0])
        rank = np.where(found >= 0, rank[found] if size else 0, -1)
        both = (rank[:-1] >= 0) & (rank[1:] >= 0)
        return rank[:-1][both] * size + rank[1:][both]

    pairs = _sum_keys(docs, adjacent, text).toArrow()  # at most exchanged_words squared rows
    matrix = np.zeros(len(top) ** 2)
    matrix[pairs["key"].to_numpy()] = pairs["n"].to_numpy()
    group = exchange_classes(matrix.reshape(len(top), len(top)), other, sizes.rounds)

    top, group = top[place], group[place]
    own = _classes_of(frequent, top, group, other).astype(np.uint8)
    following = np.flatnonzero((_find(top, frequent) < 0) & (n >= sizes.least_count) & (frequent != _END))
    for _ in range(sizes.passes if len(following) else 0):
        steps = _class_steps(docs, frequent, own, other, text)
        chosen = _by_neighbours(docs, frequent, own, top, True, steps, text).select("word", "class").toArrow()
        word, best = chosen["word"].to_numpy().view(np.uint64), chosen["class"].to_numpy()
        by_word = np.argsort(word)
        at = np.searchsorted(word[by_word], frequent[following] & ~np.uint64(_CODES - 1))
        before, own[following] = own[following], best[by_word][at]
        if (before != own[following]).mean() < 0.01:
            break

    steps = _class_steps(docs, frequent, own, other, text)
    class_total = np.bincount(own, weights=n, minlength=other + 2)
    others = int((own == other).sum())
    rest = _by_neighbours(docs, frequent, own, frequent, False, steps, text)
    rest = saved(rest.withColumn("class", F.when(F.col("n") >= sizes.least_count, F.col("class")).otherwise(other)))
    # Steps to the words of the table were counted as steps to rare words.
    follows = rest.select("class", F.explode(F.arrays_zip("after", "times")).alias("step"))
    for row in follows.groupBy("class", "step.after").agg(F.sum("step.times").alias("n")).collect():
        steps[row["after"], other] -= row["n"]
        steps[row["after"], row["class"]] += row["n"]
    for row in rest.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        class_total[row["class"]] += row["n"]
        others += row["words"] if row["class"] == other else 0
    arrivals = (steps.sum(0) + 0.5) / (steps.sum() + 0.5 * (other + 2))
    smooth = np.log10((steps + 10 * arrivals) / (steps.sum(1) + 10)[:, None])
    return ClassModel(frequent, n, own, class_total, smooth, total, different, others), rest.select("word", "n", "class")


def _class_steps(docs: DataFrame, words: np.ndarray, word_class: np.ndarray, other: int, text: str) -> np.ndarray:
    """How often each class follows another; a text begins after the end of the last."""
    shared = docs.sparkSession.sparkContext.broadcast((words, word_class))

    def steps(texts: pa.Array) -> np.ndarray:
        own = _classes_of(_tokens(texts)[0], *shared.value, other)
        return np.concatenate([[other + 1], own[:-1]]) * (other + 2) + own if len(own) else own

    found = _sum_keys(docs, steps, text).toArrow()
    counts = np.zeros((other + 2) ** 2)
    counts[found["key"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(other + 2, other + 2)


def score_texts(docs: DataFrame, train: Column, sizes: ClassModelSizes = ClassModelSizes(), key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the model of the texts where ``train`` holds.

    Returns ``key``, ``held_out`` (not ``train``), ``n_tokens`` (lower-case words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (each token by its own smoothed count), ``score`` (the class model) and
    ``perplexity`` (of the class model). Null texts are read as empty: they hold
    their end alone. Equal rows are scored each; without any training text all
    tokens are unknown.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text"))
    model, words = train_class_model(rows.where("train"), sizes)
    return score_with(model, words, rows).select(
        F.col("key").alias(key), (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def score_with(model: ClassModel, words: DataFrame, rows: DataFrame) -> DataFrame:
    """Scores of ``rows`` (``key``, ``train``, ``text``) by a model and its table of further words."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array, _rows: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        m = shared.value
        tokens, first = _tokens(texts)
        place = _find(m.words, tokens)
        own = _classes_at(place, tokens, m.word_class, m.other)
        before = np.concatenate([[m.end], own[:-1]])
        held = place >= 0
        count = np.where(held, m.counts[place], 0) if len(m.counts) else np.zeros(len(tokens))
        smoothed = np.log10(count + 0.5)
        inside = np.where(own == m.other, smoothed - m.other_norm, np.log10(np.maximum(count, 1) / np.maximum(m.class_total[own], 1)))
        per_text = lambda values: np.add.reduceat(np.where(held, values, 0), first[:-1])  # every text has its end at least
        # Other words are passed on with the class before them, equal ones of a text once.
        text_of = np.repeat(np.arange(len(texts)), np.diff(first))[~held]
        rare = tokens[~held] & ~np.uint64(_CODES - 1) | before[~held].astype(np.uint64)
        order = np.lexsort((rare, text_of))
        rare, text_of = rare[order], text_of[order]
        new = np.flatnonzero(np.r_[True, (rare[1:] != rare[:-1]) | (text_of[1:] != text_of[:-1])][: len(rare)])
        borders = pa.array(np.searchsorted(text_of[new], np.arange(len(texts) + 1)).astype(np.int32))
        lists = lambda values: pa.ListArray.from_arrays(borders, pa.array(values))
        return [
            np.diff(first), per_text(np.ones(len(tokens), np.int64)), per_text(smoothed), per_text(m.steps[before, own] + inside),
            lists(rare[new].view(np.int64)), lists(np.diff(np.r_[new, len(rare)]).astype(np.int32)),
        ]

    schema = "n_tokens long, known long, base double, class_score double, rare array<long>, times array<int>"
    parts = saved(measure(rows, ["key", "train"], schema, score)).withColumn("row", F.monotonically_increasing_id())
    number = lambda values: F.array(*(F.lit(float(x)) for x in values))
    n, own = F.coalesce("n", F.lit(0)), F.coalesce("class", F.lit(model.other))
    smoothed = F.log10(n + 0.5)
    step = F.element_at(number(model.steps.ravel()), F.col("before") * len(model.steps) + own + 1)
    inside = F.when(own == model.other, smoothed - model.other_norm).otherwise(
        F.log10(n / F.element_at(number(np.maximum(model.class_total, 1)), own + 1)))
    rare = (
        parts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("pair"))
        .select("row", _word(F.col("pair.rare")).alias("word"), F.col("pair.times").alias("times"),
                F.col("pair.rare").bitwiseAND(F.lit(_CODES - 1)).cast("int").alias("before"))
        .join(words, "word", "left")
        .groupBy("row").agg(
            F.sum(F.col("times") * smoothed).alias("rare_base"), F.sum(F.col("times") * (step + inside)).alias("rare_score"),
            F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    base_norm = float(np.log10(model.total + 0.5 * (model.different + 1)))
    plus = lambda value, more: F.col(value) + F.coalesce(more, F.lit(0))
    return parts.join(rare, "row", "left").select(
        "key", "train", "n_tokens", plus("known", "rare_known").alias("n_known"),
        (plus("base", "rare_base") - F.col("n_tokens") * base_norm).alias("base_score"),
        plus("class_score", "rare_score").alias("score"),
    )
