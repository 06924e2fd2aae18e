"""Pack token ids into as few sequences of one length as possible.

All pieces of a table are packed together, but only the histogram of their lengths,
which has at most as many entries as a sequence has tokens, is planned in one place.
Bin completion takes the longest piece that is left and looks for the best pieces to
fill up its sequence; the filling is used as often as the histogram allows. Spark
then numbers the pieces of each length and looks up their sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import measure, numbered, saved
from storelens.llm.token_ids import worker_encoder

#: How often a filling is used, and the lengths of its pieces.
Filling = tuple[int, tuple[int, ...]]

_CHOICES = 6  # fillings tried for one sequence
_LOOKS = 400  # steps of a search for fillings
_STEPS = 8_000  # fillings placed until the search keeps the best plan found


def least_bins(counts: np.ndarray) -> int:
    """A bound that no packing can beat. ``counts[n]`` pieces have n tokens; the last n is the capacity.

    Pieces over half the capacity need sequences of their own. For every length t, those
    longer than the capacity less t have no room for pieces of t or more tokens.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    tokens, pieces = np.cumsum(counts * sizes), np.cumsum(counts)
    best = -(-int(tokens[-1]) // capacity)
    half = capacity // 2
    for t in range(1, half + 1):
        alone = int(pieces[-1] - pieces[capacity - t])
        large, large_tokens = int(pieces[capacity - t] - pieces[half]), int(tokens[capacity - t] - tokens[half])
        small_tokens = int(tokens[half] - tokens[t - 1])
        best = max(best, alone + large + max(0, -(-(small_tokens - (large * capacity - large_tokens)) // capacity)))
    return best


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Longest pieces first, each where it leaves the least room; equal sequences are filled together."""
    capacity = len(counts) - 1
    open_bins: dict[int, list[Filling]] = {}
    full: list[Filling] = []
    for size in map(int, np.flatnonzero(counts)[::-1]):
        left = int(counts[size])
        while left:
            room = min((r for r in open_bins if r >= size), default=None)
            if room is None:
                fit = capacity // size
                times, held = (left // fit, fit) if left >= fit else (1, left)
                left -= times * held
                lengths, room = (size,) * held, capacity - held * size
            else:
                times, lengths = open_bins[room].pop()
                used = min(times, left)
                if used < times:
                    open_bins[room].append((times - used, lengths))
                if not open_bins[room]:
                    del open_bins[room]
                times, left = used, left - used
                lengths, room = (*lengths, size), room - size
            (open_bins.setdefault(room, []) if room else full).append((times, lengths))
    return full + [filling for fillings in open_bins.values() for filling in fillings]


def _dominates(one: tuple[int, ...], other: tuple[int, ...]) -> bool:
    """Whether the pieces of ``other`` fit into the places of those of ``one``: then ``one`` is never worse."""
    rooms = list(one)
    for size in other:
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if not fitting:
            return False
        rooms[min(fitting, key=rooms.__getitem__)] -= size
    return True


def _best_end(counts: np.ndarray, room: int, longest: int) -> tuple[int, ...]:
    """The one or two pieces, none over ``longest``, that leave the least of ``room``."""
    sizes = np.flatnonzero(counts[: min(room, longest) + 1])
    if not len(sizes):
        return ()
    partner = np.searchsorted(sizes, room - sizes, "right") - 1
    partner -= (partner == np.arange(len(sizes))) & (counts[sizes] < 2)
    second = np.where(partner >= 0, sizes[partner], 0)
    best = int(np.argmax((sizes + second) * 2 + (second == 0)))
    return tuple(sorted((int(n) for n in (sizes[best], second[best]) if n), reverse=True))


def fillings(counts: np.ndarray, room: int, choices: int = _CHOICES) -> list[tuple[int, ...]]:
    """Up to ``choices`` ways to fill ``room`` with pieces, the least waste first, without those that another dominates.

    Long pieces are taken first, which leaves short ones for later. The last two pieces
    of a filling come from one look at all lengths.
    """
    found: dict[tuple[int, ...], int] = {}
    looks = exact = 0

    def search(free: int, longest: int, taken: tuple[int, ...]) -> None:
        nonlocal looks, exact
        looks += 1
        end = _best_end(counts, free, longest)
        if taken + end not in found:
            found[taken + end] = free - sum(end)
            exact += free == sum(end)
        for size in map(int, np.flatnonzero(counts[: min(free, longest) + 1])[::-1]):
            for copies in range(min(int(counts[size]), free // size), 0, -1):
                if looks >= _LOOKS or exact >= choices:
                    return
                search(free - copies * size, size - 1, taken + (size,) * copies)

    search(room, room, ())
    kept: list[tuple[int, ...]] = []
    for filling in sorted(found, key=lambda f: (found[f], len(f), [-n for n in f])):
        if len(kept) < choices and not any(_dominates(other, filling) for other in kept):
            kept.append(filling)
    return kept


def complete_bins(counts: np.ndarray) -> list[Filling]:
    """A packing of ``counts[n]`` pieces of n tokens into few sequences of ``len(counts) - 1`` tokens.

    The search starts from the best-fit packing and stops once no better one can exist or
    after a fixed number of steps. A branch ends when it has wasted more room than a better
    packing may.
    """
    capacity, counts = len(counts) - 1, counts.copy()
    best, least = best_fit(counts), least_bins(counts)
    used = sum(times for times, _ in best)
    tokens = int((counts * np.arange(capacity + 1)).sum())
    path: list[Filling] = []
    waste, steps = 0, 0

    def choices() -> Iterator[tuple[int, ...]]:
        """The best filling around the longest piece; others only if the search comes back for them."""
        longest, seen = int(np.flatnonzero(counts)[-1]), set()
        for number in (1, _CHOICES):
            counts[longest] -= 1
            ways = fillings(counts, capacity - longest, number)
            counts[longest] += 1
            yield from ((longest, *way) for way in ways if way not in seen)
            seen.update(ways)

    def change(filling: Filling, sign: int) -> None:
        nonlocal waste
        times, lengths = filling
        np.add.at(counts, np.array(lengths), sign * times)
        waste -= sign * times * (capacity - sum(lengths))

    branches = [choices()] if used > least else []
    while branches and used > least and steps < _STEPS:
        lengths = next(branches[-1], None)
        if lengths is None:
            branches.pop()
            if path:
                change(path.pop(), 1)
            continue
        steps += 1
        path.append((min(int(counts[size]) // n for size, n in Counter(lengths).items()), lengths))
        change(path[-1], -1)
        if waste <= (used - 1) * capacity - tokens:
            if counts.any():
                branches.append(choices())
                continue
            best, used = path.copy(), sum(times for times, _ in path)
        change(path.pop(), 1)
    return best


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The token ids of every text and ``end_id``, cut into pieces of ``capacity`` where they are longer.

    ``tokenizer_json`` is the text of a vocabulary file of the ``tokenizers`` library.
    Returns ``key``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (unsigned 32-bit numbers, little-endian). A null or empty text has one piece that
    holds only ``end_id``.
    """

    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))

    def cut(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        ids, offsets = worker_encoder(tokenizer_json).encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        return [pa.array([
            [{"piece": n, "start": n * capacity, "length": min(capacity, end - at), "ids": ids[at : min(at + capacity, end)].tobytes()}
             for n, at in enumerate(range(first, end, capacity))]
            for first, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ], kind)]

    found = measure(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), ["key"],
                    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>", cut)
    return found.select(F.col("key").alias(key), F.inline("pieces"))


def _seats(plan: list[Filling]) -> dict[str, np.ndarray]:
    """For each length, runs of piece numbers and the place of the first of them, sorted by length and number."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for times, lengths in plan:
        offset = 0
        for size in lengths:
            rows.append((size, taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "number", "sequence", "offset"), table.T))


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` of each and its ``offset`` there, in as few sequences as the search finds.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; its other columns are kept.
    An empty table gives an empty one.
    """
    pieces = saved(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    seats = _seats(complete_bins(counts))
    rows = numbered(pieces, "length", pieces.columns, "number")  # equal rows may change places

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One ascending number for length and piece number, so that one search finds all seats.
        starts = seats["length"] * (1 << 50) + seats["number"]
        for batch in batches:
            size, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            at = np.searchsorted(starts, size * (1 << 50) + number, "right") - 1
            sequence = seats["sequence"][at] + number - seats["number"][at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(seats["offset"][at])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    out = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return rows.mapInArrow(place, out)
