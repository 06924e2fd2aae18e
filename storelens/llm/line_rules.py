"""Clean texts line by line, then reject texts that lost too much.

Lines of marks, navigation (several short items between separators, or lines and
runs of lines of link words only) and known boilerplate go. What is left is the
cleaned text. A document is kept if enough of its letters remain.
Counts over the whole text (repeated passages and lines, symbols) are returned
with the verdict, and a text that is very short or mostly repeats itself fails
before its lines matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storelens.llm.batches import measure
from storelens.llm.words import KINDS, LETTER, MARK, SPACE, Words, shingles, words_of

#: Phrases of lines that belong to the page and not to its text.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "follow us on", "forgot password", "javascript is disabled", "log in", "privacy policy", "read more", "share this",
    "sign in", "sign up", "skip to content", "subscribe to our", "terms of service", "terms of use", "we use cookies",
)
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)))
#: Words that menus are made of, and words that only join them.
LINKS = (
    "about", "account", "archive", "archives", "basket", "blog", "careers", "cart", "categories", "checkout", "contact",
    "contacts", "cookies", "download", "downloads", "events", "faq", "faqs", "forum", "forums", "gallery", "help", "home",
    "homepage", "imprint", "jobs", "login", "logout", "menu", "news", "newsletter", "next", "overview", "press", "previous",
    "pricing", "privacy", "products", "profile", "register", "search", "services", "settings", "shop", "sitemap", "store",
    "subscribe", "support", "terms", "wishlist",
)
_LINK = re.compile(rf"\b(?:{'|'.join(LINKS)})\b")
_LINK_LINE = re.compile(rf"\W*+(?:(?:{'|'.join(LINKS)}|us|our|my|and|the)\b\W*+)++")
_SEPARATOR = re.compile(r"[|<>·•«»‹›]|(?<!\S)/(?!\S)")
#: The bytes that separators begin with.
_MAY_SEPARATE = np.isin(np.arange(256), np.frombuffer(b"|<>/\xc2\xe2", np.uint8))
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_BARS = np.isin(np.arange(256), np.frombuffer(b"|<>", np.uint8))
_WINDOW = 8


@dataclass(frozen=True)
class LineLimits:
    """When a line or a document fails."""

    marks_per_letter: float = 0.3  # punctuation: more marks than this for each letter or digit
    bars_per_word: float = 0.3  # navigation: more separators than this for each word
    menu_items: int = 3  # navigation: so many items between separators or more,
    item_words: float = 3.0  # of so many words on average or fewer
    link_words: int = 3  # navigation: so many link words or more in a run of lines that hold nothing else
    boilerplate_words: int = 12  # longer lines are text, whatever phrases they hold
    kept_share: float = 0.5  # of the letters that must remain
    least_words: int = 20
    repeated_percent: int = 30  # of the words, in passages found twice or more


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


@cache
def _character_kinds() -> np.ndarray:
    """For each code point: punctuation or symbol, white space or control character, or part of a word."""
    kinds = {"P": MARK, "S": MARK, "Z": SPACE, "C": SPACE}
    return np.array([kinds.get(category(chr(c))[0], LETTER) for c in range(0x110000)], np.uint8)


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of each character, at its first byte; its other bytes count as white space."""
    kinds = np.where(data < 0x80, KINDS[data], SPACE)
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
        point = data[at].astype(np.int64) & (0x7F >> size)
        for k in range(1, 4):
            more = data[np.minimum(at + k, len(data) - 1)] & 0x3F
            point = np.where(k < size, point << 6 | more, point)
        kinds[at] = _character_kinds()[np.minimum(point, 0x10FFFF)]
    return kinds


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line in the data, and the first line of each text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    at = words.text_bytes
    # A text of n line breaks has n + 1 lines; texts end without a break of their own.
    starts = np.concatenate([at[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(at) - 1), np.searchsorted(at, breaks, "right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    last = np.r_[owner[1:] != owner[:-1], True] if len(owner) else np.zeros(0, bool)
    ends = np.where(last, at[owner + 1], np.r_[starts[1:] - 1, 0] if len(starts) else starts)
    return starts, ends, np.searchsorted(owner, np.arange(len(at)))


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key appears before, and whether it appears elsewhere, in the same text."""
    order = np.lexsort((keys, owner))  # stable: equal keys stay in text order
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    before, elsewhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    elsewhere[order[1:]] = same
    elsewhere[order[:-1]] |= same
    return before, elsewhere


def _repeated_words(words: Words) -> np.ndarray:
    """For each text, its words in runs of eight words that it holds twice or more."""
    counts = words.counts
    runs, first = shingles(words, words.hashes(), _WINDOW)
    per_text = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), per_text)
    _, repeated = _repeats(runs, owner)
    repeated &= np.repeat(counts >= _WINDOW, per_text)
    begin = (np.arange(len(runs)) - first[owner] + words.offsets[owner])[repeated]
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + _WINDOW, -1)
    covered = _sums(np.cumsum(change)[:-1] > 0)
    return covered[words.offsets[1:]] - covered[words.offsets[:-1]]


def _is_menu(line: str, limits: LineLimits) -> bool:
    """Whether the line is made of several short items between separators."""
    items = [n for n in (len(item.split()) for item in _SEPARATOR.split(line)) if n]
    return len(items) >= limits.menu_items and sum(items) <= limits.item_words * len(items)


def clean_documents(docs: DataFrame, limits: LineLimits = LineLimits(), key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The cleaned text of every document, and whether it is worth keeping.

    Returns ``key``; ``n_words``; ``word_chars`` (code points in words);
    ``n_symbols``; ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in runs of eight that the text holds twice or more);
    ``n_removed_lines``; ``base_failed`` (too short, or mostly repeated);
    ``kept``; ``clean_text``. Null texts are read as empty, and fail as too short.
    """

    def judge(texts: pa.Array, _rows: pa.RecordBatch) -> list[np.ndarray | list]:
        words = words_of(texts)
        data, at, n_words = words.data, words.text_bytes, words.counts
        between = lambda sums, a, b: sums[b] - sums[a]
        per_text = lambda sums: between(sums, at[:-1], at[1:])
        points, symbols = _sums((data & 0xC0) != 0x80), _sums(_SYMBOLS[data])
        kinds = _kinds(data)
        letters, marks, bars = _sums(kinds == LETTER), _sums(kinds == MARK), _sums(_BARS[data])
        in_words = _sums(between(points, words.starts, words.ends))

        starts, ends, first = _lines(words)
        owner = np.repeat(np.arange(len(n_words)), np.diff(first))
        line_words = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
        before, _ = _repeats(Words(data, at, starts, ends, first).hashes(), owner)
        repeated_lines = _sums(before & (line_words > 0))

        line_letters = between(letters, starts, ends)
        failed = (line_words > 0) & (
            (between(marks, starts, ends) > limits.marks_per_letter * line_letters)
            | (between(bars, starts, ends) > limits.bars_per_word * line_words)
        )
        # A separator may be a word of its own.
        most_items = between(_sums(_MAY_SEPARATE[data]), starts, ends) + 1
        may_be_menu = (most_items >= limits.menu_items) & (line_words <= (limits.item_words + 1) * most_items)
        for i in np.flatnonzero((line_words > 0) & may_be_menu & ~failed):
            failed[i] = _is_menu(words.text(starts[i], ends[i]), limits)
        links = np.zeros(len(starts), np.int64)
        for i in np.flatnonzero((line_words > 0) & (line_words <= limits.boilerplate_words) & ~failed):
            line = words.text(starts[i], ends[i]).lower()
            failed[i] = _BOILERPLATE.search(line) is not None
            if not failed[i] and _LINK_LINE.fullmatch(line):
                links[i] = len(_LINK.findall(line))
        # Empty and failed lines do not end a run of link lines.
        left_lines = np.flatnonzero((line_words > 0) & ~failed)
        linked, text_of = links[left_lines] > 0, owner[left_lines]
        run = np.cumsum(np.r_[False, (linked[1:] != linked[:-1]) | (text_of[1:] != text_of[:-1])][: len(linked)])
        failed[left_lines[linked & (np.bincount(run, weights=links[left_lines])[run] >= limits.link_words)]] = True
        left = _sums(np.where(failed, 0, line_letters))
        removed = _sums(failed)

        n_repeat_words = _repeated_words(words)
        base_failed = (n_words < limits.least_words) | (100 * n_repeat_words > limits.repeated_percent * n_words)
        enough = between(left, first[:-1], first[1:]) >= np.maximum(limits.kept_share * per_text(letters), 1)
        n_removed = between(removed, first[:-1], first[1:])
        clean = ["" if body is None else body for body in texts.to_pylist()]
        for i in np.flatnonzero(n_removed):
            lines = range(first[i], first[i + 1])
            clean[i] = "\n".join(words.text(starts[k], ends[k]) for k in lines if not failed[k])
        return [
            n_words.astype(np.int64), between(in_words, words.offsets[:-1], words.offsets[1:]), per_text(symbols),
            between(repeated_lines, first[:-1], first[1:]), n_repeat_words, n_removed, base_failed,
            ~base_failed & enough, clean,
        ]

    schema = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_removed_lines long, base_failed boolean, kept boolean, clean_text string")
    return measure(docs, [key], schema, judge, text)
