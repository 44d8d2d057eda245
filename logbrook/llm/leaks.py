"""Benchmark passages that leaked into documents, exactly or with a few edits.

A passage of m characters that occurs with at most k edits still shares at
least m - q + 1 - k*q of its q-character pieces (q-grams) with the text, all
on neighbouring diagonals (text position minus passage position). Pieces are
short enough, passage by passage, for that number to be positive. Shared
q-grams are therefore counted in overlapping bands of diagonals; only bands that
reach the bound are verified, by an alignment confined to the band. No
occurrence within the edit budget is missed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The longest q-grams. Lengths of q-grams are powers of two.
GRAM = 8
#: Shared q-grams that are listed at once.
LISTED = 1 << 21
SEGMENT = 1 << 20
_FILTER_BITS = 20
_BASE = 1099511628211
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: str | None) -> np.ndarray:
    """Code points of a text in lower case with single spaces."""
    plain = " ".join((text or "").lower().split())
    return np.frombuffer(plain.encode("utf-32-le", "replace"), np.uint32)


def gram_hashes(codes: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A hash of the q-gram that starts at each position, from those of its halves."""
    hashes, size, base = codes.astype(np.uint64) + np.uint64(1), 1, _BASE
    while size < gram:
        if len(hashes) <= size:
            return np.empty(0, np.uint64)
        hashes = hashes[:-size] * np.uint64(base) + hashes[size:]
        size, base = 2 * size, base * base % (1 << 64)
    return hashes * _MIX


def band_distance(text: np.ndarray, passage: np.ndarray, low: int, width: int, budget: int) -> int:
    """Fewest edits that turn the passage into a part of the text.

    Only alignments on diagonals ``low`` to ``low + width - 1`` count. The
    search ends early, with some number above ``budget``, once all exceed it.
    """
    steps = np.arange(width)
    best = np.zeros(width, np.int64)
    # Outside the text no character matches; that costs as much as leaving it out.
    padded = np.full(len(passage) + width, -1, np.int64)
    begin, end = max(low, 0), min(low + len(padded), len(text))
    padded[begin - low : max(end, begin) - low] = text[begin:end]
    for r, code in enumerate(passage):
        following = best + (padded[r : r + width] != code)
        following[:-1] = np.minimum(following[:-1], best[1:] + 1)
        best = np.minimum.accumulate(following - steps) + steps
        if r % 8 == 7 and best.min() > budget:
            break
    return int(best.min())


class PassageIndex:
    """A block of benchmark passages, with their q-grams by length."""

    def __init__(self, passages: list[tuple[int, str]], edit_rate: float):
        if not 0 <= edit_rate < 1:
            raise ValueError("edit_rate must be at least 0 and below 1")
        filled = [(i, c) for i, c in ((i, normalized(t)) for i, t in passages) if len(c)]
        self.ids = [i for i, _ in filled]
        self.codes = [c for _, c in filled]
        sizes = np.array([len(c) for c in self.codes], np.int64)
        # A product such as 0.29 * 100 falls just short of the whole number.
        self.budget = (edit_rate * sizes + 1e-9).astype(np.int64)
        # The bound is positive for q-grams of up to this length.
        longest = np.minimum(sizes // (self.budget + 1), GRAM)
        gram = 1 << np.log2(longest).astype(np.int64)
        self.bound = sizes - gram + 1 - self.budget * gram
        self.tables = [GramTable(self, int(g), np.flatnonzero(gram == g)) for g in np.unique(gram)]

    def find(self, text: str | None) -> dict[int, int]:
        """Fewest edits by passage id, for passages within their budget."""
        codes, found = normalized(text), {}
        for table in self.tables:
            for start in range(0, len(codes), table.segment):
                for part, which, strip, strips in table.bands(codes[start : start + table.segment + table.overlap]):
                    # An occurrence may begin one strip before its shared q-grams, and end one after them.
                    size = int(self.budget[which]) + 1
                    edits = band_distance(part, self.codes[which], (strip - 1) * size, (strips + 2) * size, size - 1)
                    if edits <= self.budget[which]:
                        key = self.ids[which]
                        found[key] = min(edits, found.get(key, edits))
        return found


class GramTable:
    """The q-grams of those passages of an index whose q-grams have ``gram`` characters."""

    def __init__(self, index: PassageIndex, gram: int, members: np.ndarray):
        self.gram, self.budget, self.bound = gram, index.budget, index.bound
        self.overlap = 2 * max(len(index.codes[i]) for i in members)
        # Short q-grams are common, so fewer characters are searched at a time.
        self.segment = max(SEGMENT >> 2 * (GRAM - gram), self.overlap)
        grams = [gram_hashes(index.codes[i], gram) for i in members]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.passage = np.repeat(members, [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def bands(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, int, int, int]]:
        """(text, passage, strip, number of strips) where each strip of diagonals reaches the bound with the next one.

        Neighbouring strips are one band, however many there are. A text that
        shares very many q-grams, such as a long row of dashes, is halved.
        """
        hashes = gram_hashes(codes, self.gram)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        if not len(at):
            return
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        found = self.grams[gram] == hashes[at]
        at, gram = at[found], gram[found]
        times = self.count[gram]
        if times.sum() > LISTED and len(codes) > 3 * self.overlap:
            half = len(codes) // 2
            yield from self.bands(codes[: half + self.overlap])
            yield from self.bands(codes[half:])
            return
        entry = np.arange(times.sum()) + np.repeat(self.first[gram] - (np.cumsum(times) - times), times)
        passage, place, at = self.passage[entry], self.place[entry], np.repeat(at, times)
        likely = np.bincount(passage, minlength=len(self.bound)) >= self.bound
        chosen = likely[passage]
        passage, place, at = passage[chosen], place[chosen], at[chosen]
        strip = (at - place) // (self.budget[passage] + 1) + (1 << 39)
        keys, shared = np.unique(passage << 40 | strip, return_counts=True)
        # A run of budget + 1 diagonals touches at most two neighbouring strips.
        with_next = shared.copy()
        with_next[:-1] += np.where(keys[1:] == keys[:-1] + 1, shared[1:], 0)
        keys = keys[with_next >= self.bound[keys >> 40]]
        begins = np.flatnonzero(np.diff(keys, prepend=-2) != 1)
        for key, strips in zip(keys[begins].tolist(), np.diff(begins, append=len(keys)).tolist()):
            yield codes, key >> 40, (key & ((1 << 40) - 1)) - (1 << 39), strips


def passage_indexes(
    benchmark: DataFrame,
    item_col: str = "item_id",
    text_col: str = "text",
    edit_rate: float = 0.1,
    block_chars: int = 4_000_000,
    shortest: int = 1,
) -> Iterator[PassageIndex]:
    """Indexes that together hold all passages, each of about ``block_chars`` characters.

    An index of that size always fits a task, however large the benchmark is.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("string").alias("text"))
    items = items.where(F.length("text") >= shortest)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_chars + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield PassageIndex([(r.item, r.text) for r in own.collect()], edit_rate)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    edit_rate: float = 0.1,
    block_chars: int = 4_000_000,
    shortest: int = 1,
) -> DataFrame:
    """Which benchmark passages occur in which documents: (id, item, edits).

    Case and the amount of white space don't matter; at most ``edit_rate`` of a
    passage's characters may be edited. There is one row per document row and
    passage. Passages shorter than ``shortest`` characters are ignored, as are
    null and blank ones. A benchmark of more than ``block_chars``
    characters is searched for in several blocks of about that size.
    """
    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    indexes = passage_indexes(benchmark, item_col, item_text_col, edit_rate, block_chars, shortest)
    parts = [picked.mapInArrow(_searcher(index), "id long, item long, edits int") for index in indexes]
    return functools.reduce(DataFrame.unionByName, parts)


def _searcher(index: PassageIndex):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, item, edits)
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for item, edits in index.find(text.as_py()).items()
            ]
            kinds = (pa.int64(), pa.int64(), pa.int32())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "item", "edits"])

    return scan


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    edit_rate: float = 0.1,
    block_chars: int = 4_000_000,
    shortest: int = 1,
) -> DataFrame:
    """The rows whose text holds no benchmark passage, with all their columns.

    Passages are found as by ``find_leaks``. Each row is judged by its own text,
    so ids may be null or repeated, and no row is shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    for index in passage_indexes(benchmark, edit_rate=edit_rate, block_chars=block_chars, shortest=shortest):
        rows = rows.where(~_holds_passage(index)("text"))
    return rows.select("row.*")


def _holds_passage(index: PassageIndex):
    @F.pandas_udf("boolean")
    def holds(texts):
        return texts.map(lambda text: bool(index.find(text))).astype(bool)

    return holds
