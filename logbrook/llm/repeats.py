"""Stretches of a given length that occur more than once in a corpus.

A window is a run of ``size`` neighbouring units (bytes or words) of one
document. Whether a window occurs elsewhere is decided by growing the compared
length step by step and carrying only what is still repeated:

1. Each window is represented by the rarest-looking short string in it (the one
   with the smallest fingerprint). Equal windows choose the same string at the
   same place, so windows whose string is unique in the corpus are settled, and
   a document has one row per chosen string instead of one per position.
2. Rows are ranked by fingerprint: equal strings get equal ranks. Neighbouring
   windows travel together as a cell. All windows of a cell share its core and
   lie in its span. A cell with a unique core has no repeated window. Of cells
   with equal spans only the first goes on; the others repeat it entirely.
3. The cells that are left are cut into smaller ones, whose longer cores are
   ranked in turn, until a core is a whole window.

Hot strings cost no more than others: equal cells are counted before the
shuffle, and what remains are distinct texts. Fingerprints have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.store import stored

#: Units handled at a time; longer documents are scanned in overlapping parts.
PART = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_STEP = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}

CELLS = "id long, at int, low int, high int, core long, span long"


def _powers(step: int, count: int) -> np.ndarray:
    if len(_POWERS.get(step, ())) < count:
        row = np.full(max(count, 1 << 16), step, np.uint64)
        row[0] = 1
        _POWERS[step] = np.multiply.accumulate(row)
    return _POWERS[step][:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Ranks:
    """Fingerprints of any stretches of a sequence of 64-bit codes, in constant time each."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(_STEP, len(codes)), out=self.sums[1:])
        self.back = _powers(pow(_STEP, -1, 1 << 64), len(codes) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def chosen_places(ranks: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` ranks, the place of its smallest, the first of equals."""
    packed = ranks & ~_PLACE | np.arange(len(ranks), dtype=np.uint64)
    blocks = np.full(-(-len(packed) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(packed)] = packed
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: len(packed) - width + 1], ahead[width - 1 : len(packed)])
    return (least & _PLACE).astype(np.int64)


def _span(ranks: Ranks, at: np.ndarray, low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    shape = ((at - low) << 32 | (high - low)).astype(np.uint64)
    return mixed(ranks.of(low, high + size) ^ mixed(shape))


def first_cells(codes: np.ndarray, size: int, short: int) -> tuple[np.ndarray, ...]:
    """(at, low, high, core, span) of a document's first cells.

    The windows that begin at ``low`` to ``high`` share the chosen string at ``at``.
    """
    found = []
    for begin in range(0, max(len(codes) - size + 1, 0), PART):
        part = codes[begin : begin + PART + size - 1]
        ranks = Ranks(part)
        starts = np.arange(len(part) - short + 1)
        cores = ranks.of(starts, starts + short)
        at = chosen_places(cores, size - short + 1)
        low = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        high = np.append(low[1:], len(at)) - 1
        at = at[low]
        found.append((at + begin, low + begin, high + begin, cores[at], _span(ranks, at, low, high, size)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else ()


def smaller_cells(codes: np.ndarray, cells: np.ndarray, size: int, length: int) -> tuple[np.ndarray, ...]:
    """Cut cells (at, low, high) so that the windows of each share ``length`` units."""
    width = size - length + 1
    found = []
    for begin in range(0, len(codes), PART):
        at, low, high = (cells[(cells[:, 1] >= begin) & (cells[:, 1] < begin + PART)] - begin).T
        if not len(at):
            continue
        ranks = Ranks(codes[begin : begin + PART + 2 * size])
        # Cells lie on a grid of distances from the chosen string, the same for equal windows.
        near, far = (at - high) // width, (at - low) // width
        times = far - near + 1
        step = np.repeat(near, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at, low, high = (np.repeat(x, times) for x in (at, low, high))
        start = at - step * width
        cores = mixed(ranks.of(start, start + length) + step.astype(np.uint64))
        low, high = np.maximum(low, start - width + 1), np.minimum(high, start)
        found.append((at + begin, low + begin, high + begin, cores, _span(ranks, at, low, high, size)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else ()


def _batch(ids: list[int], rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    counts = [len(r[0]) if r else 0 for r in rows]
    kept = [r for r in rows if r]
    columns = [np.concatenate(c) for c in zip(*kept)] if kept else [np.empty(0, np.uint64)] * 5
    columns = [c.astype(np.int32) for c in columns[:3]] + [c.astype(np.uint64).view(np.int64) for c in columns[3:]]
    names = [f.split()[0] for f in CELLS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(ids, np.int64), counts)), *map(pa.array, columns)], names)


def _live(cells: DataFrame) -> DataFrame:
    """The cells whose core is not unique."""
    # Stored first, the counts are a plain side of the join, and Spark can
    # split a core that a large part of all documents shares.
    shared = stored(cells.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "repeats")
    return stored(cells.join(shared.hint("merge"), "core"), "repeats").select("id", "at", "low", "high", "core", "span")


def repeated_windows(
    texts: DataFrame,
    encode: Callable[[str | None], np.ndarray],
    lengths: Sequence[int],
    keep_first: bool,
) -> DataFrame:
    """Runs of repeated windows: (id, low, high), the first and last window start of each.

    ``texts`` has (id, text), ``encode`` turns a text into one 64-bit code per
    unit, and ``lengths`` are the compared lengths, growing up to the window
    size. With ``keep_first`` the first occurrence of each window, by id
    and then by place, is not reported. Runs may touch and overlap.
    """
    size = lengths[-1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [first_cells(encode(t.as_py()), size, lengths[0]) for t in part.column(1)]
                yield _batch(part.column(0).to_pylist(), rows)

    def cutter(length: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    rows = []
                    for text, cells in zip(part.column(1), part.column(2)):
                        found = np.stack([c.to_numpy(zero_copy_only=False) for c in cells.values.flatten()], axis=1)
                        rows.append(smaller_cells(encode(text.as_py()), found.astype(np.int64), size, length))
                    yield _batch(part.column(0).to_pylist(), rows)

        return cut

    live = _live(texts.where("id IS NOT NULL").mapInArrow(scan, CELLS))
    found = []
    for length in [*lengths[1:], None]:
        first = F.min(F.struct("id", "low", "at", "high")).alias("first")
        alike = stored(live.groupBy("core", "span").agg(first, F.count("*").alias("n")), "repeats")
        copies = live.join(alike.where("n > 1").hint("merge"), ["core", "span"])
        if keep_first:
            copies = copies.where("id != first.id OR low != first.low")
        found.append(copies.select("id", "low", "high"))
        if length is None:
            break
        varied = alike.groupBy("core").agg(F.count("*").alias("spans")).where("spans > 1").select("core")
        varied = stored(varied, "repeats")
        open_cells = alike.join(varied.hint("merge"), "core").select("first.*").groupBy("id")
        listed = open_cells.agg(F.collect_list(F.struct("at", "low", "high")).alias("cells"))
        cut = texts.join(listed.hint("merge"), "id").select("id", "text", "cells")
        live = _live(stored(cut.mapInArrow(cutter(length), CELLS), "repeats"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def covered(runs: list[tuple[int, int]] | np.ndarray, units: int, size: int) -> np.ndarray:
    """Which units of a document lie in the windows of its runs (low, high)."""
    edges = np.zeros(units + 1, np.int32)
    if len(runs):
        runs = np.asarray(runs, np.int64)
        np.add.at(edges, runs[:, 0], 1)
        np.add.at(edges, np.minimum(runs[:, 1] + size, units), -1)
    return np.cumsum(edges[:-1]) > 0


def with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """(id, text, lows, highs) for every text; both lists are null where nothing repeats."""
    listed = runs.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    listed = listed.select("id", F.col("runs.low").alias("lows"), F.col("runs.high").alias("highs"))
    return texts.join(listed.hint("merge"), "id", "left").select("id", "text", "lows", "highs")
