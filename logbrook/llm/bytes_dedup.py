"""Removal of long byte strings that occur more than once.

This is suffix-array deduplication without one array for the whole corpus: the
strings that begin at each position are ranked by prefix doubling. Spark sorts
(rank, position) pairs at growing lengths, positions with a unique rank drop
out, and the rest is ranked again until the threshold length is reached.
``logbrook.llm.repeats`` describes how positions travel in groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.repeats import covered, mixed, repeated_windows, with_runs

_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def byte_codes(text: str | None) -> np.ndarray:
    return _CODES[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]


def compared_lengths(size: int) -> list[int]:
    """An eighth and half of the threshold, then ever closer to it."""
    return sorted({max(size // 8, 1), size // 2, size - size // 10, size - size // 66, size} - {0})


def strip_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 200) -> DataFrame:
    """Remove every byte covered by a ``size``-byte string that also begins anywhere else.

    Every occurrence goes, the first included, in the same document or another.
    Returns (id, n_bytes, n_removed, n_spans, kept), one row per input row;
    ``kept`` holds the remaining bytes, which may cut a character. A null text is
    empty. Ids should be unique: rows that share one lose the spans found in any
    of them. Rows with a null id stay whole and aren't compared.
    """

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, lows, highs in zip(*(batch.column(i) for i in (1, 2, 3))):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)
                gone = covered(np.stack((lows.as_py() or [], highs.as_py() or []), axis=1), len(data), size)
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                kept.append(data[~gone].tobytes())
            numbers = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *numbers, pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    runs = repeated_windows(texts, byte_codes, compared_lengths(size), keep_first=False)
    return with_runs(texts, runs).mapInArrow(strip, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
