"""Removal of word passages that occurred earlier in the corpus.

Repeated passages are found level by level: windows that are repeated at one
length alone are extended to twice that length, until no candidates survive or
the full length is reached. ``logbrook.llm.repeats`` describes the steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.repeats import covered, repeated_windows, with_runs
from logbrook.llm.words import word_blocks


def word_codes(text: str | None) -> np.ndarray:
    blocks = word_blocks((text or "").encode("utf-8", "replace"))
    return np.concatenate([np.fromiter(map(xxhash.xxh64_intdigest, b), np.uint64, len(b)) for b in blocks] or [np.empty(0, np.uint64)])


def doubled_lengths(size: int) -> list[int]:
    """Lengths that double up to ``size``, from a quarter of it."""
    return sorted({max(size // 4, 1), max(size // 2, 1), size})


def strip_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20) -> DataFrame:
    """Remove every word covered by a ``size``-word window that also begins earlier.

    Earlier means a smaller id, or the same document and an earlier place, so the
    first occurrence stays. Words are runs without ASCII white space, unchanged.
    Returns (id, n_words, n_removed, kept), one row per input row; ``kept`` joins
    the remaining words by single spaces. A null text has no words. Ids should be
    unique: rows that share one lose the passages found in any of them. Rows with
    a null id stay whole and aren't compared.
    """

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, lows, highs in zip(*(batch.column(i) for i in (1, 2, 3))):
                blocks = list(word_blocks((text.as_py() or "").encode("utf-8", "replace")))
                total = sum(map(len, blocks))
                gone = covered(np.stack((lows.as_py() or [], highs.as_py() or []), axis=1), total, size)
                words = (w for b in blocks for w in b)
                counts.append(total)
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    runs = repeated_windows(texts, word_codes, doubled_lengths(size), keep_first=True)
    return with_runs(texts, runs).mapInArrow(strip, "id long, n_words long, n_removed long, kept string")
