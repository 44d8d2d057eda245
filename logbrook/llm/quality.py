"""Quality scores from supervised subword embeddings.

A document is the average of learned vectors, one per hashed word and one per
hashed character n-gram, and a softmax layer turns that average into a
probability. Vectors and layer are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled documents. Scoring covers
every document; because averaging and the layer are linear, each bucket's
vector is first reduced to its share of the final margin, so a document costs
one table lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
GRAMS = (3, 5)
BLOCK = 1 << 20
#: A training document; ``place`` orders the sample the same way on every run.
SAMPLE = pa.schema(
    [("place", pa.int64()), ("label", pa.int32()), ("upper", pa.int32()), ("buckets", pa.binary()), ("weights", pa.binary())]
)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _buckets(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _MIX
    return (mixed >> np.uint64(64 - 17)).astype(np.int32)


def features(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of all words and byte n-grams of a text, in blocks of bounded size."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    overlap = max(GRAMS) - 1
    for low in range(0, len(data), BLOCK):
        part = data[low : low + BLOCK + overlap]
        codes = part.astype(np.uint64) + np.uint64(1)
        for n in GRAMS:
            count = min(len(part) - n + 1, BLOCK)
            if count > 0:
                hashes = np.full(count, n, np.uint64)
                for i in range(n):
                    hashes = hashes * np.uint64(1099511628211) + codes[i : i + count]
                yield _buckets(hashes)
        own = part[:BLOCK]
        space = _SPACE[own]
        first = ~space & np.concatenate(([True], space[:-1]))
        starts = np.flatnonzero(first)
        if len(starts):
            at = np.arange(len(own))
            inside = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
            letters = np.where(space, np.uint64(0), codes[: len(own)] * (inside * _MIX | np.uint64(1)))
            yield _buckets(np.add.reduceat(letters, starts))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each text has which buckets, in four bytes for each distinct one.

    ``buckets`` lists the distinct buckets in order, without their highest bit; it
    is set from place ``upper`` on. ``weights`` are counts over the largest count.
    """
    for batch in batches:
        rows = []
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = sum((np.bincount(b, minlength=BUCKETS) for b in features(text.as_py())), np.zeros(BUCKETS, int))
            used = np.flatnonzero(counts)
            weights = (counts[used] / counts.max()).astype(np.float16) if len(used) else counts[used]
            packed = used.astype(np.uint16).tobytes()
            place = xxhash.xxh64_intdigest(packed) >> 1
            rows.append((place, label, int(np.searchsorted(used, BUCKETS // 2)), packed, weights.tobytes()))
        yield pa.RecordBatch.from_pylist([dict(zip(SAMPLE.names, r)) for r in rows], SAMPLE)


@dataclass
class QualityModel:
    """Each bucket's share of the margin between the two classes, and the bias."""

    margins: np.ndarray
    bias: float

    def score_text(self, text: str | None) -> float:
        """Probability of good quality, from the whole text; an empty text gets the prior."""
        total, count = 0.0, 0
        for buckets in features(text):
            total += float(self.margins[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + self.bias, -500, 500))))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id, score) for every row; nothing but the text enters the score."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = pa.array([self.score_text(t.as_py()) for t in batch.column(1)], pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["id", "score"])

        picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        return picked.mapInArrow(scan, "id long, score double")

    def keep_good(
        self, docs: DataFrame, threshold: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """The rows that score at least ``threshold``, with all their columns."""
        model = self

        @F.pandas_udf("double")
        def quality(texts):
            return texts.map(model.score_text)

        rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
        scored = rows.select("row", quality(F.coalesce("text", F.lit(""))).alias("score"))
        return scored.where(F.col("score") >= threshold).select("row.*")


def fit(samples: pa.Table, size: int = 16, epochs: int = 8, rate: float = 2.0) -> QualityModel:
    """Train vectors and softmax layer on packed documents by stochastic gradient descent."""
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    # Views of the table's own memory: the sample is held once.
    docs = [
        (label.as_py(), upper.as_py(), np.frombuffer(buckets.as_buffer(), np.uint16), np.frombuffer(weights.as_buffer(), np.float16))
        for label, upper, buckets, weights in zip(*(samples[name] for name in SAMPLE.names[1:]))
    ]
    places = np.lexsort((samples["label"].to_numpy(), samples["place"].to_numpy()))
    steps = epochs * len(docs)
    for step in range(steps):
        if step % len(docs) == 0:
            order = rng.permutation(places)
        label, upper, halves, weights = docs[order[step % len(docs)]]
        buckets, weights = halves.astype(np.int32), weights.astype(np.float32)
        buckets[upper:] += BUCKETS // 2
        mean = weights @ vectors[buckets] / max(weights.sum(), 1)
        odds = layer @ mean + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        pace = np.float32(rate * (1 - step / steps))
        back = error @ layer
        layer -= pace * np.outer(error, mean)
        bias -= np.float32(0.1) * pace * error
        # Weights reach 1 in every document, which keeps rare buckets learning.
        vectors[buckets] -= np.outer(pace * weights, back)
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(id_col: str) -> Column:
    """Whether a document is kept for evaluation: one in five, by the CRC-32 of its id."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_size: int = 6000,
) -> QualityModel:
    """Train on at most ``sample_size`` labelled documents that aren't held out.

    The sample is the same on every run: the ids with the smallest hashes. Only
    its bucket counts reach the driver, at most half a MB a document however long
    the text is. Rows without a label of 0 or 1 or without an id are ignored.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
    sample = (
        usable.select(F.col(id_col).alias("sample_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("sample_id"), "label")
        .limit(sample_size)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(sample), F.col("id") == F.col("sample_id")).select("label", "text")
    kinds = "place long, label int, upper int, buckets binary, weights binary"
    return fit(rows.mapInArrow(_counted, kinds).toArrow())
