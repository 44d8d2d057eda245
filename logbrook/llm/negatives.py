"""Hard negatives for contrastive training, found exactly by inner product.

For each anchor, the positives are the best rows of its own label. A hard
negative of a positive is a row of another label whose score lies in a window
below the positive's.

Anchors that point the same way form clusters. A cluster sorts a block of rows
once by an upper bound that holds for all its members: a row's length times the
cosine of the smallest angle that it can have to a member. Every member walks
down this list and stops where the bound shows that nothing further can be
among its results. Anchors meet all rows, in blocks of bounded size, and the
results of the blocks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbrook.llm.store import stored
from logbrook.session import session_conf

#: Rows in a block, anchors in a block, and rows that a walk looks at in one step.
ROWS, ANCHORS, STEP = 16_384, 1_024, 1_024
#: Anchors that the clusters are fitted on, and the largest number of clusters.
SAMPLE, CLUSTERS = 8_192, 256
#: Products of vectors up to this length, and percentages of them, are exact as doubles.
_EXACT = 2.0**23

HIT = "query long, id long, score long"


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) for every component as a double, or null if the vector has no number in some place."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _directions(vectors: np.ndarray) -> np.ndarray:
    sizes = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(sizes > 0, sizes, 1)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def fit_clusters(anchors: DataFrame) -> np.ndarray:
    """Directions of clusters of anchors, by spherical k-means over a sample of SAMPLE anchors.

    They decide how far a walk goes, not what it finds.
    """
    rows = anchors.select("vector").limit(SAMPLE).toArrow().column(0).combine_chunks()
    sample = _directions(_matrix(rows))
    centres = sample[:: max(1, math.ceil(len(sample) / min(CLUSTERS, math.ceil(len(sample) / 64)))) if len(sample) else 1]
    for _ in range(5):
        nearest = (sample @ centres.T).argmax(axis=1) if len(sample) else []
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sums.any(axis=1, keepdims=True), _directions(sums), centres)
    return centres


def walk(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], count: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """The best rows of each anchor: (query, id, score), at most ``count`` for each query.

    Anchors have query, id, label, vector and the window (low, high) that scores
    must lie in; rows have id, label and vector. Higher scores come first, then
    smaller ids.
    """
    queries, items = anchors["vector"], rows["vector"]
    width = max(queries.shape[1], items.shape[1])
    queries, items = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, items))
    reach, sizes = np.linalg.norm(queries, axis=1), np.linalg.norm(items, axis=1)
    if reach.max(initial=0) > _EXACT or sizes.max(initial=0) > _EXACT:
        raise ValueError(f"vectors longer than {_EXACT:.0f} after scaling have no exact scores; use a smaller scale")
    members = _directions(queries)
    centre = _directions(members.sum(axis=0, keepdims=True))[0]
    spread = np.arccos(np.clip(members[reach > 0] @ centre, -1, 1)).max(initial=0)
    angle = np.arccos(np.clip(_directions(items) @ centre, -1, 1))
    bound = sizes * (np.cos(np.maximum(angle - spread, 0)) + 1e-6)  # more than rounding can take away
    order = np.lexsort((rows["id"], -bound))
    items, bound, ids, labels = items[order], bound[order], rows["id"][order], rows["label"][order]

    least = anchors["low"].astype(float)
    found = [np.empty(0, np.int64)] * 3  # position of the anchor, id, score
    for start in range(0, len(items), STEP):
        active = np.flatnonzero(reach * bound[start] >= least)
        if not len(active):
            break
        part = slice(start, start + STEP)
        scores = queries[active] @ items[part].T
        fits = (scores >= least[active, None]) & (scores <= anchors["high"][active, None])
        fits &= (anchors["label"][active, None] == labels[part]) == same_label
        fits &= anchors["id"][active, None] != ids[part]
        who, what = np.nonzero(fits)
        new = (active[who], ids[part][what], scores[who, what].astype(np.int64))
        found = [np.concatenate(pair) for pair in zip(found, new)]
        order = np.lexsort((found[1], -found[2], found[0]))
        found = [f[order] for f in found]
        first = np.searchsorted(found[0], found[0])
        found = [f[np.arange(len(first)) - first < count] for f in found]
        full = np.flatnonzero(np.bincount(found[0], minlength=len(least)) == count)
        last = np.searchsorted(found[0], full, side="right") - 1
        least[full] = found[2][last]
    return anchors["query"][found[0]], found[1], found[2]


def _columns(items: pa.ListArray) -> dict[str, np.ndarray]:
    rows = items.flatten()
    return {
        f.name: _matrix(rows.field(i)) if f.name == "vector" else rows.field(i).to_numpy(zero_copy_only=False)
        for i, f in enumerate(rows.type)
    }


def best_matches(anchors: DataFrame, blocks: DataFrame, n_blocks: int, centres: np.ndarray, count: int, same_label: bool) -> DataFrame:
    """The best ``count`` rows for each anchor among all blocks: (query, id, score, rank)."""

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        found = _directions(_matrix(pa.array(vectors, pa.list_(pa.float64()))))
        width = min(found.shape[1], centres.shape[1])
        return pd.Series((found[:, :width] @ centres[:, :width].T).argmax(axis=1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                members, rows = (_columns(batch.column(c)[k : k + 1]) for c in (0, 1))
                hits = walk(members, rows, count, same_label)
                yield pa.RecordBatch.from_arrays([pa.array(h, pa.int64()) for h in hits], ["query", "id", "score"])

    placed = stored(anchors.withColumn("cluster", nearest("vector")), "anchors")
    sizes = {r.cluster: r["count"] for r in placed.groupBy("cluster").count().collect()}
    parts = F.create_map(*(F.lit(x) for c, n in sizes.items() for x in (c, math.ceil(n / ANCHORS)))) if sizes else F.lit(None)
    members = (
        placed.withColumn("part", F.monotonically_increasing_id() % (parts[F.col("cluster")] if sizes else F.lit(1)))
        .groupBy("cluster", "part")
        .agg(F.collect_list(F.struct(*anchors.columns)).alias("members"))
    )
    # Merged, not broadcast: either side takes many times its file size in memory.
    pairs = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(blocks.hint("merge"), "block")
    with session_conf(placed.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        hits = stored(pairs.select("members", "rows").mapInArrow(scan, HIT), "matches")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` has vec_id, embedding and label, and may have more columns; rows
    for which ``is_anchor`` holds are anchors. Components are scaled and rounded
    down to whole numbers, so that scores are exact. Rows with a null label, a
    null vector or a component that is null or not finite take no part. A
    shorter vector ends in zeros. Rows with the anchor's own id are never its
    results; otherwise repeated rows count each, as anchors too.

    An anchor's positives are its best ``positives`` rows of the same label; the
    negatives of each are the best ``negatives`` rows of other labels whose
    score is between window[0] and window[1] per cent of the positive's, so a
    positive below zero has none. Scaled vectors longer than 2 ** 23 are refused,
    as their scores would not be exact. Of equal scores the smaller id comes first. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score; a positive
    without negatives has no row.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        quantised(F.col("embedding"), scale).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    rows = stored(usable.withColumn("query", F.monotonically_increasing_id()), "vectors")
    n_blocks = max(1, math.ceil(rows.count() / ROWS))
    grouped = rows.groupBy((F.col("query") % n_blocks).cast("int").alias("block"))
    blocks = stored(grouped.agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows")), "vector_blocks")

    anchors = rows.where("is_anchor").select("query", "id", "label", "vector")
    centres = fit_clusters(anchors)
    anywhere = anchors.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    near = best_matches(anywhere, blocks, n_blocks, centres, positives, True)
    pairs = near.select("query", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(anchors.hint("merge"), "query")
    pairs = stored(pairs.withColumn("pair", F.monotonically_increasing_id()), "positives")

    low, high = (F.col("positive_score") * F.lit(w) for w in window)
    wanted = pairs.select(
        F.col("pair").alias("query"), "id", "label", "vector",
        F.ceil(low / 100).cast("double").alias("low"), F.floor(high / 100).cast("double").alias("high"),
    )
    hard = best_matches(wanted, blocks, n_blocks, centres, negatives, False)
    return hard.select(F.col("query").alias("pair"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        pairs.hint("merge"), "pair"
    ).select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
