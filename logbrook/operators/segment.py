"""Dictionary segmentation of short texts (search queries) as a Spark plan.

Rule, applied left to right to each lower-cased text:

* where a dictionary term starts, take the longest such term;
* otherwise a letter or digit (Unicode) starts a token that runs over
  letters and digits until a dictionary term starts or another character
  comes;
* white space is skipped; any other character is a one-character token.

Plan: the caller supplies distinct texts with a weight (how many rows carry
each). At every position, the two characters found there select the term
lengths worth trying (a prefix index built from the dictionary); those
substrings are looked up in the dictionary with a broadcast join (a shuffle
join beyond ``broadcast_rows`` terms); the longest match per position is kept;
the left-to-right walk then runs as a SQL ``aggregate`` over the positions
on the JVM (no Python), reading a precomputed character-class string.
Candidates stay partitioned by text from one fixed-width exchange onward,
so the per-position and per-text aggregations add no shuffle. The
dictionary size is counted before anything is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def char_classes(text) -> Column:
    """A same-length class string: 'a' for a letter or digit, ' ' for white
    space, 'o' for any other character (one class per code point)."""
    alnum = F.regexp_replace(text, r"[\p{L}\p{Nd}]", "a")
    spaced = F.regexp_replace(alnum, r"\s", " ")
    return F.regexp_replace(spaced, r"[^a ]", "o")


def _walk(text, classes, n, matches):
    """Token array of one text from its class string and position -> longest-match-length map."""
    empty = F.array().cast("array<string>")
    init = F.struct(F.lit(1).alias("skip"), F.lit(0).alias("run"), empty.alias("toks"))

    def merge(acc, p):
        m = F.coalesce(F.try_element_at(matches, p), F.lit(0))
        char = F.substring(text, p, 1)
        cls = F.substring(classes, p, 1)
        alnum = cls == "a"
        space = cls == " "
        run = acc["run"]
        # An open letter/digit run ends where a term starts or another character comes.
        close = (run > 0) & ((m > 0) | ~alnum)
        toks = F.when(close, F.concat(acc["toks"], F.array(F.substring(text, run, p - run)))).otherwise(acc["toks"])
        run = F.when(close, F.lit(0)).otherwise(run)
        new_toks = (
            F.when(m > 0, F.concat(toks, F.array(F.substring(text, p, m))))
            .when(space | alnum, toks)
            .otherwise(F.concat(toks, F.array(char)))
        )
        new_run = F.when(m > 0, F.lit(0)).when(alnum, F.when(run > 0, run).otherwise(p)).otherwise(F.lit(0))
        new_skip = F.when(m > 0, p + m).otherwise(acc["skip"])
        stepped = F.struct(new_skip.alias("skip"), new_run.alias("run"), new_toks.alias("toks"))
        # Positions covered by a dictionary match are passed over.
        return F.when(p < acc["skip"], acc).otherwise(stepped)

    def finish(acc):
        tail = F.substring(text, acc["run"], n - acc["run"] + 1)
        return F.when(acc["run"] > 0, F.concat(acc["toks"], F.array(tail))).otherwise(acc["toks"])

    return F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), init, merge, finish)


def _stage_width(texts: DataFrame, bytes_per_task: int = 4 << 20) -> int:
    """Tasks for the segmentation stage: one per ``bytes_per_task`` of distinct
    texts by Catalyst's size estimate, at least the cluster's cores and at
    most the session's shuffle partitions."""
    spark = texts.sparkSession
    upper = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = getattr(spark, "sparkContext", None)
    lower = sc.defaultParallelism if sc is not None else 1
    try:
        size = int(texts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return upper
    return max(lower, min(upper, size // bytes_per_task + 1))


def segment(texts: DataFrame, dictionary: DataFrame, text_col: str = "text", weight_col: str = "weight",
            term_col: str = "term", broadcast_rows: int = 1_000_000,
            partitions: int | None = None) -> DataFrame:
    """Split each text into tokens: one row per (text, weight, token occurrence).

    ``texts`` should hold each text once (with its weight), so the work
    grows with distinct texts rather than with log rows. Empty texts give
    no tokens. ``partitions`` sets the width of the segmentation stage
    (default: from the estimated size of ``texts``).
    """
    terms = dictionary.select(F.col(term_col).alias("_term")).where(
        F.col("_term").isNotNull() & (F.length("_term") > 0)
    )
    stats = terms.agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.length("_term")).alias("lens")).first()
    small = stats["n"] <= broadcast_rows
    lengths = sorted(stats["lens"] or [])

    # Each text expands into many candidates, far more work than its shuffle
    # size suggests, so the width is set here rather than left to adaptive
    # coalescing (which would merge the stage into a few tasks). Hashing on
    # (text, weight) keeps this exchange even when the input is already
    # hashed by text alone, and still satisfies the per-text aggregations
    # below, which group by text and weight, without another shuffle.
    width = partitions or _stage_width(texts)
    base = (
        texts.select(F.col(text_col).alias("_seg_text"), F.col(weight_col).alias("_seg_w"))
        .where(F.length("_seg_text") > 0)
        .repartition(width, "_seg_text", "_seg_w")
    )
    n = F.length("_seg_text")  # characters (code points), as substring counts them

    if lengths:
        # Candidates: at each position, only the term lengths that occur among
        # terms starting with the two characters found there (plus length 1
        # when the dictionary has one-character terms). Each candidate is
        # looked up in the dictionary; only matches go on, with one marker
        # row per text so texts without any match survive.
        hint = F.broadcast if small else (lambda df: df)
        by_prefix = (
            terms.where(F.length("_term") >= 2)
            .groupBy(F.substring("_term", 1, 2).alias("_pfx"))
            .agg(F.collect_set(F.length("_term")).alias("_lens"))
        )
        pos = base.withColumn("_p", F.explode(F.sequence(F.lit(1), n)))
        multi = (
            pos.join(hint(by_prefix), F.substring("_seg_text", F.col("_p"), 2) == F.col("_pfx"), "inner")
            .withColumn("_l", F.explode("_lens"))
            .where(F.col("_p") + F.col("_l") - 1 <= n)
            .select("_seg_text", "_seg_w", "_p", "_l")
        )
        cand = multi
        if lengths[0] == 1:
            cand = cand.unionByName(pos.select("_seg_text", "_seg_w", "_p", F.lit(1).alias("_l")))
        cand = cand.withColumn("_sub", F.substring("_seg_text", F.col("_p"), F.col("_l")))
        hit = cand.join(hint(terms), cand["_sub"] == terms["_term"], "inner").select(
            "_seg_text", "_seg_w", "_p", "_l")
        marker = base.select("_seg_text", "_seg_w", F.lit(1).alias("_p"), F.lit(None).cast("int").alias("_l"))
        per_pos = hit.unionByName(marker).groupBy("_seg_text", "_seg_w", "_p").agg(F.max("_l").alias("_m"))
        per_text = per_pos.groupBy("_seg_text", "_seg_w").agg(
            F.map_from_entries(
                F.collect_list(F.when(F.col("_m").isNotNull(), F.struct("_p", "_m")))
            ).alias("_matches")
        )
    else:
        per_text = base.withColumn("_matches", F.create_map().cast("map<int,int>"))

    toks = _walk(F.col("_seg_text"), char_classes(F.col("_seg_text")), F.length("_seg_text"), F.col("_matches"))
    return per_text.select(
        F.col("_seg_text").alias(text_col),
        F.col("_seg_w").alias(weight_col),
        F.explode(toks).alias("token"),
    )
