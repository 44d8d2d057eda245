"""Source mixing and the whole pipeline. All documents are made up for the tests."""

import math
import random
from collections import Counter

import corpus_pipeline
from logbrook.llm.mixing import mix_sources, target_rates, tempered_rates
from logbrook.session import table_path

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def test_copies_follow_the_poisson_distribution(spark):
    n = 20_000
    docs = spark.range(3 * n).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text", "element_at(array('a', NULL, 'c'), int(id % 3) + 1) AS source",
        "'x' AS row", "1 AS copy", "2 AS sums",
    )
    rates = spark.createDataFrame([("a", 0.4), (None, 40.0), ("c", 0.0), ("d", 2.0), ("e", None)], "source string, rate double")
    mixed = mix_sources(docs, rates, copy_col="copy_number")
    assert mixed.columns == [*docs.columns, "copy_number"]
    counts = {(r.source, r.doc_id): r["count"] for r in mixed.groupBy("source", "doc_id").count().collect()}
    assert {source for source, _ in counts} == {"a", None}
    for source, rate in (("a", 0.4), (None, 40.0)):
        own = Counter(c for (s, _), c in counts.items() if s == source)
        own[0] = n - own.total()
        for k in range(80):
            expected = n * math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            assert abs(own[k] - expected) < 5 * math.sqrt(expected) + 5
    order = [r.doc_id for r in mixed.select("doc_id").limit(2000).collect()]
    assert sum(a < b for a, b in zip(order, order[1:])) < 0.6 * len(order)
    assert mixed.exceptAll(mix_sources(docs.repartition(7), rates, copy_col="copy_number")).count() == 0


def test_tempered_rates(spark):
    docs = spark.createDataFrame([("a",)] * 90 + [(None,)] * 10, "source string")
    found = {r.source: r.rate for r in tempered_rates(docs).collect()}
    weights = {"a": math.sqrt(90), None: math.sqrt(10)}
    for source, n in (("a", 90), (None, 10)):
        assert math.isclose(found[source], 100 * weights[source] / sum(weights.values()) / n)
    assert tempered_rates(docs.limit(0)).count() == 0
    idle = spark.createDataFrame([("a", 5, 0.0), ("b", 0, 0.0)], "source string, n long, weight double")
    assert {r.rate for r in target_rates(idle).collect()} == {None}


def test_pipeline_stages(spark, scratch):
    rng = random.Random(4)
    good = ("the river carried small boats past quiet gardens while people talked about harvest and old letters from "
            "distant towns where winter came early").split()
    poor = "click buy win free prize now deal offer zzz xqj wvv 0000 !!!! $$$$ subscribe".split()
    leak = "a benchmark asks which of the seven lighthouses was built before the harbour wall and by whom"
    rows = [(i, " ".join(rng.choices(poor if i % 4 == 0 else good, k=200))) for i in range(400)]
    rows = [(i, f"{t} {leak} {t}" if i % 50 == 7 else t) for i, t in rows]
    rows += [(1000, rows[1][1]), (1001, rows[2][1] + " end"), (None, None), (1002, ""), (1003, None)]
    docs = spark.createDataFrame([(i, t, "en", "web" if (i or 0) % 3 else None, 1) for i, t in rows], DOCS)
    docs.write.parquet(table_path(scratch, "documents"))
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    labels.write.parquet(table_path(scratch, "labels"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(table_path(scratch, "benchmark"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = Counter(r.doc_id for r in docs.collect())
    quality, exact, near, clean, mixed = kept.values()
    assert sum(i % 4 == 0 for i in quality if i and i < 400) < 5 and sum(i % 4 != 0 for i in quality if i and i < 400) > 290
    assert 1 not in exact and 1000 in exact and {2, 1001} <= set(exact)
    assert 2 in near and 1001 not in near
    assert set(near) - set(clean) == {i for i in near if i and i % 50 == 7 and i < 400}
    assert set(mixed) <= set(clean) and 0.7 * clean.total() < mixed.total() < 1.3 * clean.total()
    assert corpus_pipeline.run(spark, scratch).columns == ["doc_id", "text", "lang", "source", "n_chars"]
