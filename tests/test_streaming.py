import time

from pyspark.sql import functions as F

from logbrook.plans import text_sql
from logbrook.streaming import jobs, parsers, runner, transforms
from logbrook.streaming import streaming_sql as sq
from tests.conftest import assert_same_rows, duck, rows_of


def test_topic_parsers_match_sql(spark, sf001):
    for job, sql in [
        (jobs.search_stream_parse_job, sq.SEARCH_RECORDS_SQL),
        (jobs.call_log_parse_job, sq.CALL_RECORDS_SQL),
        (jobs.device_json_fields_job, sq.DEVICE_FIELDS_SQL),
    ]:
        assert_same_rows(rows_of(job(spark, sf001)), duck(sql, sf001))


def test_stream_jobs_match_sql(spark, sf001):
    for job, sql in [
        (jobs.keyword_totals_job, sq.KEYWORD_TOTALS_SQL),
        (jobs.keyword_updates_job, sq.KEYWORD_TOTALS_SQL),
        (jobs.deduplicate_job, sq.FIRST_EVENTS_SQL),
        (jobs.device_stats_job, sq.DEVICE_STATS_SQL),
        (jobs.device_stats_sql_job, sq.DEVICE_STATS_SQL),
        (jobs.call_filter_job, sq.SUCCESSFUL_CALLS_SQL),
        (jobs.call_filter_continuous_job, sq.SUCCESSFUL_CALLS_SQL),
        (jobs.sliding_window_job, sq.WINDOW_WORD_COUNTS_SQL),
        (jobs.offset_ranges_job, sq.OFFSET_RANGES_SQL),
        (jobs.topic_union_job, sq.TOPIC_UNION_SQL),
        (jobs.search_etl_job, sq.SEARCH_ETL_LINES_SQL),
        (jobs.word_count_stream_job, text_sql.WORD_COUNT_SQL),
        (jobs.socket_word_count_job, text_sql.WORD_COUNT_SQL),
        (jobs.word_count_upsert_job, text_sql.WORD_COUNT_SQL),
        (jobs.keyword_region_totals_job, sq.KEYWORD_REGION_TOTALS_SQL),
        (jobs.station_call_stats_job, sq.STATION_CALL_STATS_SQL),
        (jobs.device_minute_stats_job, sq.DEVICE_MINUTE_STATS_SQL),
    ]:
        assert_same_rows(rows_of(job(spark, sf001)), duck(sql, sf001))


def test_checkpoint_resume_counts_once(spark, sf001):
    assert_same_rows(rows_of(jobs.checkpoint_resume_job(spark, sf001)), duck(sq.KEYWORD_TOTALS_SQL, sf001))


def test_order_jobs(spark, sf001):
    import json

    etl = jobs.order_etl_job(spark, sf001).collect()
    assert etl, "open orders expected"
    for r in etl[:200]:
        doc = json.loads(r.value)
        assert doc["orderId"] == r.key and doc["orderStatus"] == 0
        assert isinstance(doc["orderMoney"], str) and "." in doc["orderMoney"]
        assert not doc["orderMoney"].endswith("0") or doc["orderMoney"].endswith(".0")
        assert "province" in doc and "city" in doc
    store = jobs.order_store_job(spark, sf001)
    assert store.count() == store.select("orderId").distinct().count()
    assert store.count() == len({r.key for r in etl})
    totals = {r.scope: r for r in jobs.order_totals_job(spark, sf001).where("scope = 'all'").collect()}
    assert totals["all"].orders > 0


def test_money_text(spark):
    df = spark.createDataFrame([("281.40",), ("12",), ("0.5",), ("abc",), (None,), ("100.000",)], "m string")
    got = [r.t for r in df.select(parsers.money_text(F.col("m")).alias("t")).collect()]
    assert got == ["281.4", "12.0", "0.5", None, None, "100.0"]


def test_sliding_window_known_answer(spark, scratch):
    lines = ["2026-03-02 17:20:01,tea", "2026-03-02 17:20:04,tea fig tea", "2026-03-02 17:20:09,oak",
             "2026-03-02 17:20:10,fig oak"]
    msgs = spark.createDataFrame([(ln,) for ln in lines], "text string")
    got = transforms.window_word_counts(parsers.timed_words(msgs)).collect()
    table = {}
    for r in got:
        table.setdefault(r.window_start.strftime("%H:%M:%S"), {})[r.word] = r["count"]
    assert table == {
        "17:19:55": {"tea": 3, "fig": 1},
        "17:20:00": {"tea": 3, "fig": 1, "oak": 1},
        "17:20:05": {"oak": 2, "fig": 1},
        "17:20:10": {"fig": 1, "oak": 1},
    }


def test_update_complete_and_per_batch_semantics(spark, scratch):
    """Three batches: per-batch counts reset, update mode emits only changed
    keys; a restart keeps the totals."""

    src = scratch + "/lines"
    batches = [["a b", "a"], ["b c"], ["a"]]
    for i, b in enumerate(batches):
        spark.createDataFrame([(x,) for x in b], "value string").coalesce(1).write.parquet(f"{src}/part-{i}")
        time.sleep(1.1)
    stream = lambda: jobs.text_stream(spark, src + "/part-*/*.parquet", glob=None, max_files=1)

    per_batch = scratch + "/per_batch"
    write = runner.batch_partition_writer(per_batch)
    from logbrook.plans.text import word_count

    runner.run_available(stream(), scratch + "/cp1", "append", foreach_batch=lambda b, i: write(word_count(b), i))
    got = sorted((r.batch_id, r.word, r["count"]) for r in runner.read_batches(spark, per_batch).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (2, "a", 1)]

    updates = scratch + "/updates"
    runner.run_available(transforms.running_word_count(stream()), scratch + "/cp2", "update",
                         foreach_batch=runner.batch_partition_writer(updates), partitions=2)
    got = sorted((r.batch_id, r.word, r["count"]) for r in runner.read_batches(spark, updates).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "b", 2), (1, "c", 1), (2, "a", 3)]

    # Restart: a fourth file arrives after the first run stopped.
    spark.createDataFrame([("c",)], "value string").coalesce(1).write.parquet(f"{src}/part-3")
    runner.run_available(transforms.running_word_count(stream()), scratch + "/cp2", "update",
                         foreach_batch=runner.batch_partition_writer(updates), partitions=2)
    final = {r.word: r["count"] for r in runner.latest_per_key(runner.read_batches(spark, updates), ["word"]).collect()}
    assert final == {"a": 3, "b": 2, "c": 2}


def test_continuous_trigger_runs_call_filter(spark, scratch):
    rate = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    # Made-up call lines built from the rate counter: every third one fails.
    calls = rate.select(
        F.concat_ws(",", F.lit("st1"), F.lit("+99-1"), F.lit("+99-2"),
                    F.when(F.col("value") % 3 == 0, "fail").otherwise("success"),
                    F.lit("1000"), F.lit("5")).alias("text")
    )
    q = jobs.start_call_filter_continuous(calls, scratch + "/cp", topic_name="calls_ok")
    try:
        time.sleep(6)
    finally:
        q.stop()
    rows = spark.sql("SELECT value FROM calls_ok").collect()
    assert rows and all(r.value.split(",")[3] == "success" for r in rows)



def test_stream_jobs_leave_the_callers_session_alone(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    child = jobs.stream_session(spark, state_partitions=3)
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert child.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    jobs.keyword_totals_job(spark, sf0001).count()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_call_filter_plan_is_map_only(spark, sf0001):
    from logbrook.sources import broker

    msgs = broker.topic(broker.read_dump(spark, sf0001 + "/broker_messages.parquet"), "station-log")
    plan = parsers.successful_calls(msgs)._jdf.queryExecution().executedPlan().toString()
    for node in ("Exchange", "Aggregate", "Join", "Sort", "EvalPython"):
        assert node not in plan
    assert "EqualTo(topic,station-log)" in plan  # the topic filter reaches the Parquet scan
