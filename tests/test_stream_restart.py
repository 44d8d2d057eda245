"""Stream jobs over several runs, large dictionaries and odd messages. All messages are made up."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from logbrook.streaming import jobs, parsers, transforms
from tests.conftest import assert_same_rows, rows_of

DUMP = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def write_messages(spark, folder, topic, texts, first=0):
    rows = [(None, t.encode(), topic, 0, first + i, None, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DUMP).withColumn("timestamp", F.timestamp_seconds(F.col("offset") + 1_772_000_000))
    df.coalesce(1).write.mode("append").parquet(folder)


def searches(*words):
    return [f"s1,99.0.0.1,20260302101500000,{w}" for w in words]


@pytest.mark.parametrize("job", [jobs.keyword_totals_job, jobs.keyword_updates_job])
def test_second_run_counts_only_new_messages(spark, scratch, monkeypatch, job):
    source = scratch + "/in"
    monkeypatch.setattr(jobs, "DUMP", "*.parquet")
    run = partial(job, spark, source, checkpoint=scratch + "/cp", output=scratch + "/out")
    write_messages(spark, source, "search-log", searches("tea", "tea", "fig"))
    assert sorted(map(tuple, run().collect())) == [("fig", 1), ("tea", 2)]
    write_messages(spark, source, "search-log", searches("tea", "oak"), first=10)
    assert sorted(map(tuple, run().collect())) == [("fig", 1), ("oak", 1), ("tea", 3)]
    with pytest.raises(ValueError):
        job(spark, source, checkpoint=scratch + "/cp")


def test_tables_of_several_files(spark, sf0001, scratch):
    for name in ("text_lines", "broker_messages"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.word_count_stream_job, jobs.batch_word_count_job, jobs.keyword_totals_job, jobs.offset_ranges_job):
        want = rows_of(job(spark, sf0001))
        assert want
        assert_same_rows(rows_of(job(spark, scratch)), want)


@pytest.mark.parametrize("by", [[], ["day"]])
def test_second_run_reads_files_added_to_a_table(spark, scratch, by):
    def add(*lines):
        df = spark.createDataFrame([(line, 1) for line in lines], "value string, day int")
        df.write.mode("append").partitionBy(*by).parquet(scratch + "/text_lines.parquet")

    run = partial(jobs.word_count_stream_job, spark, scratch, checkpoint=scratch + "/cp", output=scratch + "/out")
    add("tea fig", "tea")
    assert sorted(map(tuple, run().collect())) == [("fig", 1), ("tea", 2)]
    add("tea oak")
    assert sorted(map(tuple, run().collect())) == [("fig", 1), ("oak", 1), ("tea", 3)]


def test_dump_partitioned_by_topic(spark, scratch):
    write_messages(spark, scratch + "/in", "search-log", searches("tea", "tea", "fig"))
    spark.read.parquet(scratch + "/in").write.partitionBy("topic").parquet(scratch + "/broker_messages.parquet")
    assert sorted(map(tuple, jobs.keyword_totals_job(spark, scratch).collect())) == [("fig", 1), ("tea", 2)]


def test_topics_without_matching_messages(spark, scratch, monkeypatch):
    source = scratch + "/in"
    write_messages(spark, source, "other", ["x"])
    spark.createDataFrame([], "ip_start bigint, ip_end bigint, region string").write.parquet(scratch + "/ip_ranges.parquet")
    spark.createDataFrame([(" ",)], "value string").write.parquet(scratch + "/text_lines.parquet")
    monkeypatch.setattr(jobs, "records_stream", lambda s, *_: jobs.broker.dump_stream(s, source))
    for job in (jobs.keyword_updates_job, jobs.keyword_totals_job, jobs.search_etl_job, jobs.order_store_job,
                jobs.word_count_stream_job, jobs.batch_word_count_job):
        assert job(spark, scratch).count() == 0, job


def test_odd_json_and_numbers(spark):
    good = '{"device": "d", "deviceType": "t", "signal": %s, "time": %s}'
    texts = [good % (40, 1), good % ("1e30", 2), good % (50, 9_223_372_036_854_775_807)]
    bad = [good % (60, 3) + end for end in (" x", "{}", "]", "], 0", ", 0", ",", "}")] + ["[]", "", "7", None]
    msgs = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts + bad)], "partition int, offset bigint, text string")
    readings = parsers.device_readings(msgs)
    assert [r.reading_time is None for r in readings.collect()] == [False, False, True]
    for stats in (transforms.device_stats(readings), transforms.device_stats_sql(spark, readings, "odd_readings")):
        row = stats.first()
        assert row.count_device == 3 and row.avg_signal == pytest.approx(1e30 / 3)
    calls = msgs.limit(1).select("partition", "offset", F.lit("s,a,b,success,9223372036854775807,5").alias("text"))
    assert parsers.call_records(calls).first().call_time is None
