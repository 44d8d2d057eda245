"""Stream jobs without a SQL statement, checked against plain-Python versions."""

import bisect
import datetime as dt
import ipaddress
import json
import re
import time
from decimal import Decimal

from pyspark.sql import functions as F
from logbrook.streaming import jobs, parsers, runner, transforms


def _ip_number(text):
    if text is None:
        return None
    t = re.sub(r"^[ \t\n\r\f\x0b]+|[ \t\n\r\f\x0b]+$", "", text)
    if not re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", t):
        return None
    parts = [int(p) for p in t.split(".")]
    if any(p > 255 for p in parts):
        return None
    return int(ipaddress.IPv4Address(".".join(str(p) for p in parts)))


class _Regions:
    def __init__(self, rows):
        rows = sorted(rows, key=lambda r: r.ip_start)
        self.starts = [r.ip_start for r in rows]
        self.rows = rows

    def lookup(self, text, fields=(3, 4)):
        n = _ip_number(text)
        i = bisect.bisect_right(self.starts, n) - 1 if n is not None else -1
        if i < 0 or n > self.rows[i].ip_end:
            return tuple("unknown" for _ in fields)
        parts = self.rows[i].region.split("|")
        return tuple(parts[f - 1] for f in fields)


def _money(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = Decimal(str(v))
    except Exception:
        return None
    if not d.is_finite():
        return None
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0")
        s = s + "0" if s.endswith(".") else s
    else:
        s += ".0"
    return s


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _orders(spark, data_dir):
    msgs = (spark.read.parquet(data_dir + "/broker_messages.parquet")
            .where("topic = 'order-events'").select("partition", "offset", "timestamp", "value").collect())
    out = []
    for m in msgs:
        try:
            doc = json.loads(bytes(m.value).decode("utf-8"), parse_float=Decimal)
        except Exception:
            continue
        if isinstance(doc, dict):
            out.append((m, doc))
    return out


def _expected_etl(spark, data_dir):
    regions = _Regions(spark.read.parquet(data_dir + "/ip_ranges.parquet").collect())
    expected = []
    for m, doc in _orders(spark, data_dir):
        status = _text(doc.get("orderStatus"))
        if doc.get("orderId") is None or status is None or not re.fullmatch(r"\s*[+-]?0+\s*", status):
            continue
        province, city = regions.lookup(_text(doc.get("ip")))
        body = {
            "orderId": _text(doc.get("orderId")), "userId": _text(doc.get("userId")),
            "orderTime": _text(doc.get("orderTime")), "ip": _text(doc.get("ip")),
            "orderMoney": _money(doc.get("orderMoney")), "orderStatus": 0,
            "province": province, "city": city,
        }
        expected.append((m, {k: v for k, v in body.items() if v is not None}))
    return expected


def test_order_etl_matches_python(spark, sf001):
    want = sorted((d["orderId"], json.dumps(d, sort_keys=True)) for _, d in _expected_etl(spark, sf001))
    got = sorted((r.key, json.dumps(json.loads(r.value), sort_keys=True))
                 for r in jobs.order_etl_job(spark, sf001).collect())
    assert got == want


def test_order_store_matches_python(spark, sf001):
    latest = {}
    for m, d in _expected_etl(spark, sf001):
        order = (m.timestamp, m.partition, m.offset)
        if d["orderId"] not in latest or order > latest[d["orderId"]][0]:
            latest[d["orderId"]] = (order, d)
    want = sorted(
        tuple(None if d.get(f) is None else str(d.get(f)) for f in jobs.STORE_FIELDS)
        for _, d in latest.values()
    )
    got = sorted(tuple(r) for r in jobs.order_store_job(spark, sf001).collect())
    assert got == want


def test_order_totals_brute_force(spark):
    # Made-up order messages: a redelivered copy, a later status change, an
    # unknown address, a quoted amount, a missing id and broken JSON.
    ranges = spark.createDataFrame([(16777216, 16777471, "C|0|P1|C1|isp")], "ip_start long, ip_end long, region string")
    docs = [
        '{"orderId":"a","ip":"1.0.0.1","orderMoney":10.5,"orderStatus":0}',
        '{"orderId":"a","ip":"1.0.0.1","orderMoney":10.5,"orderStatus":0}',
        '{"orderId":"a","ip":"1.0.0.1","orderMoney":10.5,"orderStatus":3}',
        '{"orderId":"b","ip":"9.9.9.9","orderMoney":"2.25","orderStatus":0}',
        '{"orderId":"c","ip":"1.0.0.2","orderMoney":1,"orderStatus":1}',
        '{"ip":"1.0.0.1","orderMoney":5,"orderStatus":0}',
        '{"orderId":"d","ip":"1.0.0.9","orderMo',
    ]
    msgs = spark.createDataFrame([(0, i, dt.datetime(2026, 3, 1), d) for i, d in enumerate(docs)],
                                 "partition int, offset long, timestamp timestamp, text string")
    got = {(r.scope, r.province, r.city): (r.orders, float(r.total_money))
           for r in transforms.order_totals_by_region(parsers.order_records(msgs), ranges).collect()}
    assert got == {
        ("all", None, None): (2, 12.75),
        ("province", "P1", None): (1, 10.5),
        ("province", "unknown", None): (1, 2.25),
        ("city", "P1", "C1"): (1, 10.5),
        ("city", "unknown", "unknown"): (1, 2.25),
    }


def _stage_word_lines(spark, folder, batches):
    # Made-up timed word lines in the broker layout, one folder per batch.
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    offset = 0
    for i, lines in enumerate(batches):
        rows = []
        for ln in lines:
            rows.append((None, ln.encode(), "word-lines", 0, offset, dt.datetime(2026, 3, 1, 12), 0))
            offset += 1
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{i}")
        time.sleep(1.1)
    return folder + "/part-*/*.parquet"


def test_watermark_drops_late_lines(spark, scratch):
    # A batch filters late lines with the watermark reached before the
    # previous batch, so the late line of batch 2 still counts and the one of
    # batch 3 (watermark 10:20:00 by then) is dropped.
    glob = _stage_word_lines(spark, scratch + "/in", [
        ["2026-03-01 10:00:01,cat"],
        ["2026-03-01 10:30:00,dog"],
        ["2026-03-01 10:00:02,cat", "2026-03-01 10:30:01,dog"],
        ["2026-03-01 10:00:03,cat"],
    ])
    from logbrook.sources import broker

    words = parsers.timed_words(broker.topic(broker.dump_stream(spark, glob, max_files_per_trigger=1), "word-lines"))
    counts = transforms.window_word_counts(words, "10 seconds", "5 seconds", watermark="10 minutes")
    runner.run_available(counts, scratch + "/cp", "update",
                         foreach_batch=runner.batch_partition_writer(scratch + "/out"), partitions=2)
    final = runner.latest_per_key(runner.read_batches(spark, scratch + "/out"), ["window_start", "window_end", "word"])
    got = sorted((r.window_start.strftime("%H:%M:%S"), r.word, r["count"]) for r in final.collect())
    assert got == [("09:59:55", "cat", 2), ("10:00:00", "cat", 2),
                   ("10:29:55", "dog", 2), ("10:30:00", "dog", 2)]

    no_wm = transforms.window_word_counts(
        parsers.timed_words(broker.topic(broker.read_dump(spark, glob), "word-lines")), "10 seconds", "5 seconds")
    assert {(r.word, r["count"]) for r in no_wm.where("word = 'cat'").collect()} == {("cat", 3)}


def test_device_signal_forms(spark):
    # Made-up device messages: number, quoted number, fractional, null, text, broken JSON.
    docs = ['{"device":"d1","deviceType":"t","signal":40}', '{"device":"d2","deviceType":"t","signal":"35.5"}',
            '{"device":"d3","deviceType":"t","signal":30.01}', '{"device":"d4","deviceType":"t","signal":null}',
            '{"device":"d5","deviceType":"t","signal":"high"}', '{"device":"d6","deviceType":"t","sig',
            '{"device":"d7","deviceType":null,"signal":50}', '{"device":"d8","deviceType":"t","signal":30}']
    msgs = spark.createDataFrame([(d,) for d in docs], "text string")
    got = {r.deviceType: (r.count_device, r.avg_signal)
           for r in transforms.device_stats(parsers.device_readings(msgs)).collect()}
    assert got == {"t": (3, 35.17), None: (1, 50.0)}
    fields = parsers.device_fields(msgs.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)))
    sig = [r.signal for r in fields.collect()]
    assert sig[:5] == ["40", "35.5", "30.01", None, "high"] and sig[5] is None


def test_order_etl_restart_keeps_partition_order(spark, sf0001, scratch):
    from logbrook.sources import broker
    from logbrook.streaming.replay import split_dump

    orders = broker.read_dump(spark, sf0001 + "/broker_messages.parquet").where("topic = 'order-events'")
    pattern = split_dump(orders, scratch + "/in", 3)
    ranges = spark.read.parquet(sf0001 + "/ip_ranges.parquet")

    def start():
        return jobs.start_order_etl(broker.dump_stream(spark, pattern, max_files_per_trigger=1), ranges,
                                    scratch + "/cp", folder=scratch + "/out", trigger={"processingTime": "1 second"})

    q = start()
    runner.wait_for_batches(q, 1)
    q.stop()
    q = start()
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(scratch + "/out")
    uninterrupted = transforms.open_orders_json(parsers.order_records(broker.topic(orders, "order-events")), ranges)
    assert sorted(map(tuple, got.select("key", "value").collect())) == sorted(
        map(tuple, uninterrupted.select("key", "value").collect()))
    # Each file holds a later time range, so within a partition the output of
    # later batches never carries smaller offsets.
    per_file = got.withColumn("_file", F.input_file_name()).groupBy("partition", "_file").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.min("timestamp").alias("t")).collect()
    by_part = {}
    for r in sorted(per_file, key=lambda r: r.t):
        by_part.setdefault(r.partition, []).append((r.lo, r.hi))
    for ranges_ in by_part.values():
        assert all(a[1] < b[0] for a, b in zip(ranges_, ranges_[1:]))
