"""Jobs over events in time order against plain-Python versions and SQL. All rows are made up or shared tables."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from logbrook.operators.ordered import ranked, running_total, split_at_pauses
from logbrook.plans import orders, orders_sql, telemetry, telemetry_sql
from tests.conftest import assert_same_rows, duck, rows_of

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def at(ms):
    return START + timedelta(milliseconds=ms)


@pytest.mark.parametrize("job, sql", [
    (telemetry.peak_calls_job, telemetry_sql.PEAK_CALLS_SQL),
    (telemetry.alarm_episodes_job, telemetry_sql.ALARM_EPISODES_SQL),
    (orders.customer_value_groups_job, orders_sql.CUSTOMER_VALUE_GROUPS_SQL),
])
def test_jobs_match_sql(spark, sf001, job, sql):
    assert_same_rows(rows_of(job(spark, sf001)), duck(sql, sf001))


def test_running_values_across_ranges(spark):
    rng = random.Random(1)
    events = [("busy" if rng.random() < 0.7 else "calm", rng.randrange(-500, 2000), rng.randrange(-2, 3)) for _ in range(400)]
    df = spark.createDataFrame(events, "key string, t long, x long")
    for width in (7, 100, 100_000):
        got = {(r.key, r.t, r.total) for r in running_total(df, ["key"], "t", "x", width).collect()}
        assert got == {(k, t, sum(x for a, u, x in events if a == k and u <= t)) for k, t, _ in events}
        got = {(r.key, r.t, r.run) for r in split_at_pauses(df, ["key"], "t", 5, width).collect()}
        times = {k: sorted({t for a, t, _ in events if a == k}) for k in ("busy", "calm")}
        assert got == {(k, t, sum(b - a > 5 for a, b in zip(ts, ts[1:]) if b <= t)) for k, ts in times.items() for t in ts}


def test_a_busy_key_is_spread_over_tasks(spark):
    """All events of one key: the only window over them is within ranges of time."""
    df = spark.range(1000).select(F.lit("k").alias("key"), F.col("id").alias("t"), F.lit(1).alias("x"))
    spread = running_total(df, ["key"], "t", "x", 50).groupBy(F.spark_partition_id()).count().count()
    assert spread > 1


def test_ranks_over_the_whole_table(spark, scratch):
    values = random.Random(2).choices(range(50), k=300)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: (r["rank"], r.before) for r in ranked(df, [F.desc("v"), F.asc("id")], "v", scratch).collect()}
    order = sorted(range(300), key=lambda i: (-values[i], i))
    assert got == {i: (n + 1, sum(values[j] for j in order[:n])) for n, i in enumerate(order)}


def test_peak_calls_against_a_sweep(spark):
    rng = random.Random(3)
    calls = [
        (rng.choice("AAAB"), str(rng.randrange(3)), "c", rng.choice(["success"] * 5 + ["fail", "SUCCESS"]), at(rng.randrange(0, 9000, 500)),
         rng.randrange(0, 4000, 500))
        for _ in range(300)
    ]
    calls += [("C", "1", "c", "success", at(0), 500), ("C", "2", "c", "success", at(500), 500), ("D", "1", "c", "success", at(3), 2**62 * 2 - 1)]
    df = spark.createDataFrame(calls + calls[:50], "station_id string, caller string, callee string, status string, call_time timestamp, duration_ms long")
    taken = defaultdict(set)
    for station, caller, callee, status, start, length in calls:
        if status == "success" and length:
            taken[station].add((caller, callee, (start - START) // timedelta(milliseconds=1), length))
    want = set()
    for station, held in taken.items():
        load = {t: sum(s <= t < s + n for _, _, s, n in held) for _, _, t, _ in held}
        best = max(load.values())
        want.add((station, best, min(t for t, n in load.items() if n == best)))
    got = telemetry.peak_calls(df, width_ms=1000).select("station_id", "peak_calls", F.unix_millis("peak_time") - int(START.timestamp() * 1000))
    assert set(map(tuple, got.collect())) == want


def test_alarm_episodes_against_a_plain_walk(spark):
    rng = random.Random(4)
    readings = [(rng.choice(["a", "a", "b", None]), rng.choice([10.0, 30.0, 31.5, 50.0, 60.0]), at(1000 * rng.randrange(150))) for _ in range(250)]
    readings += [("single", 40.0, at(0)), ("quiet", 1.0, at(0)), ("a", 99.0, None)]
    best = defaultdict(dict)
    for device, signal, t in readings:
        if device and t:
            best[device][t] = max(signal, best[device].get(t, signal))
    want = []
    for device, by_time in best.items():
        run = []
        for t in [*sorted(by_time), None]:
            if t and by_time[t] > 30:
                run.append(t)
            elif run:
                want.append((device, run[0], run[-1], len(run), max(by_time[x] for x in run)))
                run = []
    df = spark.createDataFrame(readings, "device string, signal double, reading_time timestamp")
    got = [(r.device, r.start_time.astimezone(timezone.utc), r.end_time.astimezone(timezone.utc), r.readings, r.peak_signal)
           for r in telemetry.alarm_episodes(df, width_ms=10_000).collect()]
    assert sorted(got) == sorted(want)


def test_value_groups_by_exact_shares(spark, scratch):
    totals = [("a", 1, "50"), ("b", 1, "30"), ("c", 2, "15"), ("d", 1, "5"), ("e", 1, "0")]
    df = spark.createDataFrame(totals, "userId string, orders long, m string").selectExpr("userId", "orders", "cast(m as decimal(38,2)) total_money")
    got = {r.userId: (r["rank"], r.value_group) for r in orders.value_groups(df, scratch).collect()}
    assert got == {"a": (1, "A"), "b": (2, "A"), "c": (3, "B"), "d": (4, "C"), "e": (5, "C")}
