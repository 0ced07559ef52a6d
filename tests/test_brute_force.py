"""Operators against plain-Python brute force on small generated rows with nulls and repeats."""

import datetime as dt
import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.columns import H, S, TARGET
from gridcast.operators import cleaning
from gridcast.operators.joins import join_on
from gridcast.operators.merge import current_readings, upsert_latest_readings, write_partitioned

FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.sampled_from(["a", "b", "B", None])
vals = st.integers(min_value=-3, max_value=3)
T0 = dt.datetime(2023, 3, 11, 20)


@FAST
@given(st.lists(st.tuples(keys, vals), max_size=8), st.lists(st.tuples(keys, vals), max_size=8),
       st.sampled_from(["inner", "left", "full", "left_semi", "left_anti"]))
def test_null_safe_join_matches_brute_force(spark, left, right, how):
    ldf = spark.createDataFrame(left, "k string, x int")
    rdf = spark.createDataFrame(right, "k string, y int")
    got = Counter(tuple(r) for r in join_on(ldf, rdf, ["k"], how).collect())
    want = Counter()
    for lk, x in left:
        matches = [y for rk, y in right if rk == lk]
        if how in ("inner", "left", "full"):
            for y in matches:
                want[(lk, x, y)] += 1
            if not matches and how in ("left", "full"):
                want[(lk, x, None)] += 1
        elif how == "left_semi" and matches:
            want[(lk, x)] += 1
        elif how == "left_anti" and not matches:
            want[(lk, x)] += 1
    if how == "full":
        for rk, y in right:
            if not any(lk == rk for lk, _ in left):
                want[(rk, None, y)] += 1
    assert got == want


hours = st.integers(min_value=0, max_value=40)


@FAST
@given(
    st.lists(st.tuples(hours, st.sampled_from(["A", "a", "b "])), max_size=10),
    st.lists(st.tuples(st.sampled_from(["A", "B ", "b ", None]), hours, hours), max_size=5),
)
def test_exclusion_periods_match_brute_force(spark, rows, periods):
    def t(n):
        return T0 + dt.timedelta(hours=n)

    df = spark.createDataFrame([(t(n), s, 1.0) for n, s in rows], f"{H} timestamp_ntz, {S} string, {TARGET} double")
    pdf = spark.createDataFrame([(s, t(a), t(b), "made-up reason") for s, a, b in periods],
                                "Substation string, period_start timestamp_ntz, period_end timestamp_ntz, reason string")
    got = Counter((r[H], r[S]) for r in cleaning.exclude_periods(df, pdf).collect())
    want = Counter(
        (t(n), s) for n, s in rows
        if not any(a <= n <= b and (ps is None or ps.upper() == s.upper()) for ps, a, b in periods)
    )
    assert got == want


@FAST
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 2), st.integers(0, 3), vals), min_size=1, max_size=10),
       st.randoms())
def test_upsert_keeps_the_latest_arrival_whatever_the_batch_order(spark, readings, rnd):
    # Made-up readings: (meter, interval, arrival, value); equal keys and arrivals are copies.
    first = {}
    for m, i, a, v in readings:
        first.setdefault((m, i, a), v)
    rows = [(m, T0 + dt.timedelta(hours=i), "BM", float(first[(m, i, a)]), T0 + dt.timedelta(days=1, hours=a))
            for m, i, a, _ in readings]
    schema = "meter_id bigint, ts timestamp_ntz, BidMapping string, actual double, received_at timestamp_ntz"
    batches = [rows[j::3] for j in range(3)] + [rows[:2]]
    rnd.shuffle(batches)
    table = os.path.join(tempfile.mkdtemp(prefix="gridcast-upsert-"), "t")
    for b in batches:
        if b:
            upsert_latest_readings(spark, table, spark.createDataFrame(b, schema))
    got = sorted(tuple(r) for r in current_readings(spark, table).collect())
    latest = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in latest or r[4] > latest[k][4]:
            latest[k] = r
    assert got == sorted(latest.values())


def test_partitioned_writes_split_a_heavy_day_and_keep_light_days_whole(spark):
    # Eight in ten rows fall on one day; the others spread over two more days.
    day = F.when(F.col("id") % 10 < 8, F.lit("2024-01-01")).otherwise(
        F.concat(F.lit("2024-01-0"), (F.col("id") % 10).cast("string")))
    rows = spark.range(0, 400_000, numPartitions=8).select(day.cast("date").alias("day"), "id", F.rand(1).alias("x"))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "512KB")
    try:
        table = os.path.join(tempfile.mkdtemp(prefix="gridcast-parts-"), "t")
        write_partitioned(rows, table, "day")
    finally:
        spark.conf.set(key, before)
    files = {
        d: len([f for f in os.listdir(os.path.join(table, d)) if f.endswith(".parquet")])
        for d in os.listdir(table) if d.startswith("day=")
    }
    assert files["day=2024-01-01"] > 1
    assert files["day=2024-01-08"] == files["day=2024-01-09"] == 1
    back = spark.read.parquet(table)
    assert back.count() == 400_000 and back.select("id").distinct().count() == 400_000


def test_windowed_stream_matches_watermark_rules_over_two_runs(spark):
    from gridcast.streaming.common import feed_schema, run_available
    from gridcast.streaming.windowed import start_windowed_readings_stream

    schema = feed_schema("meter_readings")
    names = [f.name for f in schema.fields]
    day = dt.datetime(2024, 3, 10)

    def reading(meter, mapping, hour, minute, actual):
        ts = day + dt.timedelta(hours=hour, minutes=minute)
        row = {"meter_id": meter, "BidMapping": mapping, "ts": ts, "actual": actual, "received_at": ts}
        return tuple(row[n] for n in names)

    first = [
        reading(1, "a", h, m, float(h) if h % 3 else None)
        for h in range(0, 10) for m in (0, 30)
    ] + [reading(2, None, 4, 15, 2.5), reading(3, "b", 9, 59, float("nan"))]
    # The second run brings rows behind the watermark (dropped), rows of windows
    # still open (kept) and rows that move the watermark on.
    second = [
        reading(1, "a", 2, 10, 100.0), reading(2, "b", 6, 5, 7.0), reading(1, "a", 8, 45, 1.0),
        reading(3, "b", 9, 1, 4.0), reading(2, None, 14, 0, 3.0), reading(1, "a", 12, 20, None),
    ]
    delay = dt.timedelta(hours=2)

    watermark, kept = None, []
    for batch in (first, second):
        for r in batch:
            row = dict(zip(names, r))
            start = row["ts"].replace(minute=0, second=0, microsecond=0)
            if watermark is None or start + dt.timedelta(hours=1) > watermark:
                kept.append((start, row["BidMapping"], row["actual"]))
        latest = max(dict(zip(names, r))["ts"] for r in batch) - delay
        watermark = latest if watermark is None else max(watermark, latest)
    expected = {}
    for start, mapping, actual in kept:
        if start + dt.timedelta(hours=1) <= watermark:
            n, s = expected.get((start, mapping), (0, 0.0))
            real = actual is not None and actual == actual
            expected[(start, mapping)] = (n + 1, s + (actual if real else 0.0))

    root = tempfile.mkdtemp(prefix="gridcast-windowed-")
    inbox, out, ckpt = (os.path.join(root, n) for n in ("inbox", "out", "ckpt"))
    for batch in (first, second):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(inbox)
        run_available(start_windowed_readings_stream(spark, inbox, out, ckpt))
    rows = spark.read.parquet(out).collect()
    got = {(r["window_start"], r["BidMapping"]): (r["readings"], r["actual_sum"]) for r in rows}
    assert len(got) == len(rows)
    assert set(got) == set(expected)
    for k, (n, s) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - s) < 1e-9, (k, got[k], (n, s))
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(hours=1) for r in rows)


@FAST
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from(["train", "test"]),
                          st.one_of(st.none(), vals), st.one_of(st.none(), vals)), max_size=12))
def test_standardize_matches_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(T0 + dt.timedelta(hours=i), s, split, None if x is None else float(x), None if y is None else float(y))
         for i, (s, split, x, y) in enumerate(rows)],
        f"{H} timestamp_ntz, {S} string, split string, x double, y double",
    )
    got = {r[H]: (r["x"], r["y"]) for r in cleaning.standardize_features(df, ("x", "y")).collect()}

    def scaled(sub, v, col):
        train = [r[col] for r in rows if r[0] == sub and r[1] == "train" and r[col] is not None]
        if v is None or not train:
            return None
        m = sum(train) / len(train)
        sd = (sum((t - m) ** 2 for t in train) / len(train)) ** 0.5
        return (v - m) / sd if min(train) < max(train) else v - m

    assert len(got) == len(rows)
    for i, (s, _, x, y) in enumerate(rows):
        for col, v, g in ((2, x, got[T0 + dt.timedelta(hours=i)][0]), (3, y, got[T0 + dt.timedelta(hours=i)][1])):
            want = scaled(s, v, col)
            assert (g is None) == (want is None), (rows, i, col)
            if want is not None:
                assert abs(g - want) < 1e-9, (rows, i, col, g, want)
