"""Stored tables after updates that stop halfway and run again."""

import datetime as dt
import os
import tempfile

import pytest

from gridcast.columns import FEATURE_TABLE_COLUMNS, H
from gridcast.operators import merge
from gridcast.streaming.totals import append_totals, read_totals

T0 = dt.datetime(2024, 1, 31, 22)


def hour(n):
    return T0 + dt.timedelta(hours=n)


@pytest.fixture
def path():
    return os.path.join(tempfile.mkdtemp(prefix="gridcast-stored-"), "t")


def features(spark, values):
    rows = [(hour(n), "S", float(v), 1.0, 2.0, None, "Z", 3.0, 4.0) for n, v in values.items()]
    types = {H: "timestamp_ntz", "Substation": "string", "zone": "string"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'double')}" for c in FEATURE_TABLE_COLUMNS))


def stored(spark, path):
    rows = merge.read_feature_table(spark, path).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {int((r[0] - T0).total_seconds() // 3600): r[2] for r in rows}


def test_an_interrupted_refresh_leaves_the_table_as_it_was_and_can_run_again(spark, path, monkeypatch):
    merge.write_feature_table(features(spark, {n: n for n in range(6)}), path)
    fresh = features(spark, {n: 10 + n for n in range(6) if n != 3})

    def lost(*args):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(merge, "_publish", lost)
        with pytest.raises(RuntimeError):
            merge.replace_hours(spark, path, fresh, hour(2), hour(4))
    assert stored(spark, path) == {n: n for n in range(6)}
    for _ in range(2):
        merge.replace_hours(spark, path, fresh, hour(2) - dt.timedelta(minutes=30), hour(4))
        assert stored(spark, path) == {0: 0, 1: 1, 2: 12, 4: 14, 5: 5}


def test_refreshes_can_empty_the_table_and_the_whole_table_can_be_stored_again(spark, path):
    merge.write_feature_table(features(spark, {0: 1, 1: 2}), path)
    merge.replace_hours(spark, path, features(spark, {}), hour(0), hour(9))
    assert stored(spark, path) == {}
    merge.replace_hours(spark, path, features(spark, {5: 7}), hour(5), hour(5))
    merge.write_feature_table(merge.read_feature_table(spark, path), path)
    assert stored(spark, path) == {5: 7}


def test_replaying_a_half_written_batch_completes_the_totals(spark, path):
    schema = f"{H} timestamp_ntz, Substation string, actuals_substation_total double"
    batch = lambda values: spark.createDataFrame([(hour(n), "S", float(v)) for n, v in values.items()], schema)
    append_totals(path, batch({0: 1, 1: 2, 2: 3}), 0)
    append_totals(path, batch({1: 20}), 1)  # stopped before the rest was written
    append_totals(path, batch({1: 20, 2: 30}), 1)
    assert sorted((r[0], r[2]) for r in read_totals(spark, path).collect()) == [(hour(0), 1), (hour(1), 20), (hour(2), 30)]


def test_replaying_a_half_written_batch_completes_the_readings(spark, path):
    schema = "meter_id long, ts timestamp_ntz, BidMapping string, actual double, received_at timestamp_ntz"
    batch = spark.createDataFrame([(m, hour(0), "B", float(m), hour(m)) for m in range(4)] + [(0, hour(0), "B", None, hour(9))], schema)
    merge.upsert_latest_readings(spark, path, batch.where("meter_id < 2"))
    merge.upsert_latest_readings(spark, path, batch)
    assert sorted((r[0], r[3]) for r in merge.current_readings(spark, path).collect()) == [(0, None), (1, 1), (2, 2), (3, 3)]


def test_the_order_of_the_latest_rows_is_shuffled_once(spark, capsys):
    rows = spark.sql("select id % 3 as k, id as v, if(id < 3, null, id) as at from range(9)")
    latest = merge.latest_per_key(rows, ("k",), "at")
    assert latest.columns == ["k", "v", "at"] and sorted(map(tuple, latest.collect())) == [(0, 6, 6), (1, 7, 7), (2, 8, 8)]
    latest.select("k", "v").explain()
    assert "max(" not in capsys.readouterr().out
