"""Histograms, sampling, latest rows and profiles on hand-made values."""

import datetime

from ludex.operators.histogram import auto_histogram, binned_density, fixed_histogram
from ludex.operators.latest import latest_rows
from ludex.operators.profiling import column_profile, describe_numeric


def test_fixed_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 99, 100, 250, 3000, 3001, -1, None]], "v bigint")
    rows = fixed_histogram(df, "v", 0, 3000, 30).collect()
    assert len(rows) == 30 and rows[0].bin == 1 and rows[-1].bin == 30
    n = {r.bin: r.n for r in rows}
    assert n[1] == 2 and n[2] == 1 and n[3] == 1 and n[30] == 1
    assert sum(n.values()) == 5
    assert rows[1].lower == 100.0 and rows[1].upper == 200.0


def test_auto_histogram_single_value_and_range(spark):
    same = spark.createDataFrame([(7,), (7,), (None,)], "v bigint")
    rows = auto_histogram(same, "v", 30).collect()
    assert rows[0].n == 2 and sum(r.n for r in rows) == 2
    assert all(r.lower == 7.0 and r.upper == 7.0 for r in rows)
    spread = spark.createDataFrame([(v,) for v in range(0, 31)], "v bigint")
    rows = auto_histogram(spread, "v", 30).collect()
    assert sum(r.n for r in rows) == 31 and rows[-1].n == 2


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([(float(v % 50),) for v in range(500)], "v double")
    rows = binned_density(df, "v", grid_points=400).collect()
    xs = [r.x for r in rows]
    area = sum(r.density for r in rows) * (xs[1] - xs[0])
    assert 0.8 < area < 1.05


def test_column_profile_counts_rows_and_values(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a bigint, `b.c` string")
    got = [tuple(r) for r in column_profile(df, "t").collect()]
    assert got == [("t", "a", "bigint", 3, 2), ("t", "b.c", "string", 3, 1)]


def test_latest_rows_keep_ties(spark):
    t1, t2 = datetime.datetime(2017, 1, 1), datetime.datetime(2017, 2, 1)
    df = spark.createDataFrame([("a", t1, 1), ("a", t2, 2), ("a", t2, 3), ("b", t1, 4)], "k string, ts timestamp_ntz, v int")
    assert sorted(r.v for r in latest_rows(df, "k", "ts").collect()) == [2, 3, 4]


def test_describe_numeric_exact_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v bigint")
    r = describe_numeric(df, ["v"], "t").first()
    assert (r["count"], r["q25"], r["median"], r["q75"], r["min"], r["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    one = describe_numeric(spark.createDataFrame([(5,)], "v bigint"), ["v"], "t").first()
    assert one["std"] is None


def test_first_and_last_rows_follow_the_order(spark):
    from ludex.operators.ranking import first_rows, last_rows

    df = spark.createDataFrame([(i, f"line {i}") for i in (5, 3, 9, 1, 7)], "line_no bigint, text string")
    assert [r.line_no for r in first_rows(df, 2, ["line_no"]).collect()] == [1, 3]
    assert [r.line_no for r in last_rows(df, 2, ["line_no"]).collect()] == [7, 9]
