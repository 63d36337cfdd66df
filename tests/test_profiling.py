import duckdb

from partmend.operators import profiling
from partmend.sources.tables import read_table
from tests.conftest import tables
from tests.helpers import reading, readings_df


def test_late_readings_and_bad_partitions(spark):
    day = 1737936000  # 2025-01-27 00:00:00 UTC
    rows = [
        reading(timestamp=day, partition="20250127"),
        reading(timestamp=day - 1, partition="20250127"),
        reading(timestamp=day - 86400 * 2, partition="20250128"),
        reading(timestamp=day - 86400 * 5, partition="2025012"),
        reading(timestamp=day - 86400 * 5, partition="20250230"),
    ]
    out = profiling.late_readings(readings_df(spark, rows)).collect()
    assert sorted((r["partition"], r["days_late"]) for r in out) == [("20250127", 1), ("20250128", 3)]


def test_realm_normalisation_law(spark):
    rows = [
        reading(acct_session_id="a", user_name="  Ana@Fibra.Example "),
        reading(acct_session_id="b", user_name="ana@fibra.example"),
        reading(acct_session_id="c", user_name="x@y@Z"),
        reading(acct_session_id="d", user_name="nobody"),
        reading(acct_session_id="e", user_name=None),
    ]
    out = {(r["realm"]): (r["sessions"], r["users"]) for r in profiling.daily_sessions_by_realm(readings_df(spark, rows)).collect()}
    assert out == {"fibra.example": (2, 1), "z": (1, 1), None: (2, 1)}


def test_histogram_buckets(spark):
    values = [None, -1, 0, 9, 10, 99, 100, 899, 900, 4294967295]
    rows = [reading(input_counter=v, output_counter=0) for v in values]
    out = {(r["counter"], r["bucket"]): r["rows"] for r in profiling.counter_value_histogram(readings_df(spark, rows)).collect()}
    assert out == {
        ("input_counter", "null"): 1, ("input_counter", "negative"): 1, ("input_counter", "0_9"): 2,
        ("input_counter", "10_99"): 2, ("input_counter", "100_899"): 2, ("input_counter", "900_plus"): 2,
        ("output_counter", "0_9"): 10,
    }


def test_diff_live_staged_multiplicities(spark):
    live = readings_df(spark, [reading()] * 3 + [reading(acct_session_id="L")] + [reading(partition="20250101")])
    staged = readings_df(spark, [reading()] + [reading(acct_session_id="S")] * 2)
    out = profiling.diff_live_staged(live, staged).collect()
    assert [tuple(r) for r in out] == [("20250127", 4, 3, 3, 2)]
    r = out[0]
    assert r["rows_live"] - r["only_live"] == r["rows_staged"] - r["only_staged"]


def test_quality_report_against_duckdb(spark):
    df = read_table(spark, tables(), "readings")
    got = {r["partition"]: tuple(r)[1:] for r in profiling.partition_quality_report(df).collect()}
    con = duckdb.connect()
    path = f"{tables()}/readings.parquet"
    exp = con.execute(
        f"""SELECT "partition", count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}' x WHERE x."partition" = r."partition")),
                   count(*) FILTER (WHERE input_counter IS NULL), count(*) FILTER (WHERE output_counter IS NULL),
                   count(*) FILTER (WHERE coalesce(input_counter,0) >= 900 OR coalesce(output_counter,0) >= 900),
                   count(*) FILTER (WHERE input_counter < 0 OR output_counter < 0)
            FROM '{path}' r GROUP BY 1"""
    ).fetchall()
    for row in exp:
        assert got[row[0]][:6] == tuple(row[1:])


def test_top_devices_ranking(spark):
    rows = (
        [reading(device_id="B", input_counter=901)] * 2
        + [reading(device_id="A", input_counter=901)] * 2
        + [reading(device_id="C", input_counter=901)]
        + [reading(device_id=None, input_counter=901)] * 5
        + [reading(device_id="E")]
    )
    out = profiling.top_devices_by_dropped_rows(readings_df(spark, rows), k=2).collect()
    assert [tuple(r) for r in out] == [(1, "A", 2, 2), (2, "B", 2, 2)]


def test_device_share_sums_to_one(spark):
    df = read_table(spark, tables(), "readings")
    shares = [r["share"] for r in profiling.device_skew_report(df).collect()]
    assert abs(sum(shares) - 1.0) < 1e-9
