"""Swaps that move no rows, and the release of backups."""

import glob
import os

from partmend.jobs import locations, swap
from partmend.operators.comparison import equal_days
from tests.helpers import bag, reading, readings_df
from tests.test_swap import LIVE, STAGED, _content, _table


def files_below(scratch):
    return {(path, os.path.getmtime(path)) for path in glob.glob(f"{scratch}/**/*.parquet", recursive=True)}


def test_swap_and_restore_write_no_rows(spark, scratch):
    live, staged, backup = (_table(spark, scratch, rows) for rows in (LIVE, STAGED, []))
    before = files_below(scratch)
    days = ["20250101", "20250102", "20250103", "20250104"]
    found = [s.status for s in locations.swap_locations_job(spark, live, staged, backup, days)]
    assert found == ["promoted", "kept_original", "created", "missing"]
    assert _content(spark, live) == bag([("S", "20250101"), ("L", "20250102"), ("L", "20250102"), ("S", "20250103")])
    assert _content(spark, backup) == bag([("L", "20250101"), ("L", "20250102"), ("L", "20250102")])
    assert [s.status for s in locations.swap_locations_job(spark, live, staged, backup, days[:2])] == ["aborted"] * 2
    restored = [s.status for s in locations.restore_locations_job(spark, live, backup, ["20250101", "20250104"])]
    assert restored == ["restored", "no_backup"]
    assert _content(spark, live)["L", "20250101"] == 1
    assert files_below(scratch) == before


def test_a_stopped_swap_leaves_a_readable_day_and_carries_on(spark, scratch, monkeypatch):
    live, staged, backup = (_table(spark, scratch, rows) for rows in (LIVE, STAGED, []))
    point, calls = locations.point_partition, []

    def stop_at(step):
        def pointed(*args):
            if len(calls) == step:
                raise RuntimeError("stopped")
            calls.append(args)
            point(*args)

        return pointed

    for step in (0, 1):
        calls.clear()
        monkeypatch.setattr(locations, "point_partition", stop_at(step))
        try:
            locations.swap_locations_job(spark, live, staged, backup, ["20250101"])
        except RuntimeError:
            assert _content(spark, live) == bag((r[0], r[-1]) for r in LIVE)
    monkeypatch.setattr(locations, "point_partition", point)
    assert [s.status for s in locations.swap_locations_job(spark, live, staged, backup, ["20250101"])] == ["promoted"]
    assert _content(spark, live)["S", "20250101"] == 1 and _content(spark, backup)["L", "20250101"] == 1


def test_equal_days_count_copies_and_tell_null_from_empty(spark):
    def day(name, *users):
        return [reading(partition=name, user_name=user) for user in users]

    left = readings_df(spark, day("1", "a", "a", "b") + day("2", "a", "a", "b") + day("3", None) + day("4", "x") + day("5", "A"))
    right = readings_df(spark, day("1", "b", "a", "a") + day("2", "a", "b", "b") + day("3", "") + day("5", "a") + day("6", "y"))
    assert equal_days(left, right, list("123456")) == {"1"}
    assert equal_days(left, right, ["2"]) == set() and equal_days(left, right, []) == set()


def test_equal_fingerprints_are_not_trusted(spark, monkeypatch):
    from pyspark.sql import functions as F

    from partmend.operators import comparison

    monkeypatch.setattr(comparison, "day_fingerprints", lambda rows: rows.groupBy("partition").agg(F.lit(1).alias("rows"), F.lit(1).alias("hashes")))
    left, right = (readings_df(spark, [reading(partition="1"), reading(partition="2", user_name=user)]) for user in "ab")
    assert equal_days(left, right, ["1", "2"]) == {"1"}


def test_released_days_can_be_swapped_again(spark, scratch):
    live, backup = _table(spark, scratch, LIVE), _table(spark, scratch, [reading(partition="20241231")])
    staged = readings_df(spark, STAGED)
    swap.swap_partitions_job(spark, live, staged, backup, ["20250101", "20250102"])
    released = swap.release_backups_job(spark, live, staged, backup)
    assert released == [("20241231", "kept", 1), ("20250101", "released", 1), ("20250102", "released", 2)]
    assert _content(spark, backup) == bag([("S1", "20241231")])
    assert swap.release_backups_job(spark, live, staged, backup) == [("20241231", "kept", 1)]
    assert [s.status for s in swap.swap_partitions_job(spark, live, staged, backup, ["20250101"])] == ["promoted"]
