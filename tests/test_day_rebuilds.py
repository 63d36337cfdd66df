"""Rebuilding by event day, and repairing only changed days.  All readings are made up."""

import datetime

from partmend.jobs.changed_days import repair_changed_days_job
from partmend.jobs.dedup import distinct_by_day
from partmend.jobs.event_days import rebuild_event_days_job
from partmend.sources.tables import read_partition_folders
from partmend.workspace import unique_name
from tests.helpers import bag, final_plan, reading, readings_df

DAY = 86400


def test_event_days_keep_each_packet_once(spark, scratch):
    rows = [
        reading(timestamp=0, partition="20250101"),
        reading(timestamp=0, partition="20250102"),
        reading(timestamp=-1, partition="20250101"),
        reading(timestamp=20000 * DAY + 5, user_name=None),
        reading(timestamp=-719162 * DAY),
        reading(timestamp=2932897 * DAY - 1),
    ]
    undated = [reading(timestamp=t) for t in (-719162 * DAY - 1, 2932897 * DAY, 2**63 - 1)]
    rebuild_event_days_job(spark, readings_df(spark, rows + undated), scratch + "/new", scratch + "/aside")
    new = read_partition_folders(spark, scratch + "/new")
    assert bag((r.timestamp, r.partition) for r in new.collect()) == bag(
        (r[5], (datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=r[5])).date().isoformat().replace("-", "")) for r in rows[1:]
    )
    assert bag(spark.read.parquet(scratch + "/aside").collect()) == bag(undated)
    rebuild_event_days_job(spark, new, scratch + "/again", scratch + "/nothing")
    assert bag(read_partition_folders(spark, scratch + "/again").collect()) == bag(new.collect())


def test_only_changed_days_are_repaired(spark, scratch):
    live, seen, staged = scratch + "/live", scratch + "/seen", unique_name("staging")

    def arrive(*rows):
        readings_df(spark, rows).coalesce(1).write.mode("append").partitionBy("partition").parquet(live)

    def run(**options):
        return {tuple(row) for row in repair_changed_days_job(spark, live, seen, staged, staged_location=scratch + "/staged", **options).collect()}

    arrive(reading(partition="0001"), reading(partition="0001", input_counter=900), reading(partition="0002", output_counter=901))
    assert run() == {("0001", 2, 1), ("0002", 1, 0)}
    assert run() == set()
    before = {row.path for row in spark.read.format("binaryFile").load(scratch + "/staged/partition=0001").select("path").collect()}
    arrive(reading(partition="0002"), reading(partition="a:b"))
    try:
        run(limit="many")
        raise AssertionError("a limit that is no number was accepted")
    except ValueError:
        pass
    assert run() == {("0002", 2, 1), ("a:b", 1, 1)}
    assert before == {row.path for row in spark.read.format("binaryFile").load(scratch + "/staged/partition=0001").select("path").collect()}
    assert spark.table(staged).count() == 3
    assert run() == set()


def test_distinct_rows_of_days_are_shuffled_once(spark):
    rows = [reading(acct_session_id=f"s{i % 40}", partition=f"2025010{i % 3}") for i in range(600)]
    distinct = distinct_by_day(readings_df(spark, rows))
    plan = final_plan(distinct).split("== Initial Plan ==")[0]
    assert plan.count("Exchange ") == 1 and bag(distinct.collect()) == bag(set(rows))
