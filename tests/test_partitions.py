import os

from pyspark.sql import functions as F

from partmend.schemas import READINGS_SCHEMA
from partmend.sinks import partitions as sink
from partmend.jobs.dedup import dedup_by_key_job
from partmend.sinks.clones import write_partition_clone
from partmend.sources.tables import read_partition_folders
from partmend.workspace import unique_name
from tests.helpers import bag, reading, readings_df


def _table(spark, scratch, rows):
    name = unique_name("t")
    sink.create_partitioned_table(spark, name, READINGS_SCHEMA, f"{scratch}/{name}")
    readings_df(spark, rows).write.insertInto(name)
    return name


ROWS = [reading(partition="20250101")] * 2 + [reading(partition="20250102"), reading(partition="20250103")]


def test_overwrite_named_partition_only(spark, scratch):
    t = _table(spark, scratch, ROWS)
    sink.overwrite_partition(spark, readings_df(spark, [reading(acct_session_id="N", partition="ignored")]), t, "20250102")
    got = bag((r["acct_session_id"], r["partition"]) for r in spark.table(t).collect())
    assert got == bag([("S1", "20250101"), ("S1", "20250101"), ("N", "20250102"), ("S1", "20250103")])


def test_empty_overwrite_clears_but_keeps_partition(spark, scratch):
    t = _table(spark, scratch, ROWS)
    sink.overwrite_partition(spark, readings_df(spark, []), t, "20250101")
    assert spark.table(t).where(F.col("partition") == "20250101").count() == 0
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {t}").collect()]
    assert "partition=20250101" in parts and spark.table(t).count() == 2


def test_drop_partition_and_absent_partition(spark, scratch):
    t = _table(spark, scratch, ROWS)
    sink.drop_partition(spark, t, "20250101")
    sink.drop_partition(spark, t, "19990101")
    assert sorted(r["partition"] for r in spark.table(t).collect()) == ["20250102", "20250103"]


def test_recover_partitions_registers_folders(spark, scratch):
    path = f"{scratch}/outside"
    readings_df(spark, ROWS).write.partitionBy("partition").parquet(path)
    name = unique_name("r")
    sink.create_partitioned_table(spark, name, READINGS_SCHEMA, path)
    assert spark.table(name).count() == 0
    sink.recover_partitions(spark, name)
    assert spark.table(name).count() == 4


def test_clone_replaces_listed_days_and_clears_empty_ones(spark, scratch):
    base = f"{scratch}/clones"
    df = readings_df(spark, ROWS)
    write_partition_clone(df, base, ["20250101", "20250103"])
    counts = write_partition_clone(df.where(F.col("partition") != "20250103"), base, ["20250103", "20250102"])
    assert counts == {"20250103": 0, "20250102": 1}
    assert os.path.isdir(f"{base}/partition=20250103")
    got = bag(r["partition"] for r in read_partition_folders(spark, base).collect())
    assert got == bag(["20250101", "20250101", "20250102"])


def test_declared_schema_keeps_text_partitions_and_case(spark, scratch):
    path = f"{scratch}/upper"
    df = readings_df(spark, [reading(partition="00010101")])
    df.select([F.col(c).alias(c.upper()) if c != "partition" else F.col(c) for c in df.columns]).write.partitionBy(
        "partition"
    ).parquet(path)
    row = read_partition_folders(spark, path).collect()[0]
    assert row["partition"] == "00010101" and row["input_counter"] == 0


def test_copy_partitions_verifies_counts(spark, scratch):
    src = readings_df(spark, ROWS)
    backup = _table(spark, scratch, [])
    copied = sink.copy_partitions(spark, src, backup, ["20250101", "20250109"])
    assert copied == {"20250101": 2}
    assert spark.table(backup).count() == 2


def test_dedup_by_key_job_keeps_whole_rows(spark, scratch):
    rows = [reading(acct_session_id=f"s{k}", device_id=None if k % 3 else "d", nas_ip=f"ip{k}", partition=f"2025010{k % 2 + 1}") for k in range(12)]
    live = readings_df(spark, rows)
    counts = dedup_by_key_job(spark, live, f"{scratch}/keyed")
    kept = [r.asDict() for r in read_partition_folders(spark, f"{scratch}/keyed").collect()]
    assert counts == {"20250101": (6, 2), "20250102": (6, 2)}
    assert len({(r["partition"], r["device_id"]) for r in kept}) == len(kept) == 4
    assert all(r in [x.asDict() for x in live.collect()] for r in kept)
