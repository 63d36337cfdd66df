"""Plan-shape checks: pruning, pushdown, map-side aggregation, no Python in built-ins."""

import contextlib
import io

from pyspark.sql import functions as F

from partmend.operators import cleaning, profiling, upsert
from partmend.schemas import READINGS_SCHEMA
from partmend.sinks import partitions as sink
from partmend.sources.invoice_batches import parse_batches
from partmend.sources.tables import read_table
from partmend.workspace import unique_name
from tests.conftest import tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_partition_scan_is_pruned(spark, scratch):
    name = unique_name("live")
    sink.create_partitioned_table(spark, name, READINGS_SCHEMA, f"{scratch}/live")
    read_table(spark, tables(), "readings").write.insertInto(name)
    plan = plan_of(cleaning.filter_counter_ceiling(spark.table(name).where(F.col("partition") == "20250128")))
    assert "PartitionFilters: [isnotnull(partition" in plan and "20250128" in plan
    assert "PushedFilters: [Or(IsNull(input_counter)" in plan


def test_counts_read_no_data_columns(spark):
    plan = plan_of(profiling.partition_inventory({"readings": read_table(spark, tables(), "readings")}))
    assert "ReadSchema: struct<partition:string>" in plan


def test_distinct_is_combined_map_side(spark):
    plan = plan_of(cleaning.dedup_exact(read_table(spark, tables(), "readings")))
    assert plan.count("HashAggregate") >= 2


def test_keyed_survivor_is_limited_before_the_shuffle(spark):
    plan = plan_of(cleaning.dedup_by_key(read_table(spark, tables(), "readings")))
    assert "WindowGroupLimit" in plan


def test_no_python_in_builtin_operators(spark):
    readings = read_table(spark, tables(), "readings")
    batches = parse_batches(read_table(spark, tables(), "invoice_batches"))
    frames = [
        cleaning.label_clean_and_quarantine(readings),
        profiling.partition_quality_report(readings),
        upsert.upsert_merge(read_table(spark, tables(), "invoices"), batches),
    ]
    for df in frames:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
