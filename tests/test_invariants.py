"""Laws that must hold whatever the data: partitioning independence, unique keys, undo."""

from pyspark.sql import functions as F

from partmend.jobs import swap
from partmend.operators import cleaning, profiling, upsert
from partmend.schemas import READINGS_SCHEMA
from partmend.sinks import partitions as sink
from partmend.sources.invoice_batches import parse_batches
from partmend.sources.tables import read_table
from partmend.workspace import unique_name
from tests.conftest import tables
from tests.helpers import bag


def _odd(spark, name):
    # The odd sample: nulls, repeated rows and repeated keys.
    return read_table(spark, tables("odd"), name)


def test_results_do_not_depend_on_partitioning(spark):
    readings = _odd(spark, "readings")
    shuffled = readings.repartition(7, F.rand(3))
    for op in (cleaning.dedup_exact, cleaning.label_clean_and_quarantine, profiling.partition_quality_report):
        assert bag(op(readings).collect()) == bag(op(shuffled).collect())
    keys = ["partition", "device_id", "timestamp", "acct_session_id"]
    assert bag(cleaning.dedup_by_key(readings).select(keys).collect()) == bag(
        cleaning.dedup_by_key(shuffled).select(keys).collect()
    )
    index, batches = _odd(spark, "invoices"), _odd(spark, "invoice_batches")
    a = upsert.upsert_merge(index, parse_batches(batches)).collect()
    b = upsert.upsert_merge(index.repartition(5), parse_batches(batches.repartition(3, F.rand(1)))).collect()
    assert bag(a) == bag(b)


def test_upserts_keep_ids_unique(spark):
    index, parsed = _odd(spark, "invoices"), parse_batches(_odd(spark, "invoice_batches"))
    for op in (upsert.upsert_replace, upsert.update_existing, upsert.insert_missing, upsert.upsert_merge,
               upsert.merge_null_as_absent):
        out = op(index, parsed)
        assert out.count() == out.select("id").distinct().count()


def test_dedup_is_idempotent_and_keeps_distinct_set(spark):
    readings = _odd(spark, "readings")
    once = cleaning.dedup_exact(readings)
    assert bag(cleaning.dedup_exact(once).collect()) == bag(once.collect())
    assert set(bag(once.collect())) == set(bag(readings.collect()))


def test_restore_after_promote_gives_back_the_partition(spark, scratch):
    readings = _odd(spark, "readings")
    live = unique_name("live")
    sink.create_partitioned_table(spark, live, READINGS_SCHEMA, f"{scratch}/live")
    readings.write.insertInto(live)
    backup = unique_name("backup")
    sink.create_partitioned_table(spark, backup, READINGS_SCHEMA, f"{scratch}/backup")
    day = "20250128"
    original = bag(spark.table(live).collect())
    swap.backup_partitions(spark, live, backup, [day])
    swap.promote_partition(spark, _odd(spark, "readings_staged"), live, day)
    assert bag(spark.table(live).where(F.col("partition") != day).collect()) == bag(
        readings.where(F.col("partition") != day).collect()
    )
    swap.restore_partition(spark, backup, live, day)
    assert bag(spark.table(live).collect()) == original
