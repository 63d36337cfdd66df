import pytest

from partmend.cli import run
from partmend.schemas import READINGS_SCHEMA
from partmend.sinks import partitions as sink
from partmend.workspace import unique_name
from tests.helpers import reading, readings_df


def _table(spark, scratch, rows):
    name = unique_name("t")
    sink.create_partitioned_table(spark, name, READINGS_SCHEMA, f"{scratch}/{name}")
    if rows:
        readings_df(spark, rows).write.insertInto(name)
    return name


def test_repair_then_swap_from_the_command_line(spark, scratch):
    live = _table(spark, scratch, [reading(partition="20250128"), reading(partition="20250128", input_counter=950)])
    staged, backup = unique_name("staged"), _table(spark, scratch, [])
    out = run(["repair", "--live", live, "--staged", staged, "--staged-location", f"{scratch}/st", "--limit", " 900 "], spark)
    assert out == {"partition": "20250128", "rows_before": 2, "rows_after": 1}
    out = run(["swap", "--live", live, "--staged", staged, "--backup", backup, "partition=20250128"], spark)
    assert out == {"statuses": {"20250128": "promoted"}}
    assert spark.table(live).count() == 1 and spark.table(backup).count() == 2


def test_bad_arguments_stop_before_spark_reads(spark):
    with pytest.raises(SystemExit):
        run(["repair", "--live", "no_such_table", "--staged", "x", "--limit", "900.0"], spark)
    with pytest.raises(SystemExit):
        run(["dedup", "--live", "no_such_table", "--clone-base", "/nowhere", "2025-01-28"], spark)
