import pytest
from pyspark.sql import functions as F

from partmend.jobs import repair, swap
from partmend.schemas import READINGS_SCHEMA
from partmend.sinks import partitions as sink
from partmend.workspace import unique_name
from tests.helpers import bag, reading, readings_df


def _table(spark, scratch, rows):
    name = unique_name("t")
    sink.create_partitioned_table(spark, name, READINGS_SCHEMA, f"{scratch}/{name}")
    if rows:
        readings_df(spark, rows).write.insertInto(name)
    return name


LIVE = [reading(acct_session_id="L", partition=d) for d in ("20250101", "20250102", "20250102")]
STAGED = [reading(acct_session_id="S", partition=d) for d in ("20250101", "20250103")]


def _content(spark, t):
    return bag((r["acct_session_id"], r["partition"]) for r in spark.table(t).collect())


def test_swap_statuses_and_backups(spark, scratch):
    live, backup = _table(spark, scratch, LIVE), _table(spark, scratch, [])
    staged = readings_df(spark, STAGED)
    days = ["20250101", "20250102", "20250103", "20250104", "20250101"]
    got = [(s.partition, s.status) for s in swap.swap_partitions_job(spark, live, staged, backup, days)]
    assert got == [("20250101", "promoted"), ("20250102", "kept_original"), ("20250103", "created"), ("20250104", "missing")]
    assert _content(spark, live) == bag([("S", "20250101"), ("L", "20250102"), ("L", "20250102"), ("S", "20250103")])
    assert _content(spark, backup) == bag([("L", "20250101"), ("L", "20250102"), ("L", "20250102")])
    again = swap.swap_partitions_job(spark, live, staged, backup, ["20250104", "20250102"])
    assert [s.status for s in again] == ["aborted", "aborted"]
    restored = swap.recover_interrupted_swap(spark, live, backup, ["20250101", "20250109"])
    assert restored == [("20250101", "restored", 1), ("20250109", "no_backup", 0)]
    assert swap.recover_interrupted_swap(spark, live, backup, ["20250101", "20250109"]) == restored


def test_failed_replace_restores_and_raises(spark, scratch):
    live, backup = _table(spark, scratch, LIVE), _table(spark, scratch, [])
    # Staged rows whose evaluation fails while the live partition is being replaced.
    broken = readings_df(spark, STAGED).withColumn(
        "acct_session_id", F.when(F.col("partition") == "20250101", F.raise_error(F.lit("disk gone"))).otherwise(F.col("acct_session_id"))
    )
    with pytest.raises(Exception):
        swap.swap_partitions_job(spark, live, broken, backup, ["20250101"])
    assert _content(spark, live) == bag([("L", "20250101"), ("L", "20250102"), ("L", "20250102")])


def test_repair_job_is_repeatable_and_leaves_live(spark, scratch):
    rows = [reading(partition="20250101"), reading(partition="20250101", input_counter=950), reading(partition="20250102")]
    live = _table(spark, scratch, rows)
    staged = unique_name("staged")
    for _ in range(2):
        rep = repair.repair_counters_job(spark, live, staged, "20250101", "900", f"{scratch}/staged")
        assert (rep.rows_before, rep.rows_after) == (2, 1)
    assert spark.table(staged).count() == 1 and spark.table(live).count() == 3
    with pytest.raises(ValueError):
        repair.repair_counters_job(spark, live, staged, "20250101", "9x")
    rep = repair.repair_counters_job(spark, live, staged, "20250101", 0)
    assert rep.rows_after == 0 and spark.table(staged).count() == 0


def test_repair_all_partitions_resumes(spark, scratch):
    rows = [reading(partition="20250101"), reading(partition="20250102", input_counter=950)]
    live = _table(spark, scratch, rows)
    staged = _table(spark, scratch, [reading(acct_session_id="stale", partition="20250102")])
    first = sorted(tuple(r) for r in repair.repair_all_partitions_job(spark, live, staged).collect())
    second = sorted(tuple(r) for r in repair.repair_all_partitions_job(spark, live, staged).collect())
    assert first == second == [("20250101", 1, 1), ("20250102", 1, 0)]
    assert _content(spark, staged) == bag([("S1", "20250101")])


def test_repair_then_swap_refuses_existing_backup(spark, scratch):
    live = _table(spark, scratch, LIVE)
    backup = _table(spark, scratch, [reading(partition="20250101")])
    report, statuses = swap.repair_then_swap_job(spark, live, unique_name("st"), backup, "20250101", 900, f"{scratch}/st")
    assert report is None and statuses[0].status == "aborted"


def test_clean_and_quarantine_outputs(spark, scratch):
    from partmend.jobs.cleaning import clean_and_quarantine_job, read_clean, read_quarantine

    rows = [reading()] * 2 + [reading(input_counter=990)]
    outputs = clean_and_quarantine_job(spark, readings_df(spark, rows), f"{scratch}/cq")
    assert read_clean(spark, outputs).count() == 1
    assert sorted(r["reason"] for r in read_quarantine(spark, outputs).collect()) == ["duplicate", "over_limit"]


def test_empty_staged_day_promoted_only_when_allowed(spark, scratch):
    live, backup = _table(spark, scratch, LIVE), _table(spark, scratch, [])
    staged = _table(spark, scratch, [])
    sink.overwrite_partition(spark, readings_df(spark, []), staged, "20250102")
    kept = swap.swap_partitions_job(spark, live, staged, backup, ["20250102"])
    assert kept[0].status == "kept_original" and spark.table(live).where(F.col("partition") == "20250102").count() == 2
    backup2 = _table(spark, scratch, [])
    done = swap.swap_partitions_job(spark, live, staged, backup2, ["20250102"], allow_empty=True)
    assert done[0].status == "promoted"
    assert spark.table(live).where(F.col("partition") == "20250102").count() == 0
    assert spark.table(backup2).count() == 2


@pytest.mark.parametrize("broken", ["copy", "promote", "clear"])
def test_failed_step_leaves_live_rows_and_allows_a_rerun(spark, scratch, monkeypatch, broken):
    live, backup = _table(spark, scratch, LIVE), _table(spark, scratch, [])
    staged = _table(spark, scratch, [reading(acct_session_id="new", partition="20250101")])
    sink.overwrite_partition(spark, readings_df(spark, []), staged, "20250102")
    before = _content(spark, live)
    real = {name: getattr(sink, name) for name in ("overwrite_partitions", "clear_partitions")}
    failures = []

    def fail_once(name, target):
        def step(spark, first, second, *rest):
            real[name](spark, first, second, *rest)
            if not failures and target in (first, second):
                failures.append(name)
                raise OSError("made-up write failure")

        return step

    with monkeypatch.context() as patch:
        if broken == "copy":
            patch.setattr(sink, "overwrite_partitions", fail_once("overwrite_partitions", backup))
        else:
            name = "overwrite_partitions" if broken == "promote" else "clear_partitions"
            patch.setattr(swap, name, fail_once(name, live))
        with pytest.raises(OSError):
            swap.swap_partitions_job(spark, live, staged, backup, ["20250101", "20250102"], allow_empty=True)
    assert _content(spark, live) == before and spark.table(backup).count() == 0
    again = swap.swap_partitions_job(spark, live, staged, backup, ["20250101", "20250102"], allow_empty=True)
    assert {s.status for s in again} == {"promoted"}


def test_repair_of_many_days(spark, scratch):
    days = [f"{20000000 + k}" for k in range(1000)]
    rows = [reading(partition=day, input_counter=950 if k % 2 else 1) for k, day in enumerate(days)]
    staged = _table(spark, scratch, [])
    audit = repair.repair_all_partitions_job(spark, readings_df(spark, rows).coalesce(2), staged, 951)
    assert {tuple(r) for r in audit.collect()} == {(day, 1, 1) for day in days}


def test_dedup_swap_and_restore(spark, scratch):
    live, backup = _table(spark, scratch, LIVE), _table(spark, scratch, [reading(acct_session_id="B", partition="20250101")])
    before = _content(spark, live)
    assert [s.status for s in swap.dedup_then_swap_job(spark, live, backup, f"{scratch}/no", ["20250101", "20250102"])] == ["aborted"] * 2
    assert _content(spark, live) == before
    assert swap.dedup_then_swap_job(spark, live, backup, f"{scratch}/clones") == [swap.DayStatus("20250102", "promoted")]
    assert _content(spark, live) == bag([("L", "20250101"), ("L", "20250102")])
    assert swap.recover_interrupted_swap(spark, live, backup, ["20250102"]) == [("20250102", "restored", 2)]
    assert _content(spark, live) == before
