import pytest

from partmend.functions.counters import parse_limit
from partmend.operators.cleaning import audit_row_counts, filter_counter_ceiling
from tests.helpers import reading, readings_df


@pytest.mark.parametrize("text,value", [("900", 900), (" 900 ", 900), ("-5", -5), (0, 0), (900, 900)])
def test_parse_limit_accepts_integers(text, value):
    assert parse_limit(text) == value


@pytest.mark.parametrize("text", ["abc", "900.0", "９００", "", None, 900.0, True])
def test_parse_limit_rejects_non_integers(text):
    with pytest.raises(ValueError):
        parse_limit(text)


# input, output, limit, kept
CASES = [
    (899, 899, 900, True),
    (900, 0, 900, False),
    (0, 900, 900, False),
    (None, None, 900, True),
    (None, 901, 900, False),
    (-1, 0, 900, True),
    (None, None, 0, False),
    (-3, None, 0, False),
    (-3, -2, 0, True),
]


@pytest.mark.parametrize("inp,out,limit,kept", CASES)
def test_counter_ceiling_edges(spark, inp, out, limit, kept):
    df = readings_df(spark, [reading(input_counter=inp, output_counter=out)])
    rows = filter_counter_ceiling(df, limit).collect()
    assert (len(rows) == 1) is kept
    if kept:
        assert rows[0]["input_counter"] == inp and rows[0]["output_counter"] == out


def test_filter_keeps_repeats_and_partitions_add_up(spark):
    rows = [reading(input_counter=5)] * 3 + [reading(input_counter=950)] * 2 + [reading(partition="20250128")]
    df = readings_df(spark, rows)
    assert filter_counter_ceiling(df).count() == 4
    audit = {r["partition"]: (r["rows_before"], r["rows_after"]) for r in audit_row_counts(df).collect()}
    assert audit == {"20250127": (5, 3), "20250128": (1, 1)}


def test_bad_limit_fails_before_any_job(spark):
    df = readings_df(spark, [reading()])
    with pytest.raises(ValueError):
        filter_counter_ceiling(df, "abc")
