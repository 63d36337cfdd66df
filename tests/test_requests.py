import datetime

from partmend.operators.requests import validate_job_requests


def test_request_validation_rules(spark):
    rows = [
        (1, "repair", "20250128", "900"),
        (2, "repair", "partition=20250108\tpartition=20250108 20250109", " 900 "),
        (3, "repair", "20250128", "900.0"),
        (4, "repair", None, None),
        (5, "dedup", "   ", "5"),
        (6, "Swap", "20250128", None),
        (7, "swap", "20250230 20250101", None),
        (8, "repair", "20250128", "９００"),
        (9, "repair", "20250128", "-5"),
    ]
    df = spark.createDataFrame(
        [(i, j, p, l, "ops", datetime.datetime(2025, 2, 1)) for i, j, p, l in rows],
        "request_id bigint, job string, partitions string, limit_text string, requested_by string, requested_at timestamp",
    )
    out = {r["request_id"]: (r["days"], r["limit"], r["valid"]) for r in validate_job_requests(df).collect()}
    assert out == {
        1: (["20250128"], 900, True),
        2: (["20250108", "20250109"], 900, True),
        3: (["20250128"], None, False),
        4: (["20250128"], 900, True),
        5: (["20250128"], None, True),
        6: (["20250128"], None, False),
        7: (["20250101"], None, False),
        8: (["20250128"], None, False),
        9: (["20250128"], -5, True),
    }
