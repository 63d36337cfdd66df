"""Property test: the Spark parser agrees with a plain-Python reading of the same rules."""

import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from partmend.sources.invoice_batches import parse_batches

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)

# Values of every JSON type, to land in right- and wrong-typed fields alike.
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.text(max_size=6),
    st.sampled_from(["2025-01-31", "2025-02-30", "2025-1-5", "ação", "ñandú", "a\"b\\c"]),
)
values = st.one_of(scalars, st.lists(st.text(max_size=3), max_size=3), st.lists(scalars, max_size=2),
                   st.dictionaries(st.sampled_from(["input_gigawords", "output_gigawords", "sessions", "x"]), scalars, max_size=3))
FIELDS = ["id", "status", "amount_cents", "currency", "due_date", "usage", "tags", "notes", "extra"]
bodies = st.one_of(
    st.dictionaries(st.sampled_from(FIELDS), values, max_size=6).map(lambda d: (d, None)),
    st.sampled_from(["[]", "null", "\"text\"", "42", '{"id": "FT0', "{}"]).map(lambda raw: (None, raw)),
)


def _int(v, lo, hi):
    return v if isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi else None


def _date(v):
    if isinstance(v, str) and len(v) == 10 and v[4] == "-" and v[7] == "-" and (v[:4] + v[5:7] + v[8:]).isdigit():
        try:
            return datetime.date(int(v[:4]), int(v[5:7]), int(v[8:]))
        except ValueError:
            return None
    return None


def expected(raw):
    try:
        doc = json.loads(raw)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return {"id": None, "usable": False, "keys": None}
    ident = doc.get("id")
    if isinstance(ident, bool) or not isinstance(ident, (str, int)):
        ident = None
    elif isinstance(ident, int):
        ident = str(ident)
    usage = doc.get("usage")
    if isinstance(usage, dict):
        usage = (_int(usage.get("input_gigawords"), *INT64), _int(usage.get("output_gigawords"), *INT64),
                 _int(usage.get("sessions"), *INT32))
    else:
        usage = None
    tags = doc.get("tags")
    # A list of strings may hold nulls; any other element type makes the field wrong-typed.
    tags = tags if isinstance(tags, list) and all(t is None or isinstance(t, str) for t in tags) else None
    text = {k: doc.get(k) if isinstance(doc.get(k), str) else None for k in ("status", "currency", "notes")}
    return {
        "id": ident, "usable": ident is not None, "keys": sorted(doc), **text,
        "amount_cents": _int(doc.get("amount_cents"), *INT64), "due_date": _date(doc.get("due_date")),
        "usage": usage, "tags": tags,
        **{f"has_{k}": k in doc for k in ("status", "amount_cents", "currency", "due_date", "usage", "tags", "notes")},
    }


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(bodies, st.booleans()), min_size=20, max_size=40))
def test_parser_matches_python_reading(spark, items):
    raws = []
    for (doc, raw), ascii_only in items:
        raws.append(raw if raw is not None else json.dumps(doc, ensure_ascii=ascii_only))
    rows = [(0, i, datetime.datetime(2025, 1, 1), r) for i, r in enumerate(raws)]
    df = spark.createDataFrame(rows, "batch_id bigint, seq bigint, received_at timestamp, body string")
    got = {r["seq"]: r for r in parse_batches(df).collect()}
    for seq, raw in enumerate(raws):
        want, row = expected(raw), got[seq]
        for key, value in want.items():
            actual = row[key]
            if key == "usage" and actual is not None:
                actual = tuple(actual)
            assert actual == value, (raw, key, actual, value)
