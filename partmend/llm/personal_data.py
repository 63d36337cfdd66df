r"""Personal data in texts: fixed rules, and boosted trees over a wider set of candidates.

The rules find e-mail addresses, IP addresses, card numbers that pass the Luhn
check and international phone numbers.  They always count.  Two generous
generators also propose every longer number with separators and everything
written around an "@"; their spans may overlap the rules' and each other's.
Gradient boosted trees tell from a candidate's format and the words before it
whether it is personal data that no rule covers: a phone number without its
country, a card number written with full stops, an address within one host.

The trees learn from all candidates of the corpus how likely a rule agrees with
one, by features that don't show whether a rule applies: its length without the
country, its first digit if it is as long as a card number, and its context.
Where rules confirm nearly all that looks alike, the rest is written differently
but is personal data too.  The probability needed is set so that, among all
candidates above it, rules confirm at least ``PRECISION``.  Accepted candidates
are added with kinds starting with "likely_".

All steps are DataFrame expressions.  Candidates are reduced to their few
different combinations of features before training, so the model sees counts
over all texts, and its size does not depend on theirs.

Patterns use possessive repetition, which finds the same matches as the plain
form and stays linear on long runs of letters or digits.  Time also grows little
faster than the number of matches, so a text may hold any number of them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partmend.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95
TREES = 8
DEPTH = 4

_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_NUMBER = r"(?<![0-9])[+(]?[0-9][\x20().0-9-]{5,}[0-9]"
_AROUND_AT = r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++"

_DIGITS = r"regexp_replace(x.value, '[^0-9]', '')"
_VALID = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), p -> length(trim(LEADING '0' FROM p)) <= 3 "
    "AND coalesce(try_cast(trim(LEADING '0' FROM p) AS int), 0) <= 255)",
    "card": f"length({_DIGITS}) BETWEEN 12 AND 19 AND luhn_check({_DIGITS})",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
}
_SPAN = "struct<start:int,end:int,value:string,before:string>"
# Matches that are put in place together; appending costs a copy of what is there.
_CHUNK = 256
_CUES = ("phone|tel|call|mobile|fax", "card|visa|credit|payment", "mail|contact|write", "host|server|address")
# Digits from which on a number may be a card's, so that its first digit tells something.
_LONG = 12
_FEATURES = ("generator", "length", "lead", "cue", "attached")


def _matches(pattern: str, needs: str) -> str:
    """SQL for all matches in `text`: code point range, value and the 30 characters before, back to the previous match.

    `needs` is a cheap test that must hold.
    """
    literal = f"r'{pattern}'"
    placed = f"""aggregate(slice(m, k * {_CHUNK} + 1, {_CHUNK}),
        named_struct('at', s.at, 'found', cast(array() AS array<{_SPAN}>)),
        (t, x) -> named_struct('at', t.at + x.gap + length(x.value), 'found', array_append(t.found, named_struct(
            'start', t.at + x.gap, 'end', t.at + x.gap + length(x.value), 'value', x.value, 'before', x.before))))"""
    # An array of one element gives the matches a name, so that they are found once.
    return f"""if({needs}, flatten(transform(array(
        filter(zip_with(split(text, {literal}, -1), regexp_extract_all(text, {literal}, 0),
                        (gap, value) -> named_struct('gap', length(gap), 'before', right(gap, 30), 'value', value)),
               x -> x.value IS NOT NULL)),
        m -> flatten(aggregate(sequence(0, size(m) div {_CHUNK}),
            named_struct('at', 0, 'found', cast(array() AS array<array<{_SPAN}>>)),
            (s, k) -> transform(array({placed}), p -> named_struct('at', p.at, 'found', array_append(s.found, p.found)))[0],
            s -> s.found)))), cast(array() AS array<{_SPAN}>))"""


def _rule_holds() -> str:
    """SQL: whether a rule's match lies within x.value.  Numbers hold whole matches of the rules for numbers."""
    numbers = [
        f"exists(regexp_extract_all(v.value, r'{pattern}', 0), y -> {_VALID[kind].replace('x.value', 'y')})"
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE))
    ]
    return f"transform(array(x), v -> v.value RLIKE r'{_EMAIL}' OR {' OR '.join(numbers)})[0]"


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, `spans` the rules confirm, and `candidates` with their features.

    Null and empty texts have neither.
    """
    has_digit = "text RLIKE '[0-9]'"
    rules = {
        "email": _matches(_EMAIL, "contains(text, '@')"),
        "ip": _matches(_IP, has_digit),
        "card": _matches(_CARD, has_digit),
        "phone": _matches(_PHONE, "contains(text, '+')"),
    }
    found = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        *[F.expr(sql).alias(kind) for kind, sql in rules.items()],
        F.expr(_matches(_NUMBER, has_digit)).alias("numbers"),
        F.expr(_matches(_AROUND_AT, "contains(text, '@')")).alias("around"),
    )
    confirmed = [
        f"transform(filter({kind}, x -> {_VALID[kind]}), "
        f"x -> named_struct('start', x.start, 'rank', {rank}, 'kind', '{kind}', 'end', x.end))"
        for rank, kind in enumerate(KINDS)
    ]
    cue = "CASE " + " ".join(f"WHEN lower(x.before) RLIKE '{words}' THEN {k + 1}" for k, words in enumerate(_CUES)) + " ELSE 0 END"
    described = [
        f"""transform({column}, x -> named_struct('start', x.start, 'end', x.end,
            'generator', {number}, 'length', least(length({_DIGITS}) - if(x.value LIKE '+%', 2, 0), 24) div 3,
            'lead', if(length({_DIGITS}) < {_LONG}, 10, int(left({_DIGITS}, 1))),
            'cue', {cue}, 'attached', int(x.before RLIKE '[A-Za-z0-9_]$'), 'confirmed', {_rule_holds()}))"""
        for number, column in enumerate(("numbers", "around"))
    ]
    return found.select(
        "doc_id", F.expr(f"array_sort(concat({', '.join(confirmed)}))").alias("spans"), F.expr(f"concat({', '.join(described)})").alias("candidates")
    )


def likely_features(spans: DataFrame, precision: float = PRECISION) -> list[str]:
    """Feature combinations, joined by "-", whose candidates are taken for personal data."""
    kinds = stored(
        spans.select(F.explode("candidates").alias("c")).select("c.*")
        .groupBy(*_FEATURES).agg(F.sum(F.col("confirmed").cast("long")).alias("yes"), F.count("*").alias("all")),
        "candidates",
    )
    total = kinds.agg(F.sum("yes").alias("yes"), F.sum("all").alias("all")).first()
    if not total["yes"] or total["yes"] == total["all"]:
        return []
    rows = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(kinds.withColumn("share", F.col("yes") / F.col("all")))
    trees = GBTRegressor(labelCol="share", predictionCol="p", weightCol="all", maxIter=TREES, maxDepth=DEPTH, seed=1)
    model = trees.fit(rows.coalesce(1))
    # All feature combinations fit into one task: their number is bounded by the ranges of the features.
    from_top = Window.orderBy(F.desc("p")).rangeBetween(Window.unboundedPreceding, 0)
    return [
        row.key
        for row in model.transform(rows)
        .withColumn("right", F.sum("yes").over(from_top) / F.sum("all").over(from_top))
        .withColumn("limit", F.min(F.when(F.col("right") >= precision, F.col("p"))).over(Window.partitionBy()))
        .where("p >= limit AND yes < all")
        .select(F.concat_ws("-", *_FEATURES).alias("key"))
        .collect()
    ]


def personal_data_report(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Counts per kind, a digest of the rules' spans, and all spans as text, per row of `docs`."""
    spans = stored(personal_spans(docs), "personal-spans")
    likely = likely_features(spans, precision)
    key = "concat_ws('-', " + ", ".join(f"c.{name}" for name in _FEATURES) + ")"
    added = f"""transform(filter(candidates, c -> NOT c.confirmed AND array_contains(likely, {key})),
        c -> named_struct('start', c.start, 'rank', 9,
                          'kind', if(c.generator = 0, 'likely_number', 'likely_email'), 'end', c.end))"""
    text = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return (
        spans.withColumn("likely", F.split(F.lit(",".join(likely)), ","))
        .withColumn("all_spans", F.expr(f"array_sort(concat(spans, {added}))"))
        .select(
            "doc_id",
            *[F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS],
            F.sha2(F.expr(text.format("spans")), 256).alias("base_sha256"),
            F.expr(text.format("all_spans")).alias("spans"),
        )
    )
