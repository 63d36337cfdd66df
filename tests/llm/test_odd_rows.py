"""Every operator on nulls, empty and long texts, repeated rows, clashing column names and empty tables."""

import pytest
from pyspark.sql import functions as F

from partmend.llm import (
    embedding_forest,
    license_scan,
    personal_data,
    quality,
    secret_scan,
    segmentation,
    shingle_join,
    source_mix,
    vector_search,
)

LABELS = "doc_id long, quality int"
# Made-up texts; the third and fourth are the same.
TEXTS = [None, "", "a b c d e f g", "a b c d e f g", " \n\t ", "one", "é 世界 \U0001f600 %41\\u0041", "long text " * 30_000, "x" * 100_000]
CLASHING = ("words", "key", "class", "doc", "label", "length", "group", "node", "copies", "score", "spans", "family", "place", "c")

REPORTS = {
    "quality": lambda docs: quality.scored(docs, docs.select("doc_id", F.expr("int(doc_id % 2)").alias("quality"))),
    "source mix": source_mix.mix_report,
    "near duplicates": shingle_join.near_duplicate_groups,
    "secrets": secret_scan.secret_report,
    "personal data": personal_data.personal_data_report,
    "licences": license_scan.document_licences,
    "segmentation": lambda docs: segmentation.segmented(docs, segmentation.read_vocabulary(), 1),
}
FILTERS = {
    "quality": lambda docs: quality.good_documents(docs, quality.fit_quality(docs, docs.sparkSession.createDataFrame([], LABELS))),
    "source mix": source_mix.mixed,
    "near duplicates": shingle_join.without_near_duplicates,
    "secrets": secret_scan.redact_secrets,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if k % 3 else "s") for k, text in enumerate(TEXTS)]
    rows += [rows[2], (None, "a b c d e f g", "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "*", F.length("text").cast("long").alias("n_chars"), *[F.lit(7).alias(name) for name in CLASHING]
    )


def _ids(df):
    return sorted((r[0] for r in df.select("doc_id").collect()), key=lambda k: (k is None, k))


@pytest.mark.parametrize("name", REPORTS)
def test_one_answer_per_row(docs, name):
    assert _ids(REPORTS[name](docs)) == _ids(docs)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_of_an_empty_table(docs, name):
    assert REPORTS[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_all_columns(docs, name):
    kept = FILTERS[name](docs)
    assert kept.dtypes == docs.dtypes
    assert set(_ids(kept)) <= set(_ids(docs)) and kept.count() > 0
    assert FILTERS[name](docs.limit(0)).collect() == []


def test_vectors(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (3, None, "a"), (4, [], "a"), (5, [0.0, 0.0], "a")]
    rows += [(6, [float("nan"), 1.0], "a"), (7, [None, 1.0], "a"), (8, [1.0, 0.0], None), (9, [1.0], "a")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").select(
        "*", *[F.lit(7).alias(name) for name in ("id", "links", "component", "leaf", "copies", "score", "rank")]
    )
    groups = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in embedding_forest.near_duplicate_vectors(vectors).collect()}
    alone = {(k, 0, k, True) for k in (3, 4, 5, 6, 7, 8, 9)}
    assert groups == {(1, 2, 1, True), (2, 2, 1, False)} | alone
    best = vector_search.nearest(vectors, "vec_id = 1", top=2).collect()
    assert [tuple(r) for r in sorted(best)] == [(1, 1, 2, 65536), (1, 2, 2, 65536)]
    assert embedding_forest.near_duplicate_vectors(vectors.limit(0)).collect() == []
    assert vector_search.nearest(vectors.limit(0), "vec_id = 1").collect() == []
