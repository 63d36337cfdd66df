import corpus_pipeline
from partmend.llm import segmentation


def test_all_stages(spark, tmp_path):
    """Near copies leave one document, secrets are masked, and the pieces decode to whole texts."""
    prose = [" ".join(f"w{k * 100 + n}" for n in range(40)) for k in range(12)]
    # The password is made up for the test.
    texts = [*prose, prose[0] + " more", prose[1], "the door opens with password=hunter22x today"]
    rows = [(k, text, "en", "web", len(text)) for k, text in enumerate(texts)] + [(99, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path))
    found = {(r.doc_id, r.text) for r in segmentation.decoded(pieces, segmentation.read_vocabulary()).collect()}
    masked = "the door opens with [SECRET] today"
    assert found == {(k, text) for k, text in enumerate(prose)} | {(14, masked), (99, "")}
