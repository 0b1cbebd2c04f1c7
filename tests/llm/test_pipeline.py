"""The stages of the corpus pipeline on a small table."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.helpers import frame, odd_rows, words
from vercat.llm import html_text, packing, quality_classifier


def test_stages_run_in_order_and_keep_the_columns(spark, tmp_path):
    passage = words(77, 70)
    rows = odd_rows() + [(20 + i, f"{words(i, 60)}\n{passage}", "en", "a", 1, "", 1, "") for i in range(30)]
    docs = frame(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    counts = [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{k}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{k}"))
        assert docs.columns == frame(spark, []).columns
        counts.append(docs.count())
        if k == 1:
            assert docs.where(docs["text"].contains(passage)).count() == 1
    # The row without an id repeats an earlier document's words and is left empty. So are rows 21 and 22, which
    # begin with the first 60 words of documents 5 and 1; one row appears twice.
    assert counts[1:4] == [34, 31, 30]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0 and "sequence_id" in packed.columns


def test_stages_return_clashing_columns_as_they_were(spark, tmp_path):
    names = ["_hash", "_n", "_removed", "row", "content", "id", "copies", "_s", "Size"]
    rows = [(i, words(i, 60), "en", "a", 1, *[f"{n}{i}" for n in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert {tuple(r) for r in found.collect()} == set(rows)


def test_ids_beside_a_null_stay_exact(spark):
    large = 9007199254740993
    docs = spark.createDataFrame([(large, "Some words."), (None, "Others."), (large + 2, None)], "doc_id long, text string").coalesce(1)
    marks = spark.createDataFrame([(large, 1)], "doc_id long, quality int")
    pages = docs.selectExpr("doc_id as page_id", "'u' as url", "text as html")
    for found in (packing.packed(docs, packing.default_tokenizer()), quality_classifier.scored(docs, marks), html_text.main_texts(pages)):
        assert {r[0] for r in found.collect()} == {large, None, large + 2}
