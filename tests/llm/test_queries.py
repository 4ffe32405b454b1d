"""What the jobs over a data folder ask of their operators."""

from __future__ import annotations

from ledgerloom.llm.queries import language_model_scores_job


def test_scores_depend_on_two_words_before(spark, documents, tmp_path):
    texts = ["a b c", "x b d"] * 20 + ["a b c", "a b d"] * 7
    documents(*enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    scores = {texts[r.doc_id]: r.score for r in language_model_scores_job(spark, str(tmp_path)).collect()}
    # "c" and "d" follow "b" about equally often, but after "a b" mostly "c" does.
    assert scores["a b c"] > scores["a b d"] + 0.3
