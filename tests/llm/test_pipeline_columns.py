"""The corpus pipeline keeps users' own columns, and the classifier copes with labels that nothing explains."""

import pytest

import corpus_pipeline
from carelens.llm.quality_classifier import score_quality

OWN = ["score", "held_out", "predicted", "removed_lines", "emptied", "dropped_id", "dropped_text", "others", "site"]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_low_quality, corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_duplicates])
def test_stages_keep_own_columns(spark, sf0001, stage):
    rows = [(i, f"line {i}\nshared line\n" + "some more words " * i, "en", f"s{i}", 0, *OWN) for i in range(12)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {', '.join(f'{c} string' for c in OWN)}")
    kept = stage(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert all(tuple(r)[5:] == tuple(OWN) for r in kept.collect())


def test_labels_without_any_difference_in_the_texts(spark):
    docs = spark.createDataFrame([(i, "the same text") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(40)], "doc_id long, quality int")
    scores = {round(r.score, 6) for r in score_quality(docs, labels).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 1
