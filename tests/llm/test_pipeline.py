"""The stages from documents to shards, on small rows made up here."""

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def test_different_texts_under_one_id_are_judged_by_their_similarity(spark):
    one, two, three = (" ".join(f"{c}{k}" for k in range(40)) for c in "abc")
    rows = [(9, one), (9, two), (9, two), (4, f"{two} more"), (5, three), (5, None), (5, None), (None, one), (None, one), (None, three), (2, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    expected = [(9, one), (4, f"{two} more"), (5, three), (5, None), (None, one), (None, three), (2, "")]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, expected))
