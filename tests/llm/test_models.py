"""The trained operators on held-out rows of the bundled tables, and on odd rows."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from citypulse.llm import classifier, language


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(folder("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder("sf0.01")).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark):
    rows = [(i, "the cat and the hat " * 3, "en") for i in range(20)] + [(20 + i, "der Hund und die Maus " * 3, "de") for i in range(20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(1, None), (2, ""), (3, "12 !?"), (4, "the hat"), (5, "und der Hund"), (6, "the cat " * 200_000), (None, "die Maus")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert {i: r["lang_pred"] for i, r in found.items()} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de", 6: "en", None: "de"}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.train(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def plain_code_length(text, learned):
    """Bytes coded one by one, with an escape wherever a context lacks the next byte."""
    seen = defaultdict(Counter)
    for t in learned:
        raw = b"\n\n\n" + t.encode()
        for k in range(3, len(raw)):
            for order in range(4):
                seen[raw[k - order : k]][raw[k]] += 1
    raw, total = b"\n\n\n" + text.encode(), 0.0
    for k in range(3, len(raw)):
        for order in (3, 2, 1, 0):
            after = seen.get(raw[k - order : k], Counter())
            if after[raw[k]]:
                total -= math.log(after[raw[k]] / (after.total() + len(after)))
                break
            if after:
                total -= math.log(len(after) / (after.total() + len(after)))
        else:
            total += math.log(256)
    return total


def test_code_lengths_are_exact_and_independent_of_other_languages(spark):
    learned = {"en": ["the cat and the hat", "a hat\nthe end"], "de": ["der Hund läuft", "die Maus"], "ja": ["猫と帽子", "犬が走る"]}
    rows = [(10 * k + i, t, lang) for k, (lang, texts) in enumerate(learned.items()) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = ["the hat of the cat", "", "der Hund", "帽子 Zebra", "x"]
    everything = language.train(docs)
    lengths = language.code_lengths(pa.array(texts), everything)
    expected = [[plain_code_length(t, learned[lang]) for lang in everything.languages] for t in texts]
    np.testing.assert_allclose(lengths, expected, rtol=1e-5)
    some = language.train(docs.where("lang <> 'de'"))
    assert some.languages == ["en", "ja"]
    np.testing.assert_array_equal(language.code_lengths(pa.array(texts), some), lengths[:, 1:])


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(folder("sf0.1") + "/labels.parquet").select("doc_id", "quality")
    found = classifier.document_quality(spark, folder("sf0.1")).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_quality_without_labels_or_words(spark):
    docs = spark.createDataFrame([(1, None), (2, " \n"), (3, "a few words")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, None), (None, 1), (9, 1)], "doc_id long, quality int")
    scored = classifier.score_quality(docs, classifier.train(docs, labels))
    assert {r["doc_id"]: r["quality_score"] for r in scored.collect()} == {1: 0.0, 2: 0.0, 3: 0.5}
