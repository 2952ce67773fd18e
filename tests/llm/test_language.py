import math

import numpy as np

from adpulse.llm.language import identify, keep_known_languages, train
from adpulse.llm.texts import text_slices

from .helpers import documents, odd_texts

EN = "the quick brown fox jumps over the lazy dog while they think that this is the other thing with them "
DE = "der schnelle braune fuchs springt über den faulen hund und sie denken dass dies eine andere sache ist "


def _labelled(spark):
    rows = [(EN[k:] + EN[:k], "en") for k in range(20)] + [(DE[k:] + DE[:k], "de") for k in range(20)]
    return spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string")


def test_texts_are_told_apart(spark):
    docs = spark.createDataFrame([("THE DOG THINKS", 1), ("der hund denkt", 2), ("123 --", 3), (None, 4), ("", 5)], "text string, score int")
    rows = identify(docs, train(_labelled(spark))).collect()
    assert [r["lang_pred"] for r in rows] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_code_length_follows_the_escape_rule(spark):
    model = train(spark.createDataFrame([("abab", "x")], "text string, lang string"))
    part = next(text_slices(spark.createDataFrame([("ab",)], "text string").toArrow().to_batches()))
    # After white space: a once of two kinds... the longest contexts are too rare to be kept, so order 2 decides.
    after_start = 1 / (1 + 1)
    after_a = 1 / (1 + 1)
    assert np.isclose(model.code_lengths(part)[0, 0], -math.log2(after_start) - math.log2(after_a))


def test_without_labels_nothing_is_known(spark):
    docs = documents(spark, odd_texts())
    assert {r["lang_pred"] for r in identify(docs, train(docs.where("false"))).collect()} == {"und"}


def test_unknown_texts_are_dropped(spark):
    docs = documents(spark, [EN * 3, "123", None])
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [0]
