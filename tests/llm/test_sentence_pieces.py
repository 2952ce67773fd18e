import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from adpulse.llm.sentence_pieces import WordTable, decode_ids, encode_texts
from adpulse.llm.tokens import tokenizer_file
from tests.llm.helpers import documents, odd_texts


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def _check(spark, model, texts):
    library = SentencePieceProcessor(model_file=model)
    expected = sorted((library.encode(t or ""), library.decode(library.encode(t or ""))) for t in texts)
    rows = decode_ids(encode_texts(documents(spark, texts), model), model).collect()
    assert sorted((list(r["ids"]), r["text"]) for r in rows) == expected


def test_odd_texts_match_the_library(spark, model):
    blanks = [" ", "  ", " a", "a ", "a  b ", "\n a", "a▁b", "a▁ b", " ▁", "ぁ x", "a b", "<s> </s>", "\U0001f600 ͸"]
    _check(spark, model, odd_texts() + blanks)


def test_random_texts_match_the_library(spark, model):
    rng = random.Random(5)
    parts = ["the", "The", " ", " ", "  ", "\n", "▁", "é", "Á", "ぁ", "東京", "1", "23", ".", "\t", "🙂", "straße", "x" * 9]
    _check(spark, model, ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)])


def test_documents_match_the_library(spark, sf_small, model):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    _check(spark, model, [r["text"] for r in docs.select("text").collect()])


def test_no_documents(spark, model):
    assert decode_ids(encode_texts(documents(spark, []), model), model).count() == 0


def test_a_full_table_starts_afresh(model):
    library = SentencePieceProcessor(model_file=model)
    table = WordTable(model, remembered=5)
    for text in ("a b c", "d e f", "a b c", "g h i j k l m"):
        ids, begins = table.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, 2, len(text)]))
        assert np.split(ids, begins[1:-1])[1].tolist() == library.encode(text[2:])
