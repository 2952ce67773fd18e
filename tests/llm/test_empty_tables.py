"""Tables without rows give results without rows, and with all their columns."""

import pytest

import corpus_pipeline
from adpulse.llm.backoff_scores import backoff_scores
from adpulse.llm.language import identify, keep_known_languages, train
from adpulse.llm.mixing import mix_sources, take_mix
from adpulse.llm.packing import pack_documents
from adpulse.llm.repeated_passages import remove_repeated

from .helpers import documents


@pytest.mark.parametrize(
    "operator",
    [backoff_scores, keep_known_languages, lambda docs: identify(docs, train(docs)), mix_sources, take_mix, pack_documents, remove_repeated],
)
def test_operator(spark, operator):
    found = operator(documents(spark, []))
    assert "doc_id" in found.columns and found.count() == 0


def test_pipeline(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
