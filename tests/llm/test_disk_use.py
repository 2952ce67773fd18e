"""Corpus searches leave little on disk beside their input."""

import os

import numpy as np

from adpulse.llm import vector_links
from adpulse.session import shared_dir


def _stored_bytes(spark):
    top = shared_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(top) for f in files)


def test_blocks_of_vectors_are_compared_some_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "LEAST_PAIRS", 2)
    x = np.random.default_rng(2).normal(size=(600, 256)).astype(np.float32)
    x[300:] = x[:300] + 0.1 * x[300:]
    vectors = spark.createDataFrame([(n, v) for n, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    before = _stored_bytes(spark)
    found = vector_links.group_vectors(vectors, block_rows=100).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {n: (1, n % 300) for n in range(600)}
    assert _stored_bytes(spark) - before < 2 * x.nbytes
