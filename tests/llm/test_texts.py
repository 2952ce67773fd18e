import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse.llm.suffix_order import suffix_order
from adpulse.llm.texts import shingle_sets, text_slices


@settings(deadline=None, max_examples=60)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB c\t\né　", max_size=30)), min_size=1, max_size=8))
def test_shingle_sets_match_word_tuples(texts):
    part = next(text_slices(iter([pa.record_batch({"text": pa.array(texts, pa.string())})])))
    sizes = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("B", "b"))
        sizes.append(len({tuple(words[i : i + 2]) for i in range(len(words) - 1)}) or int(bool(words)))
    assert [len(s) for s in shingle_sets(part, 2)] == sizes


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 4), max_size=60))
def test_suffixes_are_in_order(symbols):
    text = np.array([*symbols, 0])
    order = [k for k in suffix_order(text, 1000).tolist() if k < len(symbols)]
    assert order == sorted(range(len(symbols)), key=lambda k: text[k:].tolist())
