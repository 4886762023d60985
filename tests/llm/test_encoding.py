"""Encoding by remembered pieces against encoding whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from subscope.llm.encoding import Encoder
from subscope.llm.packing import tokenizer_file

# Made-up fragments around the places where texts are cut.
FRAGMENTS = [" ", "  ", "\n", "\t", "a", "Word", "don't", "'s", "12", "3", ",", ".\n", "é", "é", "́", "①", "½",
             " ", "日本", "<|endoftext|>", "<|startoftext|>", "<|", "endoftext|>", "😀", "!?", "the", "\x00", " "]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return Encoder(path), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4))
@example(["end <|endoftext|> next", "<|", "endoftext|> a.<|startoftext|><|endoftext|>"])
def test_same_ids_as_whole_texts(encoders, texts):
    encoder, library = encoders
    want = [np.array(x.ids, "<u4").tobytes() for x in library.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(pa.array(texts, pa.string())) == want
    assert encoder.encode(pa.array([None], pa.string())) == [b""]
