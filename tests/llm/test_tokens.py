"""Tests that chunked encoding produces the same token ids as encoding whole texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from faultline.llm.tokens import Vocabulary, encode_documents
from tests.llm.brute_force import token_ids
from tests.llm.samples import EDGE_CASE_DOCUMENTS

# Synthetic fragments that exercise the pre-tokenizer's splitting rules.
FRAGMENTS = [
    *"ab Z1.,\n\t'é\u00a0\u2003文🔧",
    "  ",
    "\n\n",
    "'s",
    " the",
    "<|endoftext|>",
    "<|",
]


def encode(texts, vocabulary):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return [
        doc_token_ids.tolist()
        for _, ids, offsets in encode_documents([batch], vocabulary)
        for doc_token_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("max_fragments", [0, 2, 12])
def test_encoding_matches_reference_on_edge_case_texts(max_fragments):
    rng = random.Random(max_fragments)
    lengths = [rng.randint(0, max_fragments) for _ in range(9000)]
    texts = ["".join(rng.choices(FRAGMENTS, k=length)) for length in lengths]
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=1)
    assert encode(texts, vocabulary) == [token_ids(text, 1) for text in texts]


@pytest.mark.parametrize(
    ("name", "is_cut"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_chunks_text_only_for_plain_byte_level_tokenizers(name, is_cut):
    vocabulary = Vocabulary.load(name, end_id=70_000)
    texts = [text or "" for _, text, _ in EDGE_CASE_DOCUMENTS[:-1]]
    assert vocabulary.cuts_at_words == is_cut
    assert encode(texts, vocabulary) == [
        token_ids(text, 70_000, name) for text in texts
    ]
