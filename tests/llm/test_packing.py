"""Tests that packed sequences contain every token exactly once, without gaps."""

from collections import Counter

import numpy as np
import pytest

from faultline.llm.jobs import packed_pieces
from faultline.llm.packing import pack_documents
from faultline.llm.tokens import Vocabulary
from tests.helpers import assert_rows
from tests.llm.brute_force import checksum, id_bytes, token_ids
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_numbered_documents, stored_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=1)


def unpack(sequences_df, sequence_length):
    """Validate the sequence layout and count the documents reconstructed from the boundaries."""
    rows, docs = sorted(sequences_df.collect()), []
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert all(row.n_tokens == sequence_length for row in rows[:-1])
    for row in rows:
        ids, offset = np.frombuffer(row.input_ids, "<u4").tolist(), 0
        for segment in row.boundaries:
            if segment.start == 0:
                docs.append((segment.doc_id, segment.doc_tokens, []))
            doc_id, doc_tokens, unpacked_ids = docs[-1]
            assert segment == (
                doc_id,
                len(unpacked_ids),
                segment.length,
                doc_tokens,
                offset,
            )
            unpacked_ids += ids[offset : offset + segment.length]
            offset += segment.length
        assert offset == row.n_tokens
    assert all(len(ids) == doc_tokens for _, doc_tokens, ids in docs)
    return Counter((doc_id, tuple(ids)) for doc_id, _, ids in docs)


def test_edge_case_documents_round_trip(odd_docs, vocabulary):
    expected = Counter(
        (doc_id, tuple(token_ids(text, 1))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert unpack(pack_documents(odd_docs, vocabulary), 2048) == expected


@pytest.mark.parametrize("length", [1, 13, 700])
def test_sequences_span_batches_and_partitions(spark, at_scale, vocabulary, length):
    texts = [" word" * (doc_id % 23) for doc_id in range(120)]
    expected = Counter(
        (doc_id, tuple(token_ids(text, 1))) for doc_id, text in enumerate(texts)
    )
    assert (
        unpack(
            pack_documents(make_numbered_documents(spark, texts), vocabulary, length),
            length,
        )
        == expected
    )


@pytest.mark.parametrize(
    ("count", "ids"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, vocabulary, count, ids
):
    [row] = pack_documents(
        make_numbered_documents(spark, [None] * count), vocabulary, 8, pad_id=9
    ).collect()
    assert (row.n_tokens, row.input_ids) == (count, id_bytes(ids))


def test_empty_input_produces_no_sequences(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary).isEmpty()


def test_job_matches_chunking_concatenated_tokens(spark, sample_dir):
    expected, doc_offset = [], 0
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids, start = token_ids(text, 1), 0
        while start < len(ids):
            sequence_id, offset = divmod(doc_offset + start, 2048)
            segment = ids[start : start + 2048 - offset]
            position = sequence_id, offset, doc_offset
            expected.append(
                (doc_id, start, len(segment), checksum(segment), len(ids), *position)
            )
            start += len(segment)
        doc_offset += len(ids)
    assert_rows(packed_pieces(spark, sample_dir), expected)
