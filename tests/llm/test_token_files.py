"""Tests that token ids round-trip through bit packing and shard files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from faultline.llm.jobs import token_file_index
from faultline.llm.token_files import list_shards, read_token_files, write_token_files
from faultline.llm.token_shards import (
    ShardReader,
    bits_per_token,
    pack_bits,
    unpack_bits,
    write_shard,
)
from faultline.llm.tokens import EncodedDocuments, Vocabulary
from tests.helpers import assert_rows
from tests.llm.brute_force import checksum, id_bytes, token_ids
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_numbered_documents, stored_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=2)


def test_bits_per_token_returns_minimum_bit_width():
    assert [bits_per_token(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]


@pytest.mark.parametrize("count", [0, 1, 63, 64, 200])
def test_bit_packing_matches_little_endian_integer(count):
    for bits in range(1, 33):
        ids = np.random.default_rng(bits).integers(
            1 << bits, size=count, dtype=np.uint32
        )
        expected_int = sum(int(value) << (i * bits) for i, value in enumerate(ids))
        packed = pack_bits(ids, bits)
        assert packed == expected_int.to_bytes((count * bits + 7) // 8, "little")
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


def test_random_access_reads_only_required_blocks():
    ids = np.arange(100, dtype=np.uint16)
    file = pa.BufferOutputStream()
    write_shard(file, [EncodedDocuments(pa.array([5]), ids, np.array([0, 100]))], 7, 30)
    # Deliberately corrupt the first block.
    content = b"\xff" + file.getvalue().to_pybytes()[1:]
    reader = ShardReader(pa.BufferReader(content))
    assert reader.tokens(31, 100).tolist() == list(range(31, 100))
    with pytest.raises(ValueError, match="Block 0"):
        reader.tokens(29, 31)
    with pytest.raises(IndexError):
        reader.tokens(99, 101)
    with pytest.raises(ValueError, match="Not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_edge_case_documents_round_trip_in_id_order(
    spark, odd_docs, vocabulary, tmp_path
):
    folder = f"{tmp_path}/token files"
    write_token_files(odd_docs, folder, vocabulary)
    tokens_df = read_token_files(spark, folder)
    expected = [
        (doc_id, id_bytes(token_ids(text, 2)))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(tokens_df.select("doc_id", "input_ids"), expected)

    starts, sizes, ids = zip(
        *sorted(tokens_df.select("start", "n_tokens", "doc_id").collect())
    )
    assert starts == (0, *accumulate(sizes))[:-1]
    assert ids == (-5, 3, 4, 5, 6, 7, 7, 7, 8, 2**62, None, None, None)
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, folder, vocabulary)


def test_reads_id_range_across_shards_with_unaligned_bit_width(
    spark, at_scale, tmp_path
):
    large_vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=100_000)
    write_token_files(
        make_numbered_documents(spark, [" word" * 99] * 80),
        str(tmp_path),
        large_vocabulary,
        block_tokens=250,
    )
    ids = id_bytes(token_ids(" word" * 99, 100_000))
    expected = [(doc_id, 100 * doc_id, 100, ids) for doc_id in range(17, 43)]
    assert_rows(read_token_files(spark, str(tmp_path), id_range=(17, 42)), expected)
    assert list_shards(spark, str(tmp_path)).count() == 8
    assert (
        17_000 < sum(path.stat().st_size for path in tmp_path.glob("shards/*")) < 20_000
    )


def test_empty_input_produces_no_shards(spark, no_docs, vocabulary, tmp_path):
    write_token_files(no_docs, str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_job_indexes_every_document(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(stored_rows(sample_dir, "documents", "doc_id", "text")):
        ids = token_ids(text, 2)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_rows(token_file_index(spark, sample_dir), expected)
