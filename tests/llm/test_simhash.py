"""Tests for SimHash fingerprints, Golay blocking keys and connected components."""

import random
from itertools import combinations

import numpy as np
import pytest

from faultline.llm.golay import find_nearby_codewords
from faultline.llm.hamming_join import generate_blocking_keys, build_similarity_edges
from faultline.llm.jobs import near_duplicate_groups
from faultline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)
from faultline.operators.components import connected_components
from tests.helpers import assert_rows, make_df
from tests.llm.brute_force import components, simhash
from tests.llm.samples import EDGE_CASE_DOCUMENTS, stored_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def flips(bits):
    return sum(1 << bit for bit in bits)


def keyed_positions(found):
    return {
        pair
        for positions, keys in found
        for pair in zip(positions.tolist(), keys.tolist())
    }


def test_words_within_two_bits_share_one_of_at_most_six_codewords():
    error_masks = np.array(
        [flips(bits) for n in range(3) for bits in combinations(range(23), n)]
    )
    words = np.random.default_rng(0).integers(1 << 23, size=(50, len(error_masks)))
    left, right = (
        find_nearby_codewords(side.ravel()) for side in (words, words ^ error_masks)
    )
    shared = keyed_positions([left]) & keyed_positions([right])
    assert len(dict(shared)) == words.size
    assert set(np.bincount(left[0])) == {1, 6} and left[1].max() < 4096


@pytest.mark.parametrize("distance", range(6))
def test_fingerprints_within_distance_share_blocking_key(distance):
    rng = random.Random(distance)
    sampled_bits = (rng.sample(range(64), distance) for _ in range(5000))
    error_masks = list(
        map(flips, combinations(range(64), distance) if distance <= 3 else sampled_bits)
    )
    left = np.array([rng.getrandbits(64) for _ in error_masks], np.uint64)
    blocking_keys = (
        generate_blocking_keys(side, distance)
        for side in (left, left ^ np.array(error_masks, np.uint64))
    )
    assert len(dict(set.intersection(*map(keyed_positions, blocking_keys)))) == len(
        error_masks
    )


def test_preserves_connectivity_with_skewed_keys_and_long_chains(spark, no_broadcast):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = {
        centre ^ flips(rng.sample(range(30), rng.randint(2, 7))) for _ in range(300)
    }
    while len(chain) < 60:
        chain.append(
            chain[-1] ^ flips(rng.sample(range(64), rng.choice([3] * 9 + [4])))
        )
    fingerprints = dict(
        enumerate(rng.sample([*cluster, *chain], len(cluster) + len(chain)))
    )
    rows = [(node, to_signed_int64(value)) for node, value in fingerprints.items()]

    edges_df = build_similarity_edges(
        make_df(spark, rows, "node long, fingerprint long"), chunk_rows=40
    )
    expected = [
        pair for pair in components(fingerprints, 3).items() if pair[0] != pair[1]
    ]
    assert 100 < len(expected) < 300
    assert_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("size", [1, 5])
def test_supports_custom_shingle_sizes(odd_docs, size):
    expected = [
        (doc_id, to_signed_int64(simhash(text, size)))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(odd_docs.select("doc_id", fingerprint("text", size)), expected)


def test_handles_edge_case_documents(odd_docs):
    component_ids = [3, 3, 7, 3, 3, None, -5, -5, -5, -5, 6, 8, 8]
    kept_indices = {2, 3, 5, 7, 10, 12}
    expected = [
        (doc_id, to_signed_int64(simhash(text)), component_ids[i], i in kept_indices)
        for i, (doc_id, text, _) in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    assert_rows(find_near_duplicates(odd_docs), expected)

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = [(*EDGE_CASE_DOCUMENTS[i], "mine") for i in kept_indices]
    assert_rows(deduplicated_df.select("doc_id", "text", "source", "kept"), expected)


def test_handles_empty_input(no_docs):
    assert (
        find_near_duplicates(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )


def test_job_matches_all_pairs_comparison(spark, no_broadcast, near_copies_dir):
    rows = stored_rows(near_copies_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    component_ids = components(fingerprints, 3)
    expected = [
        (n, f"{fingerprints[n]:016x}", component_ids[n], component_ids[n] == n)
        for n in fingerprints
    ]
    assert any(fingerprints[n] != fingerprints[component_ids[n]] for n in fingerprints)
    assert_rows(near_duplicate_groups(spark, near_copies_dir), expected)
