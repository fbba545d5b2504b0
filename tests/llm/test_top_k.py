"""Tests that threshold-based top-k search matches brute-force pairwise scoring."""

import math
import random

import pytest

from faultline.llm.jobs import nearest_vectors
from faultline.llm.statements import NEAREST_VECTORS_SQL
from faultline.llm.top_k import search_top_k
from tests.helpers import assert_rows, make_df
from tests.llm.samples import query_table, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(queries, candidates, k, scale):
    def score(left, right):
        dot_product = sum(
            math.floor(scale * x) * math.floor(scale * y) for x, y in zip(left, right)
        )
        return min(max(dot_product, -(2**63)), 2**63 - 1)

    for query_id, query in queries:
        ranked = sorted(
            (-score(query, v), other_id)
            for other_id, v in candidates
            if other_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("slices", "k"), [(2, 10), (3, 250), (9, 1)])
def test_handles_ties_negative_thresholds_and_skew_across_tiles(
    spark, at_scale, slices, k
):
    rng = random.Random(slices)
    rows = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(200)]
    rows = list(enumerate(rng.sample(rows + [rows[0]] * 100, 300)))
    queries = rows[::7]
    df = make_vectors_df(spark, rows)
    result_df = search_top_k(
        df.filter("vec_id % 7 = 0"), df, k, 2, slices, block_components=200
    )
    assert_rows(result_df, brute_force_top_k(queries, rows, k, 2))


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_case_and_invalid_vectors(spark, k):
    valid = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [2.0] * 5000),
    ]
    valid += [
        (4, [1e6, 0.001]),
        (5, [1e6, 0.003]),
        (6, [1e30, 1.0]),
        (7, [-1e30]),
        (-8, [-2e30]),
    ]
    invalid = [
        (None, [1.0]),
        (20, None),
        (21, [1.0, None]),
        (22, [math.nan]),
        (23, [-math.inf]),
    ]
    df = make_vectors_df(spark, valid + invalid)
    assert_rows(search_top_k(df, df, k), brute_force_top_k(valid, valid, k, 1024))


def test_handles_empty_queries_or_candidates(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert (
        search_top_k(vectors_df, empty_df).isEmpty()
        and search_top_k(empty_df, vectors_df).isEmpty()
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_table(sample_dir, "embeddings", NEAREST_VECTORS_SQL)
    assert_rows(nearest_vectors(spark, sample_dir), expected)
