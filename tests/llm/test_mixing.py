"""Tests that source mixing meets target sizes and rounds each document's expected copy count."""

import math
import random
from itertools import pairwise

import pytest

from faultline.llm.jobs import source_mix
from faultline.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.helpers import assert_rows, group_by_key, make_df
from tests.llm.brute_force import mix_targets, split_words
from tests.llm.samples import documents, stored_rows, with_conflicting_columns


def weights(spark, *rows):
    return make_df(spark, rows, "source string, weight double")


def assert_mix_matches_targets(plan, rows):
    plan_by_id = {row.doc_id: row for row in plan}
    docs_by_source = group_by_key(
        (source, (doc_id, len(split_words(text)))) for doc_id, text, source in rows
    )
    sizes = {
        source: sum(size for _, size in docs) for source, docs in docs_by_source.items()
    }
    assert len(plan_by_id) == len(plan) == len(rows)
    for source, target in mix_targets(sizes).items():
        for doc_id, size in docs_by_source[source]:
            row, rate = plan_by_id[doc_id], target / sizes[source] if size else 0
            assert row[1:4] == (size, sizes[source], pytest.approx(target))
            assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
        sampled_size = sum(
            size * plan_by_id[doc_id].copies for doc_id, size in docs_by_source[source]
        )
        assert abs(sampled_size - target) <= max(
            size for _, size in docs_by_source[source]
        )


def test_handles_skewed_source_and_multiple_capping_rounds(spark, at_scale):
    rng = random.Random(0)
    doc_counts = {"hot": 700, "B": 1, "a": 40, "\uff5e": 75, "🔧": 12, None: 130}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]
    rows.append((-1, None, "wordless"))

    def collect_plan(num_partitions, seed):
        docs_df = documents(spark, rows, num_partitions)
        return sorted(
            plan_mix(
                docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)), seed=seed
            ).collect()
        )

    plan = collect_plan(5, seed=0)
    assert_mix_matches_targets(plan, rows)
    assert collect_plan(2, seed=0) == plan != collect_plan(5, seed=1)


def test_handles_edge_case_documents_and_weights(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c\u00a0d e", "x"), (2, None, "x")]
    rows += [(3, "w " * 300_000, None), (4, "f", "unweighted"), (5, "g", "negative")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights_df = weights(
        spark, *zip("xxx", (1, 1, None)), (None, 1), ("negative", -1), ("absent", 5)
    )

    mixed_df = mix_sources(docs_df, weights_df, total_share=9, max_copies=2)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [(*row, "mine") for row in rows[:3] + rows[4:5]] * 2
    assert_rows(mixed_df.select("doc_id", "text", "source", "copies"), expected)


def test_sources_and_copies_are_interleaved(spark):
    docs_df = documents(spark, [(n, "w", "ab"[n // 100]) for n in range(200)]).orderBy(
        "doc_id"
    )
    mixed = mix_sources(
        docs_df, weights(spark, ("a", 1), ("b", 1)), total_share=2
    ).collect()
    assert (
        len(mixed) == 400 and sum(left == right for left, right in pairwise(mixed)) < 20
    )
    assert sum(left.source != right.source for left, right in pairwise(mixed)) > 150


def test_handles_empty_input(no_docs):
    assert mix_sources(no_docs, assign_cyclic_weights(no_docs, (1, 2))).isEmpty()


def test_job_plan_covers_every_document(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_mix_matches_targets(
        plan, stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
