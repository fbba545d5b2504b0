"""Tests for exact deduplication by radix partitioning."""

import random
import re

from pyspark.sql.functions import lower

from faultline.llm.exact_dedup import (
    collapse_whitespace,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from faultline.llm.jobs import exact_duplicate_groups
from faultline.llm.statements import EXACT_DUPLICATE_GROUPS_SQL
from tests.helpers import assert_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_numbered_documents,
    query_table,
)

DEDUP_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def expected_dedup_rows(texts):
    return [
        (n, texts.index(t), texts.count(t), texts.index(t) == n)
        for n, t in enumerate(texts)
    ]


def test_collapses_only_ascii_whitespace(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a  \t\n\v\f\r\x1f\x85\u00a0", k=6)) for _ in range(500)
    ]
    expected = [(text, re.sub(r"[\x20\x09-\x0D]+", " ", text)) for text in texts]
    assert_rows(
        make_numbered_documents(spark, texts).select(
            "text", collapse_whitespace("text")
        ),
        expected,
    )


def test_handles_texts_that_differ_or_end_at_radix_boundaries(spark, at_scale):
    # With a one-byte first digit, the radix levels end after 1, 17 and 273 bytes.
    lengths = [0, 1, 2, 16, 17, 18, 272, 273, 274]
    texts = [
        "a" * length + suffix
        for length in lengths
        for suffix in ("", "", "b", "\x00", "é", "è")
    ]
    texts += ["x" + "a" * 300, "y" + "a" * 300] * 2 + ["a" * 20] * 200
    random.Random(0).shuffle(texts)
    marked_df = mark_exact_duplicates(
        make_numbered_documents(spark, texts), first_digit_bytes=1
    )
    assert_rows(marked_df.select(*DEDUP_COLUMNS), expected_dedup_rows(texts))


def test_compares_long_texts_in_full_using_custom_expression(spark):
    texts = [LONG_TEXT + suffix for suffix in ("a", "A", "b", " a")]
    marked_df = mark_exact_duplicates(
        make_numbered_documents(spark, texts), lower("text")
    )
    assert_rows(
        marked_df.select(*DEDUP_COLUMNS),
        expected_dedup_rows([text.lower() for text in texts]),
    )


def test_handles_edge_case_documents(odd_docs):
    text_group, empty_group = (3, 4), (-5, 3)
    groups = [
        text_group,
        text_group,
        (7, 1),
        text_group,
        text_group,
        (None, 1),
        empty_group,
        empty_group,
        empty_group,
    ]
    groups += [(5, 1), (6, 1), (2**62, 1), (8, 1)]
    kept_indices = {2, 3, 5, 7, 9, 10, 11, 12}
    expected = [
        (row[0], *groups[i], i in kept_indices)
        for i, row in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    assert_rows(mark_exact_duplicates(odd_docs).select(*DEDUP_COLUMNS), expected)

    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = [(*EDGE_CASE_DOCUMENTS[i], "mine") for i in kept_indices]
    assert_rows(deduplicated_df.select("doc_id", "text", "source", "kept"), expected)


def test_handles_empty_input(no_docs):
    assert (
        mark_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_table(sample_dir, "documents", EXACT_DUPLICATE_GROUPS_SQL)
    assert_rows(exact_duplicate_groups(spark, sample_dir), expected)
