"""Exact deduplication by distributed MSD radix partitioning.

All documents start in one group. Each pass splits every group on the next chunk of bytes (the radix
digit). Documents in singleton groups are unique and are pruned. Documents that share a partial
digit have been fully compared and are duplicates. The rest continue with their remaining bytes.

Comparison uses raw bytes, never a hash. Digit width grows geometrically, so the number of passes is
logarithmic in the longest common prefix length, and most documents are pruned in the first pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_replace,
    struct,
    substr,
    substring,
)

from faultline.llm.tables import store, with_row_key, join_summary
from faultline.workspace import unique_name

_CHUNK_GROWTH_FACTOR = 16
_MAX_CHUNK_BYTES = 1 << 30


def collapse_whitespace(text_column: str) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as empty."""
    # Nearly all runs are already a single space, so the pattern skips those to avoid rewriting them.
    return regexp_replace(coalesce(text_column, lit("")), r"\s(?:\s+|(?<! ))", " ")


def mark_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    first_digit_bytes: int = 256,
    id_column: str = "doc_id",
) -> DataFrame:
    """Flag exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` columns.

    Rows are duplicates if their ``content`` (by default, whitespace-normalized ``text``) is
    byte-identical. Each group keeps one row with the smallest id, which is reported as ``keep_id``.

    Null content is treated as empty, and content is never truncated. Identical rows all count toward
    ``group_size``, but only one is kept. Null ids sort last. Existing columns with the same names as
    the new ones are overwritten, and empty input returns an empty result.
    """
    keyed_df, row_key = with_row_key(docs, id_column)
    match_column = unique_name("found")
    duplicates_df = _find_duplicate_groups(
        keyed_df, row_key, id_column, content, first_digit_bytes
    )
    groups_df = duplicates_df.select("row", struct("group", "keep_id", "count")).toDF(
        row_key, match_column
    )
    dedup_columns = {
        "keep_id": coalesce(f"{match_column}.keep_id", id_column),
        "group_size": coalesce(f"{match_column}.count", lit(1)),
        "kept": coalesce(f"{match_column}.group", row_key) == col(row_key),
    }
    return (
        keyed_df.join(groups_df, row_key, "left")
        .withColumns(dedup_columns)
        .drop(row_key, match_column)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    first_digit_bytes: int = 256,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with the input columns unchanged."""
    keyed_df, row_key = with_row_key(docs, id_column)
    duplicates_df = _find_duplicate_groups(
        keyed_df, row_key, id_column, content, first_digit_bytes
    )
    drop_keys_df = duplicates_df.filter(col("row") != col("group")).select(
        col("row").alias(row_key)
    )
    return keyed_df.join(store(drop_keys_df), row_key, "anti").drop(row_key)


def _find_duplicate_groups(
    keyed_df: DataFrame,
    row_key: str,
    id_column: str,
    content: Column | None,
    digit_bytes: int,
) -> DataFrame:
    """Return each duplicate ``row`` with its ``group`` (first row key), ``keep_id`` and ``count``."""
    if digit_bytes < 1:
        raise ValueError("first_digit_bytes must be positive")
    content = collapse_whitespace("text") if content is None else content
    binary_content = coalesce(content.cast("binary"), lit(b""))
    pending_df = keyed_df.select(
        row_key, id_column, lit(0).cast("long"), binary_content
    )
    pending_df = pending_df.toDF("row", "id", "group", "rest")
    resolved_dfs = []
    while True:
        members_df = _refine_groups(pending_df, digit_bytes)
        resolved_dfs.append(
            members_df.filter("ended").select("row", "group", "keep_id", "count")
        )
        pending_df = members_df.filter("NOT ended").select(*pending_df.columns)
        if pending_df.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        digit_bytes = min(digit_bytes * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES)


def _refine_groups(pending_df: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each group on the next ``digit_bytes`` bytes and drop singleton groups.

    Each new group is identified by its smallest row key. Counts use map-side aggregation and large
    groups are split for the join, so no single task has to hold a skewed group.
    """
    digit = substring("rest", 1, digit_bytes)
    group_key = struct("group", digit.alias("digit"))
    group_stats_df = pending_df.groupBy(group_key.alias("key")).agg(
        count("*").alias("count"),
        F.min("row").alias("group"),
        F.min("id").alias("keep_id"),
    )
    split_df = pending_df.select(
        "row",
        "id",
        group_key.alias("branch"),
        (length(digit) < digit_bytes).alias("ended"),
        substr("rest", lit(digit_bytes + 1)).alias("rest"),
    )
    members_df = join_summary(
        split_df,
        col("branch"),
        store(group_stats_df.filter("count > 1")),
        "new",
        "inner",
    )
    return store(members_df.select("row", "id", "new.*", "ended", "rest"))
