"""Allow or block URLs by host and path rules, using a sort-merge range join.

The canonical key of ``www.example.org/es/1`` is ``org.example.www./es/1``. A rule is a prefix of
the keys it matches, so it defines an interval in key order, and any two intervals are either nested
or disjoint. Rules and URLs are range-partitioned by key and sorted together. A linear scan keeps
the open intervals on a stack, with the longest prefix match on top.

A host-only rule covers all of its subdomains in one interval. The subdomain keys matched by a path
rule are not contiguous, so each URL is also looked up under its parent domain at every depth that
has path rules. Neither table has to fit in memory: the stack depth is bounded by the key length.
"""

from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    when,
)

from faultline.llm.tables import (
    get_shuffle_partitions,
    store,
    sanitize_text,
    join_summary,
)
from faultline.workspace import unique_name

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Separates a lookup key from the URL's own key. It cannot appear in a host or path.
_SEPARATOR = "?"
_SAMPLES_PER_RANGE = 30
_BOUND_CHARACTERS = 256


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. Its name is its host
    and path concatenated. Precedence is longest name, then longest host, then block over allow. If
    no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path is treated as
    empty, rules without a host or verdict are ignored, and any other verdict raises an error.

    The host follows the first ``://``, with A-Z lowercased, and the path ends before ``?`` or
    ``#``. Both are empty for a null URL or one without ``://``. URLs may be of any length,
    duplicate rows are preserved, and existing columns with the four output names are overwritten.
    Either input may be empty.
    """
    host = _lowercase_ascii(
        regexp_extract(sanitize_text(url_column), _HOST_AND_PATH, 1)
    )
    path = regexp_extract(sanitize_text(url_column), _HOST_AND_PATH, 2)
    parsed_df = pages.withColumns({"host": host, "path": path})
    join_key = _canonical_key(col("host"), col("path"))
    url_counts_df = store(parsed_df.groupBy(join_key.alias("key")).count())
    intervals_df = store(_build_rule_intervals(rules))

    entries_df = intervals_df.select("key", "rule").unionByName(
        _expand_lookup_keys(url_counts_df, intervals_df), allowMissingColumns=True
    )
    matches_df = _range_partition_and_sort(entries_df).mapInArrow(
        _match_innermost_rules, entries_df.schema
    )
    # Include duplicate URLs even when no rule matches, so the join can detect hot keys.
    best_matches_df = (
        matches_df.unionByName(
            url_counts_df.filter("count > 1"), allowMissingColumns=True
        )
        .groupBy(substring_index("key", _SEPARATOR, -1).alias("key"))
        .agg(F.max("count").alias("count"), F.max("rule").alias("rule"))
    )
    match_column = unique_name("found")
    rule = col(match_column)["rule"]
    output_columns = {
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], lit(default)),
    }
    return (
        join_summary(parsed_df, join_key, store(best_matches_df), match_column)
        .withColumns(output_columns)
        .drop(match_column)
    )


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _canonical_key(host: Column, path: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."), path)


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` for each distinct ``key``.

    The fields of the ``rule`` struct are in precedence order. ``depth`` is the number of labels in
    the host, and is set only for rules that have a path.
    """
    host = _lowercase_ascii(sanitize_text("host"))
    path = sanitize_text("path")
    verdict = col("verdict")
    validated_verdict = when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        raise_error(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    )
    rule = struct(
        length(concat(host, path)).alias("length"),
        length(host).alias("host_length"),
        validated_verdict.alias("verdict"),
        concat(host, path).alias("name"),
    )
    depth = when(path != "", size(split(host, r"\.")))
    is_valid = (
        host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z") & verdict.isNotNull()
    )
    return (
        rules.filter(is_valid)
        .groupBy(_canonical_key(host, path).alias("key"), depth.alias("depth"))
        .agg(F.max(rule).alias("rule"))
    )


def _expand_lookup_keys(url_counts_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Explode each URL into its own ``key`` plus a parent-domain key per depth with path rules."""
    key = col("key")
    host = substring_index(key, "/", 1)
    path = substr(key, length(host) + 1)

    def build_parent_key(depth: int) -> Column:
        parent_domain = concat(substring_index(host, ".", depth), lit("."))
        lookup_key = concat(parent_domain, path, lit(_SEPARATOR), key)
        return when(length(parent_domain) < length(host), lookup_key)

    (depths,) = intervals_df.agg(collect_set("depth")).first()
    lookup_keys = array(key, *map(build_parent_key, depths))
    return url_counts_df.select(explode(lookup_keys).alias("key"), "count").dropna()


def _range_partition_and_sort(entries_df: DataFrame) -> DataFrame:
    """Range-partition and sort by key, replicating each rule to every partition it overlaps.

    Bounds are estimated from a small sample to balance partition sizes. They can fall within a
    host, so a skewed host is split across partitions.
    """
    n_partitions = get_shuffle_partitions(entries_df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_partitions / max(1, entries_df.count()))
    sample_df = entries_df.select(substring("key", 1, _BOUND_CHARACTERS)).sample(
        fraction, 0
    )
    sample_keys = sorted(key for (key,) in sample_df.collect()) or [""]
    bounds = [
        sample_keys[len(sample_keys) * i // n_partitions]
        for i in range(1, n_partitions)
    ]

    def get_partition_ids(key: str, is_rule: bool) -> list[int]:
        first = bisect_right(bounds, key)
        last = (
            bisect_right(bounds, key, key=lambda bound: bound[: len(key)])
            if is_rule
            else first
        )
        return list(range(first, last + 1))

    @arrow_udf("array<int>")
    def assign_partitions(keys: pa.Array, rule_mask: pa.Array) -> pa.Array:
        partition_ids = map(get_partition_ids, keys.to_pylist(), rule_mask.to_pylist())
        return pa.array(partition_ids, pa.list_(pa.int32()))

    exploded_df = entries_df.withColumn(
        "range", explode(assign_partitions("key", isnotnull("rule")))
    )
    partitioned_df = exploded_df.repartitionById(n_partitions, "range").drop("range")
    return partitioned_df.sortWithinPartitions("key", isnull("rule"))


def _match_innermost_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each lookup row with its longest-prefix rule, dropping unmatched rows."""
    stack = []
    for batch in batches:
        matched_indices, matched_rules = [], []
        for row_index, (key, rule) in enumerate(
            zip(batch["key"].to_pylist(), batch["rule"].to_pylist())
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule))
            elif stack:
                matched_indices.append(row_index)
                matched_rules.append(stack[-1][1])
        if matched_indices:
            yield batch.take(matched_indices).set_column(
                1, "rule", pa.array(matched_rules, batch["rule"].type)
            )
