"""Mixing sources to target weights by systematic sampling.

Each document has an expected copy count of ``target / source_size``. The cumulative sum of these
counts, shifted by one random offset per source, assigns each document an interval. The document is
emitted once per integer in that interval, so it gets its expected count rounded down or up.
Documents are sorted by size, which bounds the difference between a source's word count and its
target by the size of its longest document.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from faultline.llm.tables import store, with_row_key, join_summary
from faultline.operators.ranking import with_running_totals, with_row_number
from faultline.workspace import unique_name

# Expected copy counts are summed in fixed point to avoid accumulating floating-point error.
_UNITS_PER_COPY = 10**12


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(col(source_column).alias("source")).distinct()
    weight_index = (col("position") - 1) % len(weights)
    weight = get(
        array(*[lit(float(weight)) for weight in weights]), weight_index.cast("int")
    )
    ranked = with_row_number(sources, [], [asc_nulls_last("source")])
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``copies`` per row.

    ``weights`` has ``source`` and ``weight`` columns. A budget of ``total_share`` times the corpus
    word count is allocated to the sources by weight. Each target is capped at ``max_copies`` times
    the source's size, and the excess is redistributed to the other sources by weight. The result
    is deterministic for a given ``seed``, regardless of partitioning.

    Null is treated as its own source. Sources without a positive weight get no copies, and multiple
    weights for a source are summed. Words are split on ASCII whitespace and counted over the full
    text; null texts and texts without words get no copies. Rows with null or duplicate ids are
    separate documents. Other columns are ignored, and empty input gives an empty plan.
    """
    keyed_docs, row_key = with_row_key(docs, id_column)
    doc_sizes = _compute_document_sizes(
        keyed_docs, row_key, id_column, text_column, source_column
    )
    return _sample_documents(
        doc_sizes,
        _compute_source_targets(doc_sizes, weights, total_share, max_copies),
        seed,
    ).drop("row")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Resample rows by their copy counts from :func:`plan_mix`, leaving all columns unchanged.

    Rows are returned in a seeded random order, so that packing doesn't fill a sequence with one
    source or with copies of one document. This reuses the shuffle that the join already needs.
    """
    keyed_docs, row_key = with_row_key(docs, id_column)
    doc_sizes = _compute_document_sizes(
        keyed_docs, row_key, id_column, text_column, source_column
    )
    plan = _sample_documents(
        doc_sizes,
        _compute_source_targets(doc_sizes, weights, total_share, max_copies),
        seed,
    )
    copies_column = unique_name("copies")
    sampled = store(
        plan.filter("copies > 0").select("row", "copies").toDF(row_key, copies_column)
    )
    copy_number = explode(sequence(lit(1), copies_column))
    mixed = (
        keyed_docs.repartition(row_key)
        .join(sampled, row_key)
        .withColumn(copies_column, copy_number)
    )
    return mixed.sortWithinPartitions(xxhash64(lit(seed), row_key, copies_column)).drop(
        row_key, copies_column
    )


def _source_key(column: str) -> Column:
    """Encode the source as a non-null join key named ``key``."""
    return coalesce(concat(lit("="), col(column).cast("string")), lit("")).alias("key")


def _compute_document_sizes(
    keyed_docs: DataFrame,
    row_key: str,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    word_count = regexp_count(coalesce(text_column, lit("")), lit(r"\S+")).cast("long")
    doc_sizes = keyed_docs.select(
        row_key, id_column, _source_key(source_column), word_count
    )
    return store(doc_sizes.toDF("row", "doc_id", "key", "size"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute the document ``count``, ``source_size`` and ``target`` word count per source."""
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            "total_share must not be negative, and max_copies must be positive"
        )
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    source_weights = valid_weights.groupBy(_source_key("source")).agg(
        F.sum(weight).alias("weight")
    )
    sources = store(
        doc_sizes.groupBy("key")
        .agg(count("*").alias("count"), F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .fillna(0.0, "weight")
    )
    max_words = col("source_size") * max_copies
    words_per_weight = _solve_water_filling(sources, max_words, total_share)
    return sources.withColumn(
        "target", least(max_words.cast("double"), weight * words_per_weight)
    )


def _solve_water_filling(
    sources: DataFrame, max_words: Column, total_share: float
) -> float:
    """Return the words allocated per unit of weight to sources below their cap.

    Each iteration redistributes the budget left by capped sources, until no more hit their cap.
    """
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(total_share)
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _sample_documents(doc_sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    sampling_rate = when(
        col("size") > 0, try_divide("source.target", "source.source_size")
    )
    expected_copies = join_summary(
        doc_sizes, col("key"), targets, "source", "inner"
    ).select(
        *doc_sizes.columns,
        "source.source_size",
        "source.target",
        (zeroifnull(sampling_rate) * _UNITS_PER_COPY)
        .cast("decimal(22,0)")
        .alias("expected"),
    )
    # Running totals use similarly sized ranges, so a large source is spread over many tasks.
    running_totals = with_running_totals(
        expected_copies, ["key"], ["size", "row"], ["expected"]
    )
    scale = lit(_UNITS_PER_COPY)
    end = col("expected_so_far") + pmod(xxhash64(lit(seed), "key"), scale)
    start = end - col("expected")
    copies = call_function("div", end, scale) - call_function("div", start, scale)
    return running_totals.select(
        "row", "doc_id", "size", "source_size", "target", copies.alias("copies")
    )
