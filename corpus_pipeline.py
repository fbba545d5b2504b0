"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
return rows of ``docs`` with the schema unchanged, including extra columns of any name. Every stage
processes text without truncation, treats rows with null or duplicate ids as separate documents, and
returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from faultline.llm.exact_dedup import drop_exact_duplicates
from faultline.llm.jobs import (
    SOURCE_WEIGHTS,
    pack_document_segments,
    read_table,
    train_quality_model,
)
from faultline.llm.mixing import assign_cyclic_weights, mix_sources
from faultline.llm.quality import drop_low_quality
from faultline.llm.simhash import drop_near_duplicates
from faultline.llm.tables import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a compression classifier trained on the labels in ``sf_dir``.

    Null and empty texts are always dropped; if there are no labels, all other rows are kept.
    Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs, train_quality_model(docs, sf_dir), threshold=0.3)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text.

    Keeps one row per group, with the smallest id (nulls last). Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near duplicates.

    The smallest id is kept (nulls last). Null texts and texts with no words form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows.

    Null is a separate source. Duplicate rows count individually; texts with no words are excluded.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), total_share=1.0, max_copies=3
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into sequences and return each segment with its token ids.

    All rows are packed, including duplicates. Null or empty text yields only the EOS token.
    """
    return pack_document_segments(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
