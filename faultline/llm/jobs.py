"""Jobs that run each operator with production settings on the full corpus in a data directory.

The input tables are ``documents``, ``labels``, ``pages`` and ``embeddings``. For operators with
large outputs, jobs return checksums, which are enough to audit a run or compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    inline,
    isnull,
    lower,
    lpad,
    raise_error,
    sha2,
    substr,
    substring_index,
    when,
)

from faultline.llm.exact_dedup import collapse_whitespace, mark_exact_duplicates
from faultline.llm.language import fit_language_model, identify_languages
from faultline.llm.mixing import assign_cyclic_weights, plan_mix
from faultline.llm.packing import ID_BYTES, pack_documents
from faultline.llm.quality import QualityModel, fit_quality_model, score_quality
from faultline.llm.simhash import find_near_duplicates
from faultline.llm.token_files import read_token_files, write_token_files
from faultline.llm.tokens import Vocabulary
from faultline.llm.top_k import search_top_k
from faultline.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from faultline.llm.warc import read_warc, write_warc
from faultline.workspace import new_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (1, 2, 3)
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row's ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _is_quality_holdout() -> Column:
    return _in_fold(0, 5)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the labels in ``data_dir``, holding out 20% for evaluation."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels_df.filter(~_is_quality_holdout()))


def pack_document_segments(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return one row per segment with its ``input_ids``.

    ``doc_offset`` is the document's global token offset, which distinguishes duplicate documents.
    """
    vocabulary = Vocabulary.load(TOKENIZER_FILE, end_id=1, folder=tokenizer_dir)
    sequences_df = pack_documents(docs, vocabulary, SEQUENCE_LENGTH)
    byte_offset, byte_length = (
        (col(name) * ID_BYTES).cast("int") for name in ("offset", "length")
    )
    doc_offset = col("sequence_id") * SEQUENCE_LENGTH + col("offset") - col("start")
    segments_df = sequences_df.select("sequence_id", "input_ids", inline("boundaries"))
    return segments_df.withColumn(
        "input_ids", substr("input_ids", byte_offset + 1, byte_length)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("input_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        doc_offset.alias("doc_offset"),
        "input_ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_document_segments(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("input_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules_df = spark.createDataFrame(
        URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    )
    return verdicts_df.drop("url")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector, excluding itself."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return search_top_k(
        embeddings_df.filter("vec_id % 100 = 0"), embeddings_df, k=10, scale=1024
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups_df = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and flag the one to keep in each group."""
    normalized_text = collapse_whitespace("text")
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(normalized_text, 256)
    )
    marked_df = mark_exact_duplicates(docs, normalized_text)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to bit-packed token files, then read them back to build an index."""
    output_dir = new_folder(spark, "tokens")
    vocabulary = Vocabulary.load(TOKENIZER_FILE, end_id=2, folder=tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, vocabulary)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("input_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model(docs, data_dir), threshold=0.3
    ).select("doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "size(spans) AS n_spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a source mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), total_share=1.0, max_copies=3
    )
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back, failing on any corruption."""
    output_dir = new_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0)
    corruption_error = raise_error(concat_ws(" in ", "gap_reason", "file"))
    return read_warc(spark, output_dir).select(
        when(isnull("gap_bytes"), col("page_id"))
        .otherwise(corruption_error)
        .alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
