"""Read and write a corpus as bit-packed token ids, sorted by ascending document id.

A folder contains ``shards/NNNNNN.tok`` (see :mod:`faultline.llm.token_shards`), one per id range,
and a Parquet ``manifest`` with one row per shard. Spark commits the manifest once every shard is
complete, and readers discover shards only through the manifest.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from faultline.llm.batches import to_binary_array, iter_batch_slices
from faultline.llm.files import (
    create_output_folder,
    create_file,
    resolve_uri,
    open_file,
)
from faultline.llm.tables import sanitize_text
from faultline.llm.token_shards import ShardReader, bits_per_token, write_shard
from faultline.llm.tokens import Vocabulary, encode_documents

_MANIFEST_SCHEMA = (
    "shard long, n_docs long, n_tokens long, min_doc_id long, max_doc_id long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, input_ids binary"
_READ_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_tokens: int = 1 << 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each row, append the end token, and write shards to a new or empty ``folder``.

    Null ids sort last. Rows with duplicate ids are all written, ordered by a hash of their text. A
    null or empty text produces only the end token, and a long text can span multiple blocks. Other
    columns are ignored, and an empty input produces an empty manifest.
    """
    uri = create_output_folder(docs.sparkSession, folder)
    texts_df = docs.select(
        col(id_column).cast("long"), sanitize_text(text_column), spark_partition_id()
    )
    # Sort by input partition id too, so range partitioning can split a large group of duplicates.
    sorted_df = texts_df.toDF("doc_id", "text", "origin").orderBy(
        asc_nulls_last("doc_id"), xxhash64("text"), "origin"
    )
    write_fn = partial(
        _write_partition, uri=uri, vocabulary=vocabulary, block_tokens=block_tokens
    )
    sorted_df.mapInArrow(write_fn, _MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest with each shard's global token offset in ``start``."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # An unpartitioned window is safe here because there is only one row per shard.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    return manifest_df.withColumn("start", cumulative_tokens - col("n_tokens"))


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``input_ids``.

    ``start`` is the document's global token offset, and ``input_ids`` contains little-endian
    unsigned 32-bit ids. If an inclusive ``id_range`` is given, only the shards and blocks that
    contain those documents are read.
    """
    shards_df = list_shards(spark, folder)
    if id_range is not None:
        min_id, max_id = id_range
        shards_df = shards_df.filter(
            (col("max_doc_id") >= min_id) & (col("min_doc_id") <= max_id)
        )
    read_fn = partial(_read_shards, uri=resolve_uri(spark, folder), id_range=id_range)
    return shards_df.repartition(max(1, shards_df.count())).mapInArrow(
        read_fn, _DOCUMENT_SCHEMA
    )


def _shard_uri(folder_uri: str, shard_id: int) -> str:
    return f"{folder_uri}/shards/{shard_id:06}.tok"


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    vocabulary: Vocabulary,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encoded_batches = encode_documents(batches, vocabulary)
    first_batch = next(encoded_batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    bits = bits_per_token(vocabulary.size)
    with create_file(_shard_uri(uri, shard_id)) as file:
        doc_ids, n_tokens = write_shard(
            file, chain([first_batch], encoded_batches), bits, block_tokens
        )
    yield pa.record_batch(
        {
            "shard": [shard_id],
            "n_docs": [len(doc_ids)],
            "n_tokens": [n_tokens],
            "min_doc_id": pa.repeat(pc.min(doc_ids), 1),
            "max_doc_id": pa.repeat(pc.max(doc_ids), 1),
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str, id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(_shard_uri(uri, shard["shard"])) as file:
            yield from _read_documents(ShardReader(file), shard["start"], id_range)


def _read_documents(
    reader: ShardReader, shard_offset: int, id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = reader.doc_ids
    doc_offsets = reader.doc_offsets
    if id_range is not None:
        non_null_ids = doc_ids.drop_null().to_numpy()
        start = non_null_ids.searchsorted(id_range[0])
        stop = non_null_ids.searchsorted(id_range[1], "right")
        doc_ids = doc_ids[start:stop]
        doc_offsets = doc_offsets[start : stop + 1]
    for batch_slice in iter_batch_slices(doc_offsets, _READ_BATCH_TOKENS):
        offsets = doc_offsets[batch_slice.start : batch_slice.stop + 1]
        token_ids = reader.tokens(offsets[0], offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": doc_ids[batch_slice],
                "start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "input_ids": to_binary_array(token_ids, offsets - offsets[0]).cast(
                    pa.binary()
                ),
            }
        )
