"""Small corpus tables for tests. All text here is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ten ru sa vor el"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = random_text(random.Random(0), 170_000)

# (doc_id, text, source) rows with nulls in each column, duplicate ids, duplicate rows and ties.
EDGE_CASE_DOCUMENTS = [
    (7, "One two three four", "a"),
    (7, "One two three four", "a"),
    (7, "another text under the same id", "b"),
    (3, "One  two\tthree\r\nfour", None),
    (None, "One two three four", "a"),
    (None, "no id at all", None),
    (None, None, None),
    (-5, "", "a"),
    (4, None, ""),
    (5, " \n\t", "b"),
    (6, "Ünïcödé 🔧 文字\u00a0<|endoftext|> \x00", "b"),
    (2**62, LONG_TEXT, "a"),
    (8, LONG_TEXT + " x", "b"),
]

# Names that the operators use for their own columns.
_CONFLICTING_COLUMN_NAMES = """
    row id key count group rest size Score predicted host path rule verdict keep_id group_size kept
    fingerprint component_id start length offset part copies weight target label lot spans
    lang_pred vector cutoff payload page depth range origin position node root _key _pieces _range
""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string, source string").repartition(
        num_partitions
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "any") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names or types could break an operator."""
    extra_columns = {name: lit("mine") for name in _CONFLICTING_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"a.map": create_map(lit("k"), lit(1))})


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def query_table(data_dir: str, table_name: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.execute(query).fetchall()
