"""Corpus table helpers and column expressions shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from caremarts.functions.draws import keyed_uniform

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def assign_fold(num_folds: int) -> Column:
    """Assign each document a zero-based fold by hashing its id. A null id yields null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def document_key(*content_columns: str) -> Column:
    """Build a non-null join key whose content hash distinguishes documents with the same id."""
    return struct("doc_id", xxhash64(*content_columns).alias("fingerprint"))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return struct(df["*"])


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``.

    Null ids and missing or conflicting labels are dropped.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(column).isin(0, 1))
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min(column).alias("least"), F.max(column).alias("most")
    )
    return label_bounds.filter("least = most").selectExpr("doc_id", "most = 1 AS label")


def bounded_sample(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """Sample close to, but at most, ``max_rows`` rows deterministically by ``keys``.

    All rows are returned if the input is within the limit.
    """
    random_value = keyed_uniform("training", 0, *keys)
    return (
        df.filter(random_value < max_rows / max(df.count(), 1))
        .orderBy(random_value)
        .limit(max_rows)
    )
