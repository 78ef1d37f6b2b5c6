"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caremarts.definitions import get_definition_sql
from tests.tables import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"

# Names that collide with the operators' intermediate or output columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row key range run content size count label block shard node first score rule kept".split(),
    *"spans ids offsets decoded n_words passages keep_id host path target held_out".split(),
    "odd.name",
    "odd `name`",
]

VERY_LONG_TEXT = " ".join(f"w{i}" for i in range(150_000))

# Covers nulls in every column, empty and very long texts, duplicate texts and duplicate rows.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\n", None, None),
    (None, "no id at all", "en", "a"),
    (5, VERY_LONG_TEXT, "en", "b"),
    (6, "the same text", "en", "b"),
    (7, "the same text", "en", None),
    (8, "a repeated row", "en", "a"),
    (8, "a repeated row", "en", "a"),
    (None, None, None, None),
]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA)
    )


def collect_column(df: DataFrame, col_name: str) -> list:
    """Collect a column's values, ordered by the DataFrame's first column."""
    return [row[1] for row in sorted(df.select(df.columns[0], col_name).collect())]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "aeinrstl"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def write_corpus(output_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def run_reference_sql(data_dir: str, job_name: str) -> list[tuple]:
    """Run a job's SQL definition in DuckDB against the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(get_definition_sql(job_name)).fetchall()
