"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
regardless of column names, and all return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from caremarts.llm.byte_pairs import encode_and_decode
from caremarts.llm.corpus import read_table, sanitize_text
from caremarts.llm.exact_copies import drop_exact_duplicates
from caremarts.llm.jobs import SOURCE_WEIGHT_CYCLE
from caremarts.llm.mixing import assign_cyclic_weights, mix_sources
from caremarts.llm.near_copies import drop_near_duplicates
from caremarts.llm.quality import drop_low_quality_documents, learn_quality_rules
from caremarts.sources.scratch import ScratchTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Rules are learned from the labelled documents in ``sf_dir``. Duplicate rows get the same result.
    """
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_low_quality_documents(docs, learn_quality_rules(*training_tables))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID per cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so that each source, including null, matches its target weight.

    Rows are returned in mixture order, each at most three times. Texts with no words are dropped.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` (empty for null text) and check the decode round trip."""
    tokenized = encode_and_decode(docs).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "round_trip": col("decoded") == sanitize_text().cast("binary"),
        }
    )
    return tokenized.drop("text", "offsets", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("mix_sources", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    current_output = None
    for _, stage in STAGES:
        previous_output = current_output
        current_output = ScratchTable(stage(spark, docs, sf_dir))
        docs = current_output.rows
        if previous_output:
            previous_output.discard()
    return docs
