"""Jobs that apply each text operator to a full table, returning one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from caremarts.llm.byte_pairs import encode_and_decode
from caremarts.llm.corpus import assign_fold, read_table
from caremarts.llm.exact_copies import mark_exact_duplicates
from caremarts.llm.languages import fit_language_model
from caremarts.llm.main_text import (
    extract_main_text,
    fit_extractor,
    generate_synthetic_examples,
    sample_weakly_labelled_examples,
)
from caremarts.llm.mixing import assign_cyclic_weights, mix_sources
from caremarts.llm.near_copies import cluster_near_duplicates
from caremarts.llm.personal_data import BASE_RECOGNIZERS, detect_pii
from caremarts.llm.quality import evaluate_quality, learn_quality_rules
from caremarts.llm.toxicity import fit_toxicity_model
from caremarts.llm.url_filter import apply_url_rules, build_rule_table

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IP addresses, card and phone numbers per document, and list all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and report the number of words used per document."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).usage()


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold(5).eqNullSafe(0)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and the URLs of its aliases."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded bytes."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return mark_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "sha2(coalesce(text, ''), 256) AS text_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using fixed rules and rules learned from the quality labels."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    model = fit_extractor(
        sample_weakly_labelled_examples(pages).unionByName(
            generate_synthetic_examples(spark)
        )
    )
    return extract_main_text(pages, model).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on labels from two of three folds."""
    held_out = assign_fold(3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates that share 80% of their five-word shingles, and count the links."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), count_links=True
    )
