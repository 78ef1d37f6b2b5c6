"""Filter out low-quality documents using fixed rules and a decision list learned from labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from caremarts.llm.corpus import get_binary_labels, bounded_sample, pack_row
from caremarts.llm.decision_lists import DecisionList, learn_decision_list
from caremarts.llm.text_statistics import with_statistics

MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Features for the learned rules. All are length-normalized, so the rules generalize to texts much
# longer than the labelled examples. Repeated word windows are handled by the base rules.
FEATURES = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "doubled_share": "n_doubled_words / greatest(n_words, 1)",
    "upper_share": "n_upper_words / greatest(n_words, 1)",
    "letterless_share": "n_letterless_words / greatest(n_words, 1)",
}


def _build_feature_columns() -> dict[str, Column]:
    return {name: expr(sql_expr) for name, sql_expr in FEATURES.items()}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, margin: float = 3.0
) -> DecisionList:
    """Learn rules that match documents whose ``quality`` in ``labels`` is 0 rather than 1.

    Rules are fitted on a deterministic sample of at most ``max_examples`` labelled documents, and
    only their statistics are collected to the driver. Thresholds aim to stay ``margin`` standard
    deviations away from high-quality documents. Null or conflicting labels are ignored. The
    decision list is empty unless both classes are present.
    """
    labelled = get_binary_labels(labels, "quality").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = broadcast(bounded_sample(labelled, ["doc_id"], max_examples))
    doc_stats = with_statistics(docs.select("doc_id", "text").join(sample, "doc_id"))
    features = _build_feature_columns()
    eligible_docs = doc_stats.filter(col("n_words") >= MIN_WORDS)
    train_df = (
        eligible_docs.withColumns(features)
        .select("doc_id", "label", *features)
        .distinct()
    )
    table = train_df.orderBy(*train_df.columns).limit(max_examples).toArrow()
    feature_values = {name: table[name].to_numpy() for name in features}
    return learn_decision_list(
        feature_values, ~table["label"].to_numpy(), clearance=margin
    )


def evaluate_quality(
    docs: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Add text statistics, ``base_failed``, ``kept`` and the first matching learned ``rule``.

    Text fails the base rules if it is too short or too repetitive; otherwise it is rejected by the
    first learned rule that matches, if any. Null or empty text has no words and fails, and long
    text is never truncated.

    Each input row produces one output row, without a shuffle. Duplicate rows get identical results,
    nulls in other columns have no effect, and empty input gives empty output. The added columns
    overwrite any with the same name, and all other columns are preserved.
    """
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        with_statistics(docs, text_col)
        .withColumns(
            {
                "base_failed": expr(base_failed),
                "rule": rules.first_match(_build_feature_columns()),
            }
        )
        .withColumn("kept", expr("NOT base_failed AND rule IS NULL"))
    )


def drop_low_quality_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with the same columns as ``docs``."""
    packed_docs = docs.select(pack_row(docs).alias("row"))
    return (
        evaluate_quality(packed_docs, rules, "row.text").filter("kept").select("row.*")
    )
