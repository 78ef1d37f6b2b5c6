"""Edit distance similarity join that avoids comparing all pairs in a large block.

Each text is expanded into variants such that any two texts within ``max_edits`` share at least one,
and only texts with a common variant are compared:

- A short text's variants are its deletion neighborhood: the results of deleting up to ``max_edits``
  characters. Texts that share one are near matches, so there are few false positives.
- A long text would have too many deletion variants, so each variant keeps one hash bucket of its
  characters. An edit affects at most two buckets, so ``2 * max_edits + 1`` leave one unchanged.
- In a small block, all texts share the empty variant.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, levenshtein, xxhash64

from caremarts.operators.joins import lookup

_LONG_TEXT_THRESHOLD = 48


def _with_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Explode each ``text`` into one row per ``variant``, based on its length and ``is_small``."""
    num_buckets = 2 * max_edits + 1
    chars = (
        f"filter(split(text, ''), letter -> pmod(xxhash64(letter), {num_buckets}) = n)"
    )
    hash_variants = f"transform(sequence(0, {num_buckets - 1}), n -> concat_ws('', string(n), {chars}))"
    # Texts near the length threshold get both kinds, since a match may be on either side of it.
    initial_variants = f"""CASE
        WHEN is_small THEN array('')
        WHEN length(text) <= {_LONG_TEXT_THRESHOLD - max_edits} THEN array(text)
        WHEN length(text) <= {_LONG_TEXT_THRESHOLD} THEN array_append({hash_variants}, text)
        ELSE {hash_variants} END"""
    variants = texts.withColumn("variant", explode(expr(initial_variants))).withColumn(
        "kept", expr("if(variant = text, 0, length(variant))")
    )
    # Delete from left to right, after a prefix of ``kept`` characters. A full prefix is a no-op.
    for _ in range(max_edits):
        variants = variants.withColumn(
            "kept", expr("explode(sequence(kept, length(variant)))")
        )
        shortened = expr("left(variant, kept) || substr(variant, kept + 2)")
        variants = variants.withColumn("variant", shortened)
    return variants


def find_similar_texts(
    texts: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    small_block_size: int = 16,
) -> DataFrame:
    """Return all pairs ``text_a < text_b`` per block with an edit ``distance`` up to ``max_edits``.

    ``texts`` has distinct rows of the non-null ``blocking_keys`` and ``text``. Blocks of up to
    ``small_block_size`` texts are compared exhaustively, which only affects performance.
    """
    sizes = (
        texts.groupBy(*blocking_keys)
        .count()
        .withColumn("is_small", col("count") <= small_block_size)
    )
    variants = _with_variants(
        lookup(texts, sizes.filter("count > 1"), blocking_keys, "inner"), max_edits
    )
    keyed = variants.select(
        xxhash64(*blocking_keys, "variant").alias("key"), *blocking_keys, "text"
    )

    left, right = (
        keyed.withColumnRenamed("text", name) for name in ("text_a", "text_b")
    )
    distance = levenshtein("text_a", "text_b", max_edits).alias("distance")
    # Force a sort-merge join: the planner cannot estimate the variant count and must not broadcast.
    return (
        left.join(right.hint("merge"), ["key", *blocking_keys])
        .filter("text_a < text_b")
        .select(*blocking_keys, "text_a", "text_b", distance)
        .filter("distance >= 0")
        .distinct()
    )
