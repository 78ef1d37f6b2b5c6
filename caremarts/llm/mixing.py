"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are randomly reordered for every epoch and concatenated into a stream, which
is split into fixed-size blocks. Output slots are assigned to sources by mapping van der Corput
points through their cumulative shares, so any contiguous range of the mix approximates the target
proportions. A source's n-th slot holds its n-th block. Planning shuffles only ids and sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    lpad,
    regexp_count,
    reverse,
    struct,
    when,
)

from caremarts.functions.draws import keyed_uniform
from caremarts.llm.corpus import WORD_PATTERN, document_key, pack_row, sanitize_text
from caremarts.operators.joins import lookup
from caremarts.operators.ordering import assign_dense_ids
from caremarts.session import get_shuffle_partitions
from caremarts.sources.scratch import ScratchTable, materialize

# Bin size for the range join of points to sources: equi-join on the cell, then filter by range.
_POINTS_PER_CELL = 256


def _key() -> Column:
    return document_key("source", "text").alias("key")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target``. ``units`` has one row
    per distinct ``key``, with its ``size`` and its number of occurrences in the input, ``repeats``.
    ``pieces`` gives the number of ``words`` each unit contributes to each ``slot`` per ``epoch``,
    ordered by ``position``. Slot numbers define the output order and are not contiguous.
    """

    sources: DataFrame
    units: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size`` and words ``taken``, and its source's size and target."""
        unit_cols = ["key", "source", "size", "repeats"]
        zero_usage = self.units.select(*unit_cols, lit(0).cast("bigint").alias("words"))
        totals = (
            self.pieces.select(*unit_cols, "words")
            .union(zero_usage)
            .groupBy(*unit_cols)
            .sum("words")
        )
        return (
            lookup(totals.toDF(*unit_cols, "words"), self.sources, ["source"])
            .withColumn("repeat", expr("explode(sequence(0, repeats - 1))"))
            .selectExpr(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                "(words + repeat) DIV repeats AS taken",
                "source",
            )
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` in mix order, once per epoch in which they are sampled.

        Texts are never truncated: a document that straddles its source's target is included if at
        least half of it is sampled.
        """
        occurrences = (
            self.pieces.groupBy("key", "epoch", "length")
            .agg(
                F.sum("words").alias("words"),
                F.min(struct("slot", "position")).alias("place"),
            )
            .filter("2 * words >= length")
        )
        rows = docs.select(_key(), pack_row(docs).alias("row"))
        return (
            rows.join(occurrences, "key")
            .orderBy("place.slot", "place.position")
            .select("row.*")
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, with nulls last."""
    sources = docs.select("source", col("source").isNull().alias("is_null")).distinct()
    ranked = assign_dense_ids(materialize(sources), ["is_null", "source"], "rank")
    index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in weights])[index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``fraction`` times the word count of ``docs``, split by source ``weight``.

    Each ``source`` is capped at ``max_epochs`` passes; any shortfall is redistributed among the
    others by weight. Each source then contributes its target, rounded to a whole word. The plan is
    deterministic given the rows and the ``seed``.

    Null is a valid source, and sources without a positive weight contribute nothing. Null or empty
    texts have size 0 and are never sampled; long texts span several blocks. Rows with the same id
    (which may be null), source and text are sampled together and split the sampled words evenly.
    Empty input gives an empty mix. Other columns are ignored.
    """
    if fraction < 0 or max_epochs < 1 or block_size < 1:
        raise ValueError(
            "share must not be negative; max_epochs and block_size must be positive"
        )
    word_count = (
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    grouped = docs.select(_key(), "source", word_count).groupBy("key", "source", "size")
    units = materialize(grouped.agg(count("*").alias("repeats")))
    units = units.withColumn("length", expr("size * repeats"))

    sizes = units.groupBy("source").agg(F.sum("length").alias("source_size"))
    valid_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weighted = ScratchTable(
        lookup(sizes, valid_weights, ["source"]), words=F.sum("source_size")
    )
    budget = fraction * (weighted.metrics["words"] or 0)
    quotas = _with_targets(weighted.rows, budget, max_epochs).withColumns(
        {
            "quota": expr("bigint(round(target))"),
            "blocks": expr(
                f"(bigint(round(target)) + {block_size - 1}) DIV {block_size}"
            ),
        }
    )
    sort_key = keyed_uniform("source", seed, "source")
    source_offsets = _with_start_offset(
        quotas, [], sort_key, "source", "blocks", "first_point"
    )
    sources = ScratchTable(source_offsets, blocks=F.sum("blocks"))
    weighted.discard()

    schedule = _build_block_schedule(sources.rows, sources.metrics["blocks"] or 0)
    blocks = _split_into_blocks(units, sources.rows, block_size, seed)
    pieces = lookup(blocks, schedule, ["source", "block"], "inner")
    return Mixture(
        sources.rows.select("source", "source_size", "target"), units, pieces
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``, allocating the budget by weighted water-filling up to each source's cap."""
    cap = col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            raw_target = coalesce(col("weight") * words_per_weight, lit(0.0))
            return sources.withColumn("target", least(cap.cast("double"), raw_target))
        words_per_weight = (budget - (capped_words or 0)) / float(uncapped_weight)
        prev_n_capped = n_capped


def _with_start_offset(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    tiebreaker: str,
    length_col: str,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``length_col`` per ``keys`` group, ordered by ``sort_key``.

    ``sort_key`` must be uniformly distributed over each unit interval. Each group is summed in
    range slices, several per shuffle partition, so that no task processes an entire large group.
    """
    n_slices = 2 * get_shuffle_partitions(df.sparkSession)
    sliced = df.withColumns({"place": sort_key, "slice": floor(sort_key * n_slices)})

    def sum_preceding(column: str, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(column).over(preceding_rows), lit(0))

    totals = sliced.groupBy(*keys, "slice").agg(F.sum(length_col).alias("total"))
    slice_offset = sum_preceding("total", Window.partitionBy(*keys).orderBy("slice"))
    offsets = totals.select(*keys, "slice", slice_offset.alias("offset"))
    local_offset = sum_preceding(
        length_col, Window.partitionBy(*keys, "slice").orderBy("place", tiebreaker)
    )
    joined = lookup(
        sliced.withColumn("within", local_offset), offsets, [*keys, "slice"], "inner"
    )
    return joined.select(*df.columns, (col("offset") + col("within")).alias(output_col))


def _build_block_schedule(sources: DataFrame, n_blocks: int) -> DataFrame:
    """Return each ``slot`` with its ``source`` and its rank within that source as ``block``.

    A slot's point is its bit-reversed index. Bit reversal permutes a power-of-two range, so each
    source gets exactly one slot per block; the remaining slots are unused.
    """
    bits = max(n_blocks - 1, 1).bit_length()
    point = conv(reverse(lpad(F.bin("slot"), bits, "0")), 2, 10).cast("bigint")
    spark = sources.sparkSession
    points = (
        spark.range(
            0,
            2**bits,
            numPartitions=min(get_shuffle_partitions(spark), 1 + n_blocks // 100_000),
        )
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", expr(f"point DIV {_POINTS_PER_CELL}"))
    )
    first_cell, last_cell = (
        f"({bound}) DIV {_POINTS_PER_CELL}" for bound in ("first_point", "last_point")
    )
    source_ranges = (
        sources.filter("blocks > 0")
        .selectExpr("source", "first_point", "first_point + blocks - 1 AS last_point")
        .withColumn("cell", expr(f"explode(sequence({first_cell}, {last_cell}))"))
    )
    assigned = points.join(source_ranges, "cell").filter(
        "point BETWEEN first_point AND last_point"
    )
    slots = assigned.selectExpr("slot", "source", "1 AS one")
    ranked = _with_start_offset(
        slots, ["source"], col("slot") / 2**bits, "slot", "one", "block"
    )
    return ranked.drop("one")


def _split_into_blocks(
    units: DataFrame, sources: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Split each source's stream of units at ``block`` boundaries, up to the source's quota."""
    source_epochs = sources.filter("quota > 0").selectExpr(
        "source", "quota", "explode(sequence(0, (quota - 1) DIV source_size)) AS epoch"
    )
    unit_epochs = lookup(units.filter("length > 0"), source_epochs, ["source"], "inner")
    sort_key = col("epoch") + keyed_uniform("mix", seed, "epoch", "key")
    stream = (
        _with_start_offset(unit_epochs, ["source"], sort_key, "key", "length", "start")
        .filter("start < quota")
        .withColumn("end", expr("least(start + length, quota)"))
    )
    block_range = f"sequence(start DIV {block_size}, (end - 1) DIV {block_size})"
    return (
        stream.withColumn("block", explode(expr(block_range)))
        .withColumn("position", expr(f"greatest(start, block * {block_size})"))
        .withColumn("words", expr(f"least(end, (block + 1) * {block_size}) - position"))
        .drop("quota", "end")
    )
