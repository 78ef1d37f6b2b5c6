"""UTF-8 CSV I/O with headers, preserving commas, quotes, backslashes, line breaks and spaces.

In multiline mode, Spark reads each file in a single task. This module instead reads files as
splittable text. A line break is inside a field if and only if an odd number of quotes precede it in
the file, so per-split quote counts identify multiline records. Only their lines are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    expr,
    from_csv,
    inline,
    min_by,
    posexplode,
    size,
    translate,
)
from pyspark.sql.types import StructType

from caremarts.sources.files import exists
from caremarts.sources.scratch import ScratchTable, materialize

_DIALECT_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default the parser treats a null character after a quote as an escape and drops it.
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}
_SPLIT = ["file", "split"]
_LINE = ["file", "line_no"]


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV, overwriting ``path``. Nulls and empty strings are both written as empty fields."""
    writer = df.write.options(
        **_DIALECT_OPTIONS, header=True, encoding="UTF-8", emptyValue=""
    )
    writer.format("csv").save(path, mode="overwrite")


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory, treating empty fields as null and skipping empty lines.

    Missing input or a header mismatch in any file raises immediately. A record that does not match
    ``schema`` or an unterminated quote fails the read.
    """
    text = spark.read.text(path, lineSep="\n") if exists(spark, path) else None
    if text is None or not text.inputFiles():
        raise FileNotFoundError(f"missing CSV input: {path}")
    lines = text.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    header = translate("first_line", '"\r\N{BYTE ORDER MARK}', "")
    header_mismatch = (F.col("split") == 0) & (header != ",".join(schema.names))
    splits = ScratchTable(
        _summarize_splits(lines)
        .withColumn("is_wrong", header_mismatch)
        .drop("first_line"),
        count=count("*"),
        wrong_file=expr("min(if(is_wrong, file, NULL))"),
        toggles=expr("sum(size(toggles))"),
    )
    if splits.metrics["wrong_file"] or not splits.metrics["count"]:
        invalid_path = splits.metrics["wrong_file"] or path
        raise ValueError(
            f"wrong header in {invalid_path}: expected {','.join(schema.names)}"
        )

    offsets = _add_split_offsets(splits.rows)
    records = _number_lines(lines, offsets).filter("line_no > 0")
    if splits.metrics["toggles"]:
        records = _merge_multiline_records(
            records, materialize(_find_multiline_records(offsets))
        )
    record = expr("if(endswith(line, '\\r'), left(line, length(line) - 1), line)")
    parsed = from_csv(record, schema.toDDL(), _READ_OPTIONS)
    # Using a generator parses each record once and in full, regardless of column pruning.
    return records.filter(~F.col("line").isin("", "\r")).select(inline(array(parsed)))


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Summarize each split's lines and collect ``toggles``: lines with an odd number of quotes."""
    quote_count = "octet_length(line) - octet_length(replace(line, '\"'))"
    return lines.groupBy(*_SPLIT).agg(
        F.min("serial").alias("first_serial"),
        count("*").alias("lines"),
        min_by("line", "serial").alias("first_line"),
        expr(
            f"sort_array(collect_list(if(({quote_count}) % 2 = 1, serial, NULL))) AS toggles"
        ),
    )


def _add_split_offsets(splits: DataFrame) -> DataFrame:
    """Add the number of lines and quote toggles that precede each split in its file."""
    window = Window.partitionBy("file").orderBy("split")
    counts = {"lines_before": F.col("lines"), "toggles_before": size("toggles")}
    return splits.withColumns(
        {name: F.sum(col).over(window) - col for name, col in counts.items()}
    )


def _number_lines(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Number the lines within each file. Only one small row per input split is broadcast."""
    offsets = broadcast(splits.select(*_SPLIT, "first_serial", "lines", "lines_before"))
    line_no = """CASE WHEN serial - first_serial BETWEEN 0 AND lines - 1
        THEN serial - first_serial + lines_before
        ELSE raise_error('the splits of ' || file || ' have changed while it was read') END"""
    return lines.join(offsets, _SPLIT, "left").selectExpr(
        "file", f"{line_no} AS line_no", "line"
    )


def _find_multiline_records(splits: DataFrame) -> DataFrame:
    """Return the line numbers of each multiline ``record``, from one quote toggle to the next."""
    toggles = splits.select("*", posexplode("toggles")).selectExpr(
        "file",
        "(toggles_before + pos) DIV 2 AS record",
        "col - first_serial + lines_before AS at",
    )
    line_range = """CASE WHEN count(*) = 2 THEN sequence(min(at), max(at))
        ELSE raise_error('a quote is never closed in ' || file) END"""
    return toggles.groupBy("file", "record").agg(
        expr(f"explode({line_range}) AS line_no")
    )


def _merge_multiline_records(lines: DataFrame, multiline: DataFrame) -> DataFrame:
    concat_expr = "array_join(sort_array(collect_list(struct(line_no, line))).line, '\\n') AS line"
    merged = (
        lines.join(multiline, _LINE).groupBy("file", "record").agg(expr(concat_expr))
    )
    return (
        lines.join(multiline, _LINE, "left_anti")
        .select("line")
        .union(merged.select("line"))
    )
