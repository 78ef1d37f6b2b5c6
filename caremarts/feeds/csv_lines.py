"""Parse stays from raw CSV lines.

Spark's CSV parser silently repairs malformed quoting, so lines are validated against the CSV
grammar with regexes instead. Possessive quantifiers keep matching linear in the line length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import LongType, StructType

from caremarts.schemas import ENCOUNTERS

# A text field is either fully quoted, with inner quotes doubled, or has no quotes or commas.
_TEXT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# IDs are limited to 18 digits so that they fit in a 64-bit integer.
_ID_FIELD_PATTERN = r'(?:"[0-9]{1,18}"|[0-9]{1,18})'


def _build_record_pattern(schema: StructType) -> str:
    field_patterns = (
        _ID_FIELD_PATTERN if field.dataType == LongType() else _TEXT_FIELD_PATTERN
        for field in schema
    )
    return rf"\A{','.join(field_patterns)}\z"


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_lines(lines: DataFrame, schema: StructType = ENCOUNTERS) -> DataFrame:
    """Parse each line into the columns of ``schema`` and add an ``is_valid`` flag.

    Null lines, empty lines and headers are skipped. Empty fields become null, as do all fields of
    a malformed line.
    """
    text = col("line_text")
    fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_TEXT_FIELD_PATTERN}),")
    )
    columns = [
        get("_fields", index).cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return (
        lines.filter((text != "") & ~text.startswith(f"{schema.names[0]},"))
        .withColumn("is_valid", text.rlike(_build_record_pattern(schema)))
        .withColumn("_fields", when(col("is_valid"), transform(fields, _unquote)))
        .select(*lines.columns, "is_valid", *columns)
    )


def scan_csv_keys(lines: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Extract only the leading ID and ``file_name`` of each line, keeping duplicates."""
    digits = regexp_extract("line_text", r'\A("?)([0-9]{1,18})\1,', 2)
    extracted_keys = lines.select("file_name", digits.alias(key)).filter(col(key) != "")
    return extracted_keys.withColumn(key, col(key).cast("bigint"))
