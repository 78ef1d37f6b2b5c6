"""Formatting and comparison of codes, keys and names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    translate,
    trim,
    when,
)


def code_to_string(code: Column, width: int | None = None) -> Column:
    """Cast a code to a string, zero-padding shorter numeric codes to ``width`` if given."""
    text = code.cast("string")
    if width is None:
        return text
    needs_padding = text.rlike(r"\A[0-9]+\z") & (length(text) < width)
    return when(needs_padding, lpad(text, width, "0")).otherwise(text)


def format_id(number: Column, prefix: str, width: int = 3) -> Column:
    """Format an ID such as ``PROV007``, zero-padding the number to ``width`` without truncating."""
    return when(number.isNotNull(), format_string(f"%s%0{width}d", lit(prefix), number))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only spaces. Never null."""
    return coalesce(trim(text) == "", lit(True))


def comparable(text: Column | str) -> Column:
    """Normalize text for comparison: trim spaces, lowercase ASCII letters and map blanks to null.

    Non-ASCII letters keep their case, so the result is independent of locale and Unicode version.
    """
    trimmed = trim(text)
    # Fast path: on pure ASCII, lower() matches translate() and is several times faster.
    return (
        when(trimmed == "", None)
        .when(octet_length(text) == length(text), lower(trimmed))
        .otherwise(translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    )


def normalize_code(code: Column | str) -> Column:
    """Normalize a diagnosis code by uppercasing ASCII letters and removing dots and spaces."""
    return translate(code, f"{string.ascii_lowercase}. ", string.ascii_uppercase)
