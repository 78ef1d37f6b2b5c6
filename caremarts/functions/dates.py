"""Date parsing and day arithmetic. Invalid input returns null regardless of ANSI mode.

Years always have four digits, which bounds the size of any table with one row per day. Many jobs
rely on this to limit the size of window partitions by patient or department.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, lit, try_to_date, when

# The two source formats for admission dates.
ISO_FORMAT = "yyyy-MM-dd"
US_FORMAT = "MM/dd/yyyy"

_FOUR_DIGIT_YEAR_PATTERN = r"\A[\p{Cntrl} ]*[0-9]{4}(?![0-9])"


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a fixed-width numeric date, rejecting unpadded fields, spaces, signs and times."""
    pattern = re.sub("[yMd]", "[0-9]", re.escape(date_format))
    # After the regex check, a cast is as strict as the parser and much cheaper.
    is_iso = date_format == ISO_FORMAT
    parsed = text.try_cast("date") if is_iso else try_to_date(text, date_format)
    return when(text.rlike(rf"\A{pattern}\z"), parsed)


def parse_date_any(
    text: Column, formats: Sequence[str] = (ISO_FORMAT, US_FORMAT)
) -> Column:
    """Parse a date using the first matching format, or return null if none match."""
    return coalesce(*(parse_date(text, date_format) for date_format in formats))


def cast_date(text: Column) -> Column:
    """Parse ``yyyy[-M[-d]]`` leniently, ignoring surrounding whitespace and a trailing time."""
    return when(text.rlike(_FOUR_DIGIT_YEAR_PATTERN), text.try_cast("date"))


def length_of_stay(
    admission: Column | str = "admission_date",
    discharge: Column | str = "discharge_date",
) -> Column:
    """Return a stay's length in nights: 0 if same-day, null if open, negative if reversed."""
    return datediff(discharge, admission)


def gap_days(admission: Column | str, prev_discharge: Column | str) -> Column:
    """Return the days from a discharge to the next admission; negative if the stays overlap."""
    return datediff(admission, prev_discharge)


def flag_within(gap: Column, days: int = 30, min_gap: int | None = None) -> Column:
    """Return whether ``gap`` is at most ``days`` and, if set, at least ``min_gap``. Never null."""
    is_within = gap <= days if min_gap is None else gap.between(min_gap, days)
    return coalesce(is_within, lit(False))
