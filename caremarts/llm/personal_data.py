"""Detect PII in text using only built-in Spark functions, without a shuffle.

A regex finds candidate spans, a validator such as a checksum filters them, and nearby context
words raise or lower each span's score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from caremarts.functions.arrays import let, prefix_scan
from caremarts.llm.corpus import sanitize_text

CONTEXT_CHARACTERS = 40
SUPPORT_BONUS, DOUBT_PENALTY = 0.3, 0.15

# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|section|order|invoice|serial|sku|isbn|part"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        regexp_extract_all(digits, lit("."), 0).cast("array<int>"), term_fn
    )
    return aggregate(terms, lit(0), lambda acc, value: acc + value)


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = digit * 2 - when(digit > 4, 9).otherwise(0)
        return when(index % 2 == 1, doubled).otherwise(digit)

    return _digit_sum(reverse(digits), luhn_term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN has valid mod-97 check digits."""
    rotated = regexp_replace(account, "^(.{4})(.*)", "$2$1")

    def fold_char(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return (
        aggregate(regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), fold_char)
        == 1
    )


def _is_ip_address(value: Column) -> Column:
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return F.length(digits).between(12, 19) & passes_luhn(digits)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _is_npi(value: Column) -> Column:
    """Luhn-check a US National Provider Identifier with the health industry card prefix added."""
    return passes_luhn(concat(lit("80840"), value))


def _is_routing_number(value: Column) -> Column:
    weights = lit([3, 7, 1])
    return _digit_sum(value, lambda digit, index: digit * weights[index % 3]) % 10 == 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Matches of ``pattern`` are leftmost and non-overlapping. If ``confirm`` rejects a match, its
    substrings are not retried. ``supporting_words`` is a regex alternation of context words.
    ``needs`` is a regex prefilter: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str
    needs: str = "[0-9]"


def _add_number_boundaries(pattern: str) -> str:
    return rf"(?<![\w+])(?<![0-9][ .-])(?:{pattern})(?!\w|[.-][0-9])"


# Possessive quantifiers and lookbehinds keep time linear and stack depth bounded on long runs.
# These four recognizers score high enough to be reported regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        0.9,
        "e-?mail|mailto|contact|write",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.65,
        "ip|host|server|client",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        "card|visa|mastercard|amex|credit|debit",
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, "phone|tel|mobile|call|fax"
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}"
        r"(?: (?![A-Z]{4})[A-Z0-9]{4}){0,5}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.85,
        "iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        _add_number_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_social_security_number,
        0.55,
        "ssn|social security",
    ),
    Recognizer(
        "npi", _add_number_boundaries("[12][0-9]{9}"), _is_npi, 0.35, "npi|provider"
    ),
    Recognizer(
        "routing",
        _add_number_boundaries("[0-9]{9}"),
        _is_routing_number,
        0.35,
        "routing|aba",
    ),
    Recognizer(
        "local_phone",
        _add_number_boundaries(r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"),
        lambda value: _extract_digits(value).rlike("^[2-9]"),
        0.4,
        "phone|tel|mobile|call|fax",
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based, measured in code points and end-exclusive. Spans are sorted by start,
    then by the order of ``recognizers``; spans of different kinds may overlap. Null or empty text
    has no spans, and long text is never truncated.

    Each input row produces one output row, without a shuffle. Duplicate rows get identical results,
    nulls in other columns have no effect, and empty input gives empty output. An existing ``spans``
    column is overwritten and all other columns are preserved.
    """

    def find_spans(text: Column) -> Column:
        span_arrays = []
        for prefilter, group in groupby(
            enumerate(recognizers), lambda entry: entry[1].needs
        ):
            spans = concat(
                *(_find_scored_spans(text, rank, rule) for rank, rule in group)
            )
            span_arrays.append(when(text.rlike(prefilter), spans).otherwise(array()))
        accepted_spans = F.filter(
            concat(*span_arrays), lambda span: span.score >= min_score
        )
        return transform(
            sort_array(accepted_spans),
            lambda span: struct(
                *(span[n].alias(n) for n in ("kind", "start", "end", "score"))
            ),
        )

    return docs.withColumn("spans", let(sanitize_text(), find_spans))


def _find_scored_spans(text: Column, rank: int, recognizer: Recognizer) -> Column:
    """Return a recognizer's validated matches as scored structs that sort by start, then ``rank``.

    Spark does not expose match offsets, so they come from a running sum of gap and match lengths.
    """

    def locate_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, recognizer.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = prefix_scan(lengths, lambda acc, length: acc + length)
        candidates = zip_with(
            matches,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        valid = F.filter(candidates, lambda match: recognizer.confirm(match.value))
        # UTF-32 is fixed-width, so context can be sliced by offset without rescanning the text.
        return let(
            encode(text, "UTF-32"),
            lambda utf32: transform(valid, lambda m: build_span(m, utf32)),
        )

    def build_span(match: Column, utf32: Column) -> Column:
        start = match.end - F.length(match.value)
        return struct(
            start.alias("start"),
            lit(rank).alias("rank"),
            lit(recognizer.kind).alias("kind"),
            match.end.alias("end"),
            let(_extract_context(utf32, start, match.end), compute_score).alias(
                "score"
            ),
        )

    def compute_score(context: Column) -> Column:
        def contains_any(words: str) -> Column:
            return context.rlike(rf"(?i)\b(?:{words})s?\b").cast("int")

        bonus = SUPPORT_BONUS * contains_any(recognizer.supporting_words)
        adjusted = (
            recognizer.score
            + bonus
            - DOUBT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
        )
        return F.round(least(adjusted, lit(1.0)), 6)

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0),
        lambda matches: when(size(matches) > 0, locate_spans(matches)).otherwise(
            array()
        ),
    )


def _extract_context(utf32: Column, start: Column, end: Column) -> Column:
    """Return the characters immediately before and after a span in UTF-32 encoded text."""
    chars_before = least(start, lit(CONTEXT_CHARACTERS))
    before = substring(utf32, 4 * (start - chars_before) + 1, 4 * chars_before)
    after = substring(utf32, 4 * end + 1, 4 * CONTEXT_CHARACTERS)
    return concat_ws(" ", decode(before, "UTF-32"), decode(after, "UTF-32"))
