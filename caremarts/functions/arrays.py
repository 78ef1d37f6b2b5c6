"""Helpers for array expressions that run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    length,
    lit,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def _powers_of_two(limit: Column) -> Column:
    """Return an array of the powers of two not exceeding ``limit``, always including 1."""
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def prefix_scan(
    elements: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    Each pass doubles the stride (Hillis-Steele). Appending results one by one would be quadratic.
    """

    def scan_pass(acc: Column, stride: Column) -> Column:
        def combine_at_index(element: Column, index: Column) -> Column:
            return when(index < stride, element).otherwise(
                combine(acc[index - stride], element)
            )

        return transform(acc, combine_at_index)

    return let(
        elements,
        lambda initial: aggregate(_powers_of_two(size(initial)), initial, scan_pass),
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in a sorted constant array, using binary search."""

    def binary_search(target: Column) -> Column:
        def advance(offset: Column, step: Column) -> Column:
            return offset + when(
                get(sorted_array, offset + step - 1) < target, step
            ).otherwise(0)

        return aggregate(reverse(_powers_of_two(size(sorted_array))), lit(0), advance)

    return let(value, binary_search)
