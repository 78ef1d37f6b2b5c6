"""Checksums for detecting table changes between runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lpad, pmod, xxhash64


def checksum(value: Column | str) -> Column:
    """Aggregate all values into an order-independent checksum of 16 hex digits."""
    hash_sum = coalesce(F.sum(xxhash64(value).cast("decimal(28)")), lit(0))
    return lpad(F.hex(pmod(hash_sum, 2**62).cast("bigint")), 16, "0")
