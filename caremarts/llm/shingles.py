"""Compute each document's word shingle set and its prefixes under several global orderings.

The orderings put rare shingles first, which requires the document frequency of every shingle.
Exploding to one row per shingle would produce many times the size of the corpus, so documents are
partitioned into blocks instead. Each block emits its distinct shingles, packed into one value per
hash-range shard, and receives their global counts in the same layout. Even a shingle that occurs
in most documents is shuffled only once per block.

Shingles are 64-bit hashes, counted by their shard and low 32 bits. A collision on those only
inflates the frequency, which costs a little time but does not affect the results.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from caremarts.llm.corpus import document_key, sanitize_text
from caremarts.llm.text_arrays import (
    dense_ids,
    hash_words,
    lengths_to_offsets,
    split_words,
)
from caremarts.llm.workers import prepare_workers
from caremarts.session import get_shuffle_partitions
from caremarts.sources.scratch import ScratchTable, materialize

BITMAP_WORDS = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES_PER_ROW = 64
_ROUTING_SCHEMA = "block int, shard int"
_SET_SCHEMA = (
    "set_key binary, n_shingles long, "
    "profile struct<shared array<long>, other_prefixes array<array<long>>, bitmap array<long>>"
)


@dataclass(frozen=True)
class Similarity:
    """Settings for comparing sets of ``words``-word shingles.

    Two sets are similar if their Jaccard index is at least ``threshold``. The number of global
    orderings (``orders``) and the text size per block (``block_bytes``) only affect performance.
    """

    words: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_bytes: int = 4 * 2**20

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.words, self.orders, self.block_bytes) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and the other settings be positive"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, so float error cannot exclude a pair exactly on it."""
        return Fraction(self.threshold).limit_denominator(10**6)


def profile_shingle_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``key``, ``set_key``, ``n_shingles`` and ``profile`` of each row.

    Identical sets share a ``set_key``, which is null for an empty set. At least one row per set has
    a profile if enough of its shingles occur elsewhere for it to be similar to another set. The
    profile contains these ``shared`` shingles, rarest first; those in the set's prefix under each
    of the other orderings; and a ``bitmap`` in which each shared shingle toggles one bit.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts, num_blocks = _assign_blocks(docs, similarity.block_bytes)
    output_schema = StructType([texts.schema["key"], *StructType.fromDDL(_SET_SCHEMA)])
    arrow_schema = to_arrow_schema(output_schema)

    def group_by_id(df: DataFrame, id_col: str) -> GroupedData:
        return (
            df.toDF(*df.columns)
            .repartitionById(get_shuffle_partitions(spark), id_col)
            .groupBy(id_col)
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _pack_counts(block, similarity.words, num_blocks)

    def build_profiles(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        return pa.table(_profile_block(block, global_counts, similarity), arrow_schema)

    block_counts = group_by_id(texts, "block").applyInArrow(
        count_shingles, f"{_ROUTING_SCHEMA}, keys binary, counts binary"
    )
    global_counts = group_by_id(block_counts, "shard").applyInArrow(
        _aggregate_shard_counts, f"{_ROUTING_SCHEMA}, totals binary"
    )
    cogrouped = group_by_id(texts, "block").cogroup(group_by_id(global_counts, "block"))
    return cogrouped.applyInArrow(build_profiles, output_schema)


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``key``, ``text`` and ``block``, and the number of blocks.

    Duplicate texts go to the same block, where they are counted once. If they would fill more than
    a quarter of it, they are salted by document ID to avoid skew.
    """
    texts = docs.select(
        document_key("text").alias("key"), sanitize_text().alias("text")
    )
    size_bytes = F.sum(octet_length("text") + _BYTES_PER_ROW).alias("bytes")
    text_stats = texts.groupBy("key.fingerprint").agg(
        size_bytes, count("*").alias("copies")
    )
    stats_table = ScratchTable(text_stats, total=F.sum("bytes"))
    total_bytes = stats_table.metrics["total"] or 0
    num_blocks = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / block_bytes)
    )
    hot_keys = materialize(
        stats_table.rows.where(
            f"copies > 1 AND bytes > {total_bytes // (4 * num_blocks)}"
        )
    )
    stats_table.discard()
    joined = texts.join(hot_keys, col("key.fingerprint") == col("fingerprint"), "left")
    hash_expr = "xxhash64(key.fingerprint, if(copies IS NULL, NULL, key.doc_id))"
    return (
        joined.selectExpr(
            "key", "text", f"int(pmod({hash_expr}, {num_blocks})) AS block"
        ),
        num_blocks,
    )


def _hash_multiplier_power(exponent: int) -> np.uint64:
    return np.uint64(pow(_HASH_MULTIPLIER, exponent, 2**64))


def _build_shingle_sets(texts: pa.ChunkedArray, shingle_size: int) -> tuple[list, dict]:
    """Return each text's set key and a mapping from set key to sorted, distinct shingles."""
    words, text_ids = split_words(pc.ascii_lower(texts.combine_chunks()))
    hashes = hash_words(words.dictionary).take(words.indices.to_numpy())
    window_hashes = hashes.copy()
    for shift in range(1, shingle_size):
        window_hashes[:-shift] += (
            hashes[shift:]
            * _hash_multiplier_power(shift)
            * (text_ids[shift:] == text_ids[:-shift])
        )
    keys, sets = [], {}
    for start, end in pairwise(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)).tolist()
    ):
        # For a text shorter than one shingle, the first window covers all of its words.
        sorted_hashes = np.sort(
            window_hashes[start:end][: max(end - start - shingle_size + 1, 1)]
        )
        shingles = np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )
        keys.append(xxh3_128_digest(shingles) if len(shingles) else None)
        sets[keys[-1]] = shingles
    return keys, sets


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = map(pa.py_buffer, [(4 * offsets).astype(np.int32), values.astype("<u4")])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), "<u4")


def _pack_counts(block: pa.Table, shingle_size: int, num_shards: int) -> pa.Table:
    """Pack a block's sorted, distinct shingles by shard, with the count of sets containing each."""
    _, sets = _build_shingle_sets(block["text"], shingle_size)
    shingles, counts = np.unique(
        np.concatenate(list(sets.values())), return_counts=True
    )
    shard_ids, sizes = np.unique(
        ((shingles >> 32) * num_shards >> 32).astype(np.int32), return_counts=True
    )
    offsets = lengths_to_offsets(sizes)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "shard": shard_ids,
            "keys": _pack(shingles, offsets),
            "counts": _pack(counts, offsets),
        }
    )


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    """Sum a shard's per-block counts and return corpus-wide totals for each block's shingles."""
    shingle_ids = dense_ids(_unpack(asked["keys"]))
    totals = np.bincount(shingle_ids, _unpack(asked["counts"])).clip(max=2**32 - 1)
    offsets = lengths_to_offsets(pc.binary_length(asked["keys"]).to_numpy() // 4)
    return asked.select(["block", "shard"]).append_column(
        "totals", _pack(totals[shingle_ids], offsets)
    )


def _profile_block(
    block: pa.Table, global_counts: pa.Table, similarity: Similarity
) -> dict:
    keys, sets = _build_shingle_sets(block["text"], similarity.words)
    _, shingle_ids = np.unique(np.concatenate(list(sets.values())), return_inverse=True)
    ends = np.cumsum([len(shingles) for shingles in sets.values()])
    counts_by_set = np.split(
        _unpack(global_counts.sort_by("shard")["totals"])[shingle_ids], ends
    )
    profiles = {
        key: _build_profile(sets[key], counts, similarity)
        for key, counts in zip(sets, counts_by_set)
    }
    return {
        "key": block["key"],
        "set_key": keys,
        "n_shingles": [len(sets[key]) for key in keys],
        "profile": [profiles.pop(key, None) for key in keys],
    }


def _build_profile(
    shingles: np.ndarray, counts: np.ndarray, similarity: Similarity
) -> dict | None:
    """Build a set's prefix-filter profile, or return None if too few shingles are shared.

    Shingles unique to this set sort first in every ordering, so they only shorten the prefixes.
    The first ordering is by count. The others bucket counts by power of two, and each applies a
    different pseudorandom permutation within the buckets.
    """
    shared = shingles[counts > 1]
    counts = counts[counts > 1]
    prefix_length = len(shared) - math.ceil(similarity.fraction * len(shingles)) + 1
    if prefix_length < 1:
        return None
    _, buckets = np.frexp(counts)
    other_orders = (
        np.lexsort((shared * _hash_multiplier_power(n), buckets))
        for n in range(1, similarity.orders)
    )
    num_bits = 64 * BITMAP_WORDS
    bit_counts = np.bincount((shared % num_bits).astype(np.intp), minlength=num_bits)
    signed_hashes = shared.view(np.int64)
    return {
        "shared": signed_hashes[np.argsort(counts, kind="stable")],
        "other_prefixes": [
            signed_hashes[order[:prefix_length]] for order in other_orders
        ],
        "bitmap": np.packbits(bit_counts % 2).view(np.int64),
    }
