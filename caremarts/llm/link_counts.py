"""Count the documents linked to each shingle set without materializing a row per link.

Links never cross connected components, so all pairs within each component are compared. Large
components are hash-partitioned, and each pair of partitions forms a tile whose intersection sizes
are computed by matrix multiplication.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit

from caremarts.llm.shingles import Similarity
from caremarts.operators.joins import lookup
from caremarts.session import get_shuffle_partitions

# Minimum size estimate per set, which bounds the number of pairs in a tile of short texts.
_MIN_SET_BYTES = 4096
_SHINGLES_PER_PRODUCT = 2048


def count_cross_set_links(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return partial link counts as rows of ``set_key`` and ``n_links``.

    Summing them by ``set_key`` gives the total ``copies`` of the other sets similar to that set.
    ``sets`` must also have the columns ``component``, ``size`` and ``shared`` (shared shingles).
    """
    estimated_bytes = F.sum(greatest(8 * col("size"), lit(_MIN_SET_BYTES)))
    component_stats = sets.groupBy("component").agg(
        count("*").alias("n"),
        ceil(estimated_bytes / similarity.block_bytes).alias("parts"),
    )
    replicated = lookup(
        sets, component_stats.filter("n > 1"), ["component"], "inner"
    ).selectExpr(
        "* EXCEPT (n, parts)",
        "pmod(xxhash64(set_key), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    )
    tiled = replicated.selectExpr(
        "* EXCEPT (other)", "least(part, other) AS low", "greatest(part, other) AS high"
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return _count_links_in_tile(tile, similarity)

    keys = ["component", "low", "high"]
    tiles = tiled.repartition(get_shuffle_partitions(sets.sparkSession), *keys).groupBy(
        *keys
    )
    return tiles.applyInArrow(count_tile_links, "set_key binary, n_links long")


def _count_links_in_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["part"], tile[side])) for side in ("low", "high")
    )
    numerator, denominator = similarity.fraction.as_integer_ratio()
    intersection_sizes = _compute_intersection_sizes(
        left["shared"].combine_chunks(), right["shared"].combine_chunks()
    )
    size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    adjacency = intersection_sizes * (numerator + denominator) >= size_sums * numerator

    def sum_links(src: pa.Table, links: np.ndarray, dst: pa.Table) -> pa.Table:
        return pa.table(
            {"set_key": src["set_key"], "n_links": links @ dst["copies"].to_numpy()}
        )

    if tile["low"][0] == tile["high"][0]:
        np.fill_diagonal(adjacency, False)
        return sum_links(left, adjacency, right)
    return pa.concat_tables(
        [sum_links(left, adjacency, right), sum_links(right, adjacency.T, left)]
    )


def _compute_intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the intersection size for every pair of a left and a right shingle list."""
    left_shingles = pc.unique(left.flatten())
    common_shingles = left_shingles.filter(pc.is_in(left_shingles, right.flatten()))

    def iter_incidence_matrices(shingle_lists: pa.Array):
        rows = pc.list_parent_indices(shingle_lists).to_numpy()
        columns = (
            pc.index_in(shingle_lists.flatten(), common_shingles)
            .fill_null(-1)
            .to_numpy()
        )
        for start in range(0, len(common_shingles), _SHINGLES_PER_PRODUCT):
            end = min(start + _SHINGLES_PER_PRODUCT, len(common_shingles))
            in_chunk = (start <= columns) & (columns < end)
            matrix = np.zeros((len(shingle_lists), end - start), np.float32)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for lhs, rhs in zip(iter_incidence_matrices(left), iter_incidence_matrices(right)):
        intersection_sizes += (lhs @ rhs.T).astype(np.int64)
    return intersection_sizes
