"""Near-duplicate detection by cosine similarity, with an int8 prefilter and float64 verification.

A unit vector is `scale * codes + residual`, with int8 codes and a residual of known norm `error`.
By the Cauchy-Schwarz inequality, the cosine similarity of two vectors is at most their scaled
integer dot product plus `error_a + error_b + error_a * error_b`. Only pairs whose upper bound
reaches the threshold need to be computed in double precision, and the result is exact.

Distinct vectors are hash-partitioned into blocks, and each pair of blocks forms a tile processed by
one task. Runtime and shuffle size are therefore quadratic in the number of blocks, while memory per
task stays constant. A tile emits a neighbour count and one edge per vector instead of all pairs.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.components import connected_components, union_components, join_labels
from subledger.operators.skew import salted_join
from subledger.session import materialize, get_shuffle_partitions

_QUANTISATION_LEVELS = 127

# Allows for rounding error in the upper bound, which is computed in single precision.
_ROUNDING_TOLERANCE = 1e-5

# Maximum number of elements per intermediate array in a task.
_MAX_BATCH_CELLS = 1 << 20


class QuantisedVectors(NamedTuple):
    """Unit vectors as int8 codes, with a scale and L2 quantisation error per vector."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, block_values: int = 1 << 22
) -> DataFrame:
    """Cluster rows whose `embedding` values have a cosine similarity of at least `threshold`.

    Returns each row's `vec_id`, `n_links` (the number of other rows it matches), `component_id`
    (the smallest id in its connected component) and `kept` (whether it has that smallest id). A
    block holds up to about `block_values` vector elements.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match, and
    neither do vectors of different dimensions. Duplicate rows are preserved and match each other.
    Rows with a null id are returned but excluded from matching: they have no links or component,
    and `kept` is false. Other columns are ignored. Empty input produces an empty result.
    """
    df = vectors.select("vec_id", "embedding")
    is_valid = F.isnotnull("vec_id") & _is_finite_nonzero(F.col("embedding"))
    distinct_df = materialize(
        df.where(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = materialize(
        _link_in_tiles(distinct_df.drop("first_id"), threshold, block_values)
    )
    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    clustered = materialize(
        distinct_df.join(degrees, "node", "left")
        .withColumn("n_links", F.coalesce("partners", F.lit(0)) + F.col("copies") - 1)
        .where("n_links > 0")
        .join(connected_components(edges), "node", "left")
        .select(
            "embedding", "first_id", "n_links", F.coalesce("root", "node").alias("root")
        )
    )
    labels = materialize(
        clustered.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    clustered = join_labels(clustered, labels, "root").select(
        "embedding", "n_links", "component_id"
    )
    df = df.withColumn("embedding", F.when(is_valid, F.col("embedding")))
    labelled = salted_join(df, clustered, ["embedding"], "left", "vec_id").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    is_representative = F.coalesce(
        F.col("vec_id") == F.col("component_id"), F.lit(False)
    )
    return labelled.withColumn("kept", is_representative)


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    """Quantise unit vectors to int8 using per-vector absmax scaling."""
    scales = np.abs(unit_vectors).max(axis=1) / _QUANTISATION_LEVELS
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    )


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (`left`, `right`) indices whose cosine similarity may reach `threshold`."""
    # Floating-point dot products of integers are exact as long as all sums fit in the mantissa.
    dtype = (
        np.float32
        if left.codes.shape[1] * _QUANTISATION_LEVELS**2 < 1 << 24
        else np.float64
    )
    right_codes = right.codes.T.astype(dtype)
    right_scales = right.scales.astype(dtype)
    batch_size = max(1, _MAX_BATCH_CELLS // max(len(right.codes), 1))
    for start in range(0, len(left.codes), batch_size):
        codes, scales, errors = (field[start : start + batch_size] for field in left)
        products = codes.astype(dtype) @ right_codes
        products *= right_scales
        cutoffs = threshold - _ROUNDING_TOLERANCE - errors
        max_scores = products.max(axis=1, initial=-np.inf) * scales
        rows = np.flatnonzero(
            max_scores + (1 + errors) * right.errors.max(initial=0) >= cutoffs
        )
        bounds = products[rows] * scales[rows, None] + np.outer(
            1 + errors[rows], right.errors
        )
        row_idx, right_idx = np.nonzero(bounds >= cutoffs[rows, None])
        yield start + rows[row_idx], right_idx


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _link_in_tiles(
    distinct_df: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Compare vectors tile by tile, returning one row per tile and matched `node`.

    `partners` is the node's neighbour count in that tile, and `other` is a node in its component.
    """
    (total_values,) = distinct_df.agg(F.sum(F.size("embedding"))).first()
    # Larger blocks reduce shuffle. Shrink them, up to a limit, so that every task gets a tile.
    min_blocks = (total_values or 1) / block_values
    target_blocks = math.sqrt(2 * get_shuffle_partitions(distinct_df.sparkSession))
    num_blocks = math.ceil(max(min_blocks, min(target_blocks, 128 * min_blocks)))
    replicated = distinct_df.select(
        "*",
        F.size("embedding").alias("dimensions"),
        F.pmod(F.xxhash64("node"), F.lit(num_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("facing"),
    )
    tile_keys = {
        "low": F.least("block", "facing"),
        "high": F.greatest("block", "facing"),
    }
    tiles = (
        replicated.withColumns(tile_keys)
        .drop("facing")
        .groupBy("dimensions", "low", "high")
    )
    return tiles.applyInArrow(
        lambda tile: _link_tile(tile, threshold), "node long, other long, partners long"
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, row_counts, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = (
        pc.list_flatten(tile["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(tile), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_idx = np.flatnonzero(block_ids == low)
    high_idx = np.flatnonzero(block_ids == high)

    roots = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    for left, right in find_candidate_pairs(
        quantise(vectors[low_idx]), quantise(vectors[high_idx]), threshold
    ):
        left, right = low_idx[left], high_idx[right]
        if low == high:
            left, right = left[left < right], right[left < right]
        is_match = _cosine_similarities(vectors, left, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(degrees, left, row_counts[right])
        np.add.at(degrees, right, row_counts[left])
        union_components(roots, left, right)
    edges = pa.table({"node": nodes, "other": nodes[roots], "partners": degrees})
    return edges.filter(degrees > 0)


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    similarities = np.empty(len(left))
    batch_size = max(1, _MAX_BATCH_CELLS // unit_vectors.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        similarities[batch] = np.einsum(
            "ij,ij->i", unit_vectors[left[batch]], unit_vectors[right[batch]]
        )
    return similarities
