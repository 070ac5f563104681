"""Project a large sparse symmetric matrix onto its dominant eigenvectors by subspace iteration.

The matrix is hash-partitioned into tiles by row and column, so even a dense row is spread over many
tasks. Each iteration multiplies every tile by the basis block matching its columns and sums the
partial products by row. No process holds the full matrix or basis: the driver only collects the
basis's small Gram matrix, which it uses to re-orthonormalize the basis.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from issueclock.models.numerics import (
    NotConvergedError,
    to_list_array,
    to_numpy_matrix,
    sum_over_batches,
)
from issueclock.sources.storage import checkpointed

# Upper bounds on the average task size: entries per matrix tile, and values per basis block.
TILE_ENTRIES, BLOCK_NUMBERS = 1_000_000, 8_000_000

# Extra dimensions beyond those requested, which greatly speed up convergence of the leading ones.
OVERSAMPLING_DIMS = 30
MAX_STEPS = 50

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_EPSILON = 1e-12
_TILE_KEYS = ("row_block", "column_block")


def _block(index_col: str, blocks: int) -> Column:
    return pmod(xxhash64(index_col), blocks).cast("int")


def _multiply_tile(turn: np.ndarray, tile: pa.Table, basis: pa.Table) -> pa.Table:
    entries = pa.Table.from_struct_array(
        pc.list_flatten(tile["entries"]).combine_chunks()
    )
    encoded_rows = entries["row"].combine_chunks().dictionary_encode()
    row_indices = encoded_rows.indices.to_numpy().astype(np.intp)
    values = entries["value"].to_numpy()
    column_indices = (
        pc.index_in(entries["column"], basis["id"]).to_numpy().astype(np.intp)
    )
    # Process one basis vector at a time to keep memory at O(entries), not O(entries * width).
    basis_vectors = turn.T @ to_numpy_matrix(basis["vector"], len(turn)).T
    row_sums = np.column_stack(
        [
            np.bincount(row_indices, values * vector[column_indices])
            for vector in basis_vectors
        ]
    )
    return pa.table(
        {"id": encoded_rows.dictionary, "vector": to_list_array(row_sums.astype(float))}
    )


def _multiply_tiled_matrix(
    tiles: DataFrame, blocks: int, basis: DataFrame, turn: np.ndarray
) -> DataFrame:
    """Compute ``tiles @ basis @ turn``, where ``turn`` is a small local transformation matrix."""
    replicated_basis = basis.withColumn(
        "column_block", _block("id", blocks)
    ).withColumn("row_block", explode(sequence(lit(0), lit(blocks - 1))))
    cogrouped = tiles.groupBy(*_TILE_KEYS).cogroup(
        replicated_basis.groupBy(*_TILE_KEYS)
    )
    partial_products = cogrouped.applyInArrow(
        partial(_multiply_tile, turn), "id long, vector array<double>"
    )
    sum_exprs = ", ".join(f"sum(vector[{index}])" for index in range(len(turn)))
    return checkpointed(
        partial_products.groupBy("id").agg(expr(f"array({sum_exprs})").alias("vector"))
    )


def _principal_axes(basis: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors of the basis's Gram matrix, largest first."""

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_numpy_matrix(batch["vector"], size)
        return vectors.T @ vectors

    gram = sum_over_batches(
        basis.select("vector"), compute_batch_gram, size * size
    ).reshape(size, size)
    eigenvalues, eigenvectors = (array[..., ::-1] for array in np.linalg.eigh(gram))
    signs = np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(size)])
    is_significant = eigenvalues > _EPSILON * eigenvalues[0]
    return (
        np.where(is_significant, eigenvalues, 0.0),
        eigenvectors * signs * is_significant,
    )


def project_rows(
    entries: DataFrame, indices: DataFrame, width: int, tolerance: float = 0.01
) -> DataFrame:
    """Project each non-empty row onto ``width`` orthonormal components, as ``(id, vector)``.

    ``entries`` holds a symmetric matrix as ``row``, ``column`` and ``value``. ``indices`` lists
    every ``id`` with a ``draw`` that seeds its row of the initial basis. Iteration stops when the
    relative increase in the vectors' total squared norm is at most ``tolerance``. If the matrix
    rank is less than ``width``, the trailing components are zero.
    """
    size = width + OVERSAMPLING_DIMS
    entries = checkpointed(entries)
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    target_tiles = max(entries.count() / TILE_ENTRIES, parallelism)
    blocks = math.ceil(
        max(math.sqrt(target_tiles), indices.count() * size / BLOCK_NUMBERS)
    )
    tile_keys = (
        _block(name, blocks).alias(f"{name}_block") for name in ("row", "column")
    )
    tile_entries = collect_list(struct("row", "column", "value")).alias("entries")
    tiles = checkpointed(entries.groupBy(*tile_keys).agg(tile_entries))

    dims = sequence(lit(1), lit(size))
    initial_vector = transform(dims, lambda dim: xxhash64("draw", dim) / 2.0**63)
    basis = indices.select("id", initial_vector.alias("vector"))
    squared_norm = 0.0
    eigenvalues, eigenvectors = _principal_axes(basis, size)
    for _ in range(MAX_STEPS):
        orthonormalizer = eigenvectors / np.sqrt(
            np.where(eigenvalues > 0, eigenvalues, 1.0)
        )
        basis = _multiply_tiled_matrix(tiles, blocks, basis, orthonormalizer)
        eigenvalues, eigenvectors = _principal_axes(basis, size)
        prev_squared_norm = squared_norm
        squared_norm = eigenvalues[:width].sum()
        if squared_norm - prev_squared_norm <= tolerance * squared_norm:
            return basis.withColumn(
                "vector", _rotate_vectors(col("vector"), eigenvectors[:, :width])
            )
    raise NotConvergedError(
        f"the factorization was still improving after {MAX_STEPS} steps"
    )


def _rotate_vectors(vectors: Column, axes: np.ndarray) -> Column:
    def rotate(batch: pa.Array) -> pa.Array:
        return to_list_array(to_numpy_matrix(batch, len(axes)) @ axes)

    return arrow_udf(rotate, "array<double>")(vectors)
