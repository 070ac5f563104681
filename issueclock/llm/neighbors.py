"""Approximate nearest neighbor search using multi-index hashing.

Each vector is quantized to a learned binary code. A task splits its input into shards, indexes each
shard's codes by substring, retrieves the candidates within a Hamming radius of the query code, and
reranks them by exact distance. The fraction of differing bits tracks the angle between two vectors,
so the current k-th neighbor determines the search radius, which shrinks as closer neighbors are
found. The indexed rows are never shuffled: queries are broadcast in blocks of bounded size.

In a large index, most tasks hold none of a query's neighbors and, on their own, would search a wide
radius for rows that cannot make the top k. The index files are therefore searched in batches of
increasing size, each starting from the distance bounds established by the previous batches.

A vector is excluded, from both the index and the queries, if its id is null, if it is null, empty
or all zeros, contains a null or non-finite value, or does not match the index dimension (the most
common dimension in the input).
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    lit,
    min_by,
    pmod,
    shiftright,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from issueclock.functions.columns import is_finite
from issueclock.llm.arrays import binary_array, lengths_to_offsets, from_binary
from issueclock.llm.hamming import WORD_BITS, Quantizer, SubstringTables
from issueclock.llm.tasks import map_partitions, checkpoint_and_free_shuffles
from issueclock.operators.keyed import top_per_key, union_all
from issueclock.sources import storage

SAMPLE_ROWS = 10_000

# Shards have one row per possible substring value, capped by the total number of vector elements.
SHARD_ROWS, SHARD_NUMBERS = 65_536, 8_000_000
# Maximum number of elements per query block, counting both query vectors and neighbor results.
BLOCK_NUMBERS = 4_000_000
# The first batch has about one shard per core; each later batch multiplies the rows searched.
BATCH_GROWTH_FACTOR = 8

_MAX_BATCH_ELEMENTS = 262_144
_NEIGHBORS_SCHEMA = "query_id long, vec_id long, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for valid rows, preserving the input precision."""
    embedding_type = vectors.schema["embedding"].dataType
    is_float32 = (
        isinstance(embedding_type, ArrayType)
        and embedding_type.elementType == FloatType()
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    min_value = array_min("vector")
    max_value = array_max("vector")
    # array_contains returns null, not false, if the value is absent and the array contains a null.
    has_no_null = ~array_contains("vector", float("inf"))
    is_valid = is_finite(min_value) & is_finite(max_value) & has_no_null
    return df.filter(
        col("vec_id").isNotNull() & is_valid & ((min_value != 0) | (max_value != 0))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return binary_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


@dataclass(frozen=True)
class _VectorBlock:
    """An index shard or a query block. For queries, ``reach`` is the maximum neighbor distance."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    reach: np.ndarray | float = math.inf

    @classmethod
    def of(cls, table: pa.Table) -> _VectorBlock:
        codes = from_binary(table["code"], np.uint64)[1].reshape(len(table), -1)
        return cls(table["vec_id"].to_numpy(), _to_matrix(table["vector"]), codes)

    def reaching(self, kth_neighbors: pa.Table) -> _VectorBlock:
        """Return a copy with ``reach`` set to each query's k-th neighbor ``score``, if any."""
        scores = kth_neighbors["score"].take(
            pc.index_in(self.ids, kth_neighbors["query_id"])
        )
        return replace(self, reach=np.asarray(scores.fill_null(math.inf)))

    def first_copies(self, max_copies: int) -> _VectorBlock:
        """Keep at most ``max_copies`` duplicates of each vector, preferring the lowest ids."""
        group = _matrix_to_binary(self.vectors).dictionary_encode().indices.to_numpy()
        order = np.lexsort((self.ids, group))
        rank = (
            np.arange(len(order)) - lengths_to_offsets(np.bincount(group))[group[order]]
        )
        selected = order[rank < max_copies]
        return _VectorBlock(
            self.ids[selected], self.vectors[selected], self.codes[selected]
        )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[_VectorBlock]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= size:
            yield _VectorBlock.of(table[:size])
            table = table[size:]
        pending = table.to_batches() if len(table) else []
    if pending:
        yield _VectorBlock.of(pa.Table.from_batches(pending))


class _TopKNeighbors:
    """The running top ``k`` neighbors of each query. Empty slots have a NaN distance.

    ``limits`` holds each query's distance bound; rows beyond it cannot enter the top ``k``.
    """

    def __init__(self, block: _VectorBlock, k: int):
        self.block, self.k = block, k
        self.ids = np.zeros((len(block.ids), k), np.int64)
        self.distances = np.full((len(block.ids), k), np.nan)
        self.limits = np.full(len(block.ids), block.reach)

    def offer(
        self, shard: _VectorBlock, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Rerank candidate pairs by exact distance and return the updated queries' indices."""
        n_chunks = math.ceil(
            len(row_idx) * shard.vectors.shape[1] / _MAX_BATCH_ELEMENTS
        )
        squared_distances = [
            np.square(
                np.subtract(shard.vectors[r], self.block.vectors[q], dtype=float)
            ).sum(axis=1)
            for q, r in zip(
                np.array_split(query_idx, n_chunks), np.array_split(row_idx, n_chunks)
            )
        ]
        distances = np.sqrt(np.concatenate(squared_distances))
        ids = shard.ids[row_idx]
        is_eligible = (distances <= self.limits[query_idx]) & (
            ids != self.block.ids[query_idx]
        )
        updated = np.unique(query_idx[is_eligible])
        query_idx = np.append(np.repeat(updated, self.k), query_idx[is_eligible])
        distances = np.append(self.distances[updated], distances[is_eligible])
        ids = np.append(self.ids[updated], ids[is_eligible])
        order = np.lexsort((ids, distances, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(self.k)
        ]
        self.distances[updated], self.ids[updated] = (
            distances[top_k_idx],
            ids[top_k_idx],
        )
        self.limits[updated] = np.fmin(
            self.limits[updated], self.distances[updated, -1]
        )
        return updated

    def columns(self) -> dict:
        filled = ~np.isnan(self.distances)
        query_ids = self.block.ids[filled.nonzero()[0]]
        return {
            "query_id": query_ids,
            "vec_id": self.ids[filled],
            "score": self.distances[filled],
        }


def _estimate_hamming_radii(
    distances: np.ndarray,
    lengths: np.ndarray,
    span: tuple[float, float],
    bits: int,
    margin: float,
) -> np.ndarray:
    """Estimate the Hamming radius needed to find the rows within ``distances`` of each query.

    ``lengths`` are the query norms and ``span`` is the range of row norms, both after centering.
    They bound the angle between a query and a row, and each bit differs with probability
    angle / pi.
    """
    with np.errstate(all="ignore"):
        worst_case_norms = np.sqrt((lengths**2 - distances**2).clip(min=0)).clip(*span)
        cosines = (lengths**2 + worst_case_norms**2 - distances**2) / (
            2 * lengths * worst_case_norms
        )
    flip_prob = (
        np.arccos(np.where(np.isfinite(cosines), cosines, -1).clip(-1, 1)) / np.pi
    )
    radii = bits * flip_prob + margin * np.sqrt(bits * flip_prob * (1 - flip_prob))
    return np.ceil(radii).clip(max=bits).astype(np.int16)


def _search_nearest(
    shards: Iterable[_VectorBlock],
    block: _VectorBlock,
    quantizer: Quantizer,
    k: int,
    margin: float,
) -> Iterator[dict]:
    top_k = _TopKNeighbors(block, k)
    query_norms = quantizer.lengths(block.vectors)
    for full_shard in shards:
        # Ties are broken by lowest id, so any further duplicates can never be in a query's top k.
        shard = full_shard.first_copies(k + 1)
        row_norms = quantizer.lengths(shard.vectors)
        estimate_radii = partial(
            _estimate_hamming_radii,
            span=(row_norms.min(), row_norms.max()),
            bits=quantizer.bits,
            margin=margin,
        )
        radii = estimate_radii(top_k.limits, query_norms)
        for query_idx, row_idx, _ in SubstringTables(shard.codes).within(
            block.codes, radii
        ):
            updated = top_k.offer(shard, query_idx, row_idx)
            new_radii = estimate_radii(top_k.limits[updated], query_norms[updated])
            radii[updated] = np.minimum(radii[updated], new_radii)
    yield top_k.columns()


def _search_brute_force(
    shards: Iterable[_VectorBlock], block: _VectorBlock, k: int
) -> Iterator[dict]:
    top_k = _TopKNeighbors(block, k)
    for shard in shards:
        row_idx = np.arange(len(shard.ids))
        for query_idx in range(len(block.ids)):
            top_k.offer(shard, np.full_like(row_idx, query_idx), row_idx)
    yield top_k.columns()


def _search_within_radius(
    shards: Iterable[_VectorBlock], block: _VectorBlock, radius: int
) -> Iterator[dict]:
    radii = np.full(len(block.ids), radius)
    for shard in shards:
        for query_idx, row_idx, distances in SubstringTables(shard.codes).within(
            block.codes, radii
        ):
            yield {
                "query_id": block.ids[query_idx],
                "vec_id": shard.ids[row_idx],
                "score": distances,
            }


def _encode_vectors(df: DataFrame, quantizer: Quantizer) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in filter(len, batches):
            codes = _matrix_to_binary(quantizer.codes(_to_matrix(batch["vector"])))
            yield {"vec_id": batch["vec_id"], "vector": batch["vector"], "code": codes}

    vector_type = df.schema["vector"].dataType.simpleString()
    matching_df = df.filter(F.size("vector") == len(quantizer.center))
    return map_partitions(
        matching_df, encode, f"vec_id long, vector {vector_type}, code binary"
    )


@dataclass(frozen=True)
class HashIndex:
    """The indexed ``rows`` (``vec_id``, ``vector``, ``code``) and the quantizer that encoded them.

    Queries have ``vec_id`` and ``embedding`` columns and are deduplicated by id, keeping the
    smallest vector. A search returns no rows if there are no queries or the index is empty.
    """

    quantizer: Quantizer
    rows: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HashIndex:
        arrays = np.load(io.BytesIO(storage.read_bytes(spark, f"{path}/quantizer.npz")))
        return cls(Quantizer(**arrays), spark.read.parquet(f"{path}/rows"))

    def nearest(
        self, queries: DataFrame, k: int = 10, *, margin: float = 2.0
    ) -> DataFrame:
        """Return up to ``k`` neighbors per query as ``(query_id, rank, vec_id, score)``.

        ``score`` is the exact Euclidean distance, with ties broken by lowest id. Rows with the
        query's own id are excluded. The search radius is the expected Hamming distance of the k-th
        neighbor plus ``margin`` standard deviations; a higher margin trades speed for recall.
        """
        search_fn = partial(
            _search_nearest, quantizer=self.quantizer, k=k, margin=margin
        )
        return self._search(queries, search_fn, k)

    def within(self, queries: DataFrame, radius: int) -> DataFrame:
        """Return ``(query_id, vec_id, bits)`` for exactly the rows within Hamming ``radius``."""
        matches = self._search(queries, partial(_search_within_radius, radius=radius))
        return matches.select(
            "query_id", "vec_id", col("score").cast("int").alias("bits")
        )

    def recall(self, queries: DataFrame, results: DataFrame, k: int = 10) -> float:
        """Return the fraction of true neighbors, by brute-force search, present in ``results``."""
        join_keys = ["query_id", "vec_id"]
        exact = self._search(queries, partial(_search_brute_force, k=k), k)
        joined = exact.join(
            results.select(*join_keys, lit(1).alias("hit")).distinct(),
            join_keys,
            "left",
        )
        hits, total = joined.agg(F.count("hit"), F.count("*")).first()
        return hits / total if total else 1.0

    def _blocks(self, queries: DataFrame, size: int) -> Iterator[_VectorBlock]:
        """Yield the deduplicated, encoded queries in blocks of at most ``size`` rows."""
        spark = queries.sparkSession
        deduplicated = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        encoded = storage.checkpointed(_encode_vectors(deduplicated, self.quantizer))
        if not (count := encoded.count()):
            return
        path = storage.scratch_path(spark, "queries")
        repartitioned = encoded.repartition(math.ceil(count / size))
        repartitioned.write.option("maxRecordsPerFile", size).parquet(path)
        for name in storage.list_child_names(spark, path):
            if name.endswith(".parquet"):
                table = (
                    spark.read.schema(encoded.schema)
                    .parquet(f"{path}/{name}")
                    .toArrow()
                )
                if len(table):
                    yield _VectorBlock.of(table)

    def _waves(self) -> list[DataFrame]:
        """Split the index into batches by hashed file number. Each reads only its own files."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(self.rows.count() // (SHARD_ROWS * cores), 1)
        bounds = [0, 1]
        while bounds[-1] < n_buckets:
            bounds.append(bounds[-1] * BATCH_GROWTH_FACTOR)
        bucket = pmod(
            xxhash64(substring_index("_metadata.file_name", "-", 2)), n_buckets
        )
        return [
            self.rows.filter(bucket.between(start, stop - 1))
            for start, stop in pairwise(bounds)
        ]

    def _search(
        self,
        queries: DataFrame,
        search_fn: Callable[..., Iterator[dict]],
        k: int | None = None,
    ) -> DataFrame:
        if k is not None and k < 1:
            raise ValueError("k must be positive")
        dim = len(self.quantizer.center)
        shard_rows = min(SHARD_ROWS, max(SHARD_NUMBERS // dim, 1))

        def search_partition(
            block: Broadcast, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[dict]:
            return search_fn(_iter_shards(batches, shard_rows), block.value)

        def select_top_k(candidates: DataFrame) -> DataFrame:
            if k is None:
                return candidates
            ranked = top_per_key(candidates, ["query_id"], ["score", "vec_id"], k)
            return ranked.select("query_id", "rank", "vec_id", "score")

        def search_batch(
            index_batch: DataFrame, block: _VectorBlock, *previous: DataFrame
        ) -> DataFrame:
            broadcast_block = queries.sparkSession.sparkContext.broadcast(block)
            candidates = map_partitions(
                index_batch,
                partial(search_partition, broadcast_block),
                _NEIGHBORS_SCHEMA,
            )
            neighbors = checkpoint_and_free_shuffles(
                select_top_k(union_all([candidates, *previous]))
            )
            broadcast_block.unpersist()
            return neighbors

        def search_all_batches(block: _VectorBlock) -> DataFrame:
            neighbors = search_batch(index_batches[0], block)
            for index_batch in index_batches[1:]:
                kth_neighbors = neighbors.filter(col("rank") == k).toArrow()
                neighbors = search_batch(
                    index_batch, block.reaching(kth_neighbors), neighbors.drop("rank")
                )
            return neighbors

        index_batches = [self.rows] if k is None else self._waves()
        blocks = self._blocks(queries, max(BLOCK_NUMBERS // (dim + 2 * (k or 0)), 1))
        results = [search_all_batches(block) for block in blocks]
        return union_all(
            results
            or [
                select_top_k(
                    queries.sparkSession.createDataFrame([], _NEIGHBORS_SCHEMA)
                )
            ]
        )


def build_hash_index(
    vectors: DataFrame,
    path: str | None = None,
    *,
    bits: int = 128,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 42,
) -> HashIndex:
    """Index valid ``vec_id`` and ``embedding`` rows, writing to ``path`` or the scratch directory.

    The quantizer is trained on a seeded sample of at most ``sample_rows`` rows. Duplicate rows are
    not removed, so each copy can appear in search results. Other columns are ignored, and empty
    input produces an empty index.
    """
    if bits < 1 or bits % WORD_BITS:
        raise ValueError(f"bits must be a positive multiple of {WORD_BITS}")
    spark = vectors.sparkSession
    valid_df = _filter_valid_vectors(vectors)
    path = path or storage.scratch_path(spark, "neighbors")
    dim_counts = valid_df.groupBy(F.size("vector").alias("width")).count()
    sample = np.ones((1, 1))
    if most_common := dim_counts.orderBy(desc("count"), "width").first():
        matching_df = valid_df.filter(F.size("vector") == most_common.width)
        # Keep one row per hash bucket so that no task holds more than the sample size.
        row_hash = xxhash64("vec_id", "vector", lit(seed))
        downsampled = matching_df.filter(
            pmod(row_hash, max(most_common["count"] // (2 * sample_rows), 1)) == 0
        )
        buckets = downsampled.groupBy(pmod(shiftright(row_hash, 32), sample_rows))
        sampled = buckets.agg(min_by("vector", row_hash).alias("vector")).toArrow()
        sample = _to_matrix(
            (sampled if len(sampled) else matching_df.limit(1).toArrow())["vector"]
        )
    quantizer = Quantizer.learn(sample, bits, seed)
    buffer = io.BytesIO()
    _encode_vectors(valid_df, quantizer).write.parquet(f"{path}/rows")
    np.savez(buffer, center=quantizer.center, directions=quantizer.directions)
    storage.write_bytes(spark, f"{path}/quantizer.npz", buffer.getvalue())
    return HashIndex.load(spark, path)
