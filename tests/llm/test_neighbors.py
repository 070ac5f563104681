"""Test multi-index hashing against brute-force nearest neighbor search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from issueclock.llm import hamming, jobs, neighbors
from issueclock.llm.hamming import Quantizer, SubstringTables
from issueclock.llm.neighbors import HashIndex, build_hash_index

CONFLICTING_COLUMNS = [
    "vector",
    "code",
    "score",
    "rank",
    "query_id",
    "width",
    "count",
    "odd.name",
]
NAN, INF = float("nan"), float("inf")


def make_vector_df(spark, rows, element_type=pa.float32()):
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(element_type)),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def exact_neighbors(ids, vectors, query_index, k=10):
    """Return the exact top-k ``(query_id, rank, vec_id, score)`` for the row at ``query_index``."""
    distances = np.sqrt(
        np.square(vectors.astype(float) - vectors[query_index]).sum(axis=1)
    )
    nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != ids[query_index]][
        :k
    ]
    return [
        (ids[query_index], rank, ids[i], distances[i])
        for rank, i in enumerate(nearest, 1)
    ]


def compute_recall(results, vectors, query_ids):
    """Validate ranks and scores and return recall@10. Vector IDs must equal row indices."""
    ids, hits = np.arange(len(vectors)), 0
    assert len(results) == 10 * len(query_ids)
    for query_id in query_ids:
        query_results = sorted(
            tuple(row)[1:] for row in results if row.query_id == query_id
        )
        exact_scores = {
            row[2]: row[3] for row in exact_neighbors(ids, vectors, query_id, len(ids))
        }
        assert [row[0] for row in query_results] == list(range(1, 11))
        assert query_results == sorted(query_results, key=lambda row: row[:0:-1])
        assert all(score == exact_scores[vec_id] for _, vec_id, score in query_results)
        hits += len({row[1] for row in query_results} & set(list(exact_scores)[:10]))
    return hits / len(results)


def synthetic_vectors(kind, count=4_000):
    rng = np.random.default_rng(3)
    if kind == "even":
        return rng.standard_normal((count, 64))
    if kind == "clustered":
        centers = rng.standard_normal((40, 300)) + 5
        return centers[rng.integers(40, size=count)] + 0.3 * rng.standard_normal(
            (count, 300)
        )
    if kind == "uneven_lengths":
        return rng.standard_normal((count, 24)) * rng.lognormal(size=(count, 1))
    if kind == "flat":
        return rng.uniform(size=(count, 3)) * [100, 10, 1]
    vectors = rng.standard_normal((count, 32))
    vectors[::3] = vectors[0] + 0.01 * rng.standard_normal((len(vectors[::3]), 32))
    vectors[1::3] = vectors[1]
    return vectors


@pytest.mark.parametrize("count, words", [(1, 1), (40, 2), (3_000, 1), (70_000, 2)])
def test_probing_finds_every_code_within_radius_exactly_once(count, words):
    rng = np.random.default_rng(count)
    bits = rng.random((count + 6, 64 * words)) < rng.choice(
        [0.02, 0.2, 0.5], (count + 6, 1)
    )
    codes = np.packbits(bits, axis=1).view(np.uint64)
    queries = codes[:6]
    codes = codes[6:]
    radii = np.array([0, 1, 7, 20, 33, 64 * words])
    batches = list(SubstringTables(codes).within(queries, radii))
    actual = sorted(
        pair
        for batch in batches
        for pair in zip(*(column.tolist() for column in batch))
    )
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    expected_pairs = np.argwhere(distances <= radii[:, None]).tolist()
    assert actual == [
        (query, row, distances[query, row]) for query, row in expected_pairs
    ]
    assert max(len(batch[0]) for batch in batches) <= hamming.PAIR_BATCH_SIZE + count


def test_learned_rotation_reduces_quantization_error(monkeypatch):
    sample = synthetic_vectors("clustered", 1_000)

    def compute_mean_abs_projection():
        quantizer = Quantizer.learn(sample, 64, seed=1)
        assert np.allclose(quantizer.directions.T @ quantizer.directions, np.eye(64))
        return np.abs((sample - quantizer.center) @ quantizer.directions).mean()

    learned_score = compute_mean_abs_projection()
    monkeypatch.setattr(hamming, "_ROTATION_STEPS", 0)
    assert learned_score > 1.1 * compute_mean_abs_projection()


def test_search_prunes_most_candidates_for_clustered_vectors(monkeypatch):
    vectors = synthetic_vectors("clustered")
    candidate_counts = []
    quantizer = Quantizer.learn(vectors, 128, seed=1)
    original_offer = neighbors._TopKNeighbors.offer
    monkeypatch.setattr(
        neighbors._TopKNeighbors,
        "offer",
        lambda *args: candidate_counts.append(len(args[3])) or original_offer(*args),
    )
    shard = neighbors._VectorBlock(np.arange(4_000), vectors, quantizer.codes(vectors))
    query_block = neighbors._VectorBlock(shard.ids[:40], vectors[:40], shard.codes[:40])
    list(neighbors._search_nearest([shard], query_block, quantizer, k=10, margin=2.0))
    assert sum(candidate_counts) < 0.05 * 40 * 4_000


@pytest.mark.parametrize(
    "kind", ["even", "clustered", "uneven_lengths", "flat", "copies"]
)
def test_recall(spark, kind):
    vectors = synthetic_vectors(kind).astype(np.float32)
    vector_df = make_vector_df(spark, list(enumerate(vectors))).coalesce(2)
    index = build_hash_index(vector_df, sample_rows=500)
    queries = vector_df.filter("vec_id % 100 = 0")
    neighbors_df = index.nearest(queries)
    recall = compute_recall(neighbors_df.collect(), vectors, range(0, 4_000, 100))
    assert recall >= 0.95
    assert index.recall(queries, neighbors_df) == pytest.approx(recall)
    assert index.rows.count() == 4_000


def test_schema_and_recall_on_sample_embeddings(spark, large_sample_dir):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    neighbors_df = jobs.nearest_embeddings(spark, large_sample_dir)
    assert neighbors_df.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        compute_recall(neighbors_df.collect(), vectors, range(0, len(vectors), 100))
        >= 0.95
    )


def test_saved_index_matches_brute_force_with_small_shards_and_blocks(
    spark, tmp_path, monkeypatch
):
    vectors = synthetic_vectors("even", 300)
    vector_df = make_vector_df(spark, list(enumerate(vectors)), pa.float64()).coalesce(
        2
    )
    build_hash_index(vector_df, str(tmp_path / "index"), bits=64)
    index = HashIndex.load(spark, str(tmp_path / "index"))
    queries = vector_df.filter("vec_id < 9")
    monkeypatch.setattr(neighbors, "SHARD_ROWS", 37)
    monkeypatch.setattr(neighbors, "BLOCK_NUMBERS", 300)
    expected = [
        row
        for query in range(9)
        for row in exact_neighbors(np.arange(300), vectors, query, 3)
    ]
    assert sorted(index.nearest(queries, 3, margin=100).collect()) == expected

    codes = index.quantizer.codes(vectors)
    distances = np.bitwise_count(codes[:9, None] ^ codes).sum(axis=2)
    expected_in_radius = [
        (query, row, distances[query, row])
        for query, row in np.argwhere(distances <= 25)
    ]
    assert sorted(index.within(queries, 25).collect()) == expected_in_radius


def test_distance_bound_reduces_probing_in_shard_without_neighbors(monkeypatch):
    vectors = synthetic_vectors("clustered")
    candidate_counts = []
    original_probe = SubstringTables._probe

    def probe_and_count(*args):
        for queries, rows in original_probe(*args):
            candidate_counts[-1] += len(rows)
            yield queries, rows

    monkeypatch.setattr(SubstringTables, "_probe", probe_and_count)
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    quantizer = Quantizer.learn(vectors, 128, seed=1)
    distant_ids = np.flatnonzero(distances > 15)
    shard = neighbors._VectorBlock(
        distant_ids, vectors[distant_ids], quantizer.codes(vectors[distant_ids])
    )
    for distance_bound in (INF, np.sort(distances)[10]):
        candidate_counts.append(0)
        query = neighbors._VectorBlock(
            np.array([0]), vectors[:1], quantizer.codes(vectors[:1]), distance_bound
        )
        (result,) = neighbors._search_nearest(
            [shard], query, quantizer, k=10, margin=2.0
        )
    assert len(result["vec_id"]) == 0
    assert candidate_counts[1] < 0.2 * candidate_counts[0]


@pytest.mark.parametrize("kind", ["even", "clustered", "uneven_lengths", "copies"])
def test_search_rounds_read_each_file_once_and_preserve_recall(
    spark, monkeypatch, kind
):
    vectors = synthetic_vectors(kind).astype(np.float32)
    vector_df = make_vector_df(spark, list(enumerate(vectors))).repartition(
        24, "vec_id"
    )
    index = build_hash_index(vector_df, sample_rows=500)
    queries = vector_df.filter("vec_id % 100 = 0")
    monkeypatch.setattr(
        neighbors, "SHARD_ROWS", 400 // spark.sparkContext.defaultParallelism
    )
    round_dfs = [df.select("vec_id") for df in index._waves()]
    assert len(round_dfs) == 3
    assert sorted(row.vec_id for df in round_dfs for row in df.collect()) == list(
        range(4_000)
    )
    scans = (
        df._jdf.queryExecution().executedPlan().collectLeaves().head()
        for df in round_dfs
    )
    assert sum(scan.metrics().apply("numFiles").value() for scan in scans) == 24

    query_ids = range(0, 4_000, 100)
    assert compute_recall(index.nearest(queries).collect(), vectors, query_ids) >= 0.95
    expected = [
        row
        for query in query_ids
        for row in exact_neighbors(np.arange(4_000), vectors, query)
    ]
    assert sorted(index.nearest(queries, margin=100).collect()) == expected


def test_search_handles_empty_rounds_and_fewer_than_k_results(spark, monkeypatch):
    vectors = synthetic_vectors("flat", 3 * spark.sparkContext.defaultParallelism)
    vector_df = make_vector_df(spark, list(enumerate(vectors)), pa.float64()).coalesce(
        1
    )
    monkeypatch.setattr(neighbors, "SHARD_ROWS", 1)
    neighbors_df = build_hash_index(vector_df).nearest(
        vector_df.filter("vec_id = 0"), len(vectors)
    )
    assert sorted(neighbors_df.collect()) == exact_neighbors(
        np.arange(len(vectors)), vectors, 0, len(vectors)
    )


def test_handles_invalid_duplicate_and_extreme_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (7, [2, 0]),
        (7, [2, 0]),
        (5, [2, 0]),
        (-100, [1, 0]),
        (9, [3e38, -3e38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, NAN],
        [INF, 1],
        [1, -INF],
        [1, 2, 3],
    ]
    rows = [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 100)]
    vector_df = make_vector_df(spark, rows)
    ids = np.array([r[0] for r in valid_rows])
    vectors = np.array([r[1] for r in valid_rows], np.float32)
    expected = sorted(
        row for query in (0, 1, 3, 4, 5) for row in exact_neighbors(ids, vectors, query)
    )
    assert sorted(build_hash_index(vector_df).nearest(vector_df).collect()) == expected


@pytest.mark.parametrize(
    "rows", [[], [(0, [0.0])], [(0, [1.0, 2.0])], [(0, [1.0])] * 50]
)
def test_returns_empty_result_when_no_valid_neighbors_exist(spark, rows):
    vector_df = make_vector_df(spark, rows)
    neighbors_df = build_hash_index(vector_df, sample_rows=2).nearest(vector_df)
    assert (neighbors_df.columns, neighbors_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
