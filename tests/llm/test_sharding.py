import struct
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from issueclock.llm import jobs
from issueclock.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_corpus_df, edge_case_rows, random_rows, sort_rows

CORPUS_ROWS = edge_case_rows() + random_rows(600)


def collect_shard_assignments(df):
    return sort_rows(df.select("doc_id", "text", "source", "shard", "slot").collect())


@pytest.fixture(scope="module")
def placed(spark):
    return collect_shard_assignments(
        assign_shards(make_corpus_df(spark, CORPUS_ROWS), 7)
    )


def test_assigns_every_row_to_balanced_shards_with_contiguous_slots(placed):
    assert sort_rows(row[:3] for row in placed) == sort_rows(CORPUS_ROWS)
    slots_by_shard = defaultdict(list)
    for *_, shard, slot in placed:
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(7))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


def test_shards_are_stratified_by_source(placed):
    counts = Counter((source, shard) for _, _, source, shard, _ in placed)
    for source, total in Counter(row[2] for row in CORPUS_ROWS).items():
        assert all(abs(counts[source, shard] - total / 7) < 2 for shard in range(7))


def test_assignment_depends_on_seed_not_partitioning(
    spark, placed, configure, tmp_path
):
    assert (
        collect_shard_assignments(
            assign_shards(make_corpus_df(spark, CORPUS_ROWS), 7, seed=1)
        )
        != placed
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    write_shards(
        make_corpus_df(spark, CORPUS_ROWS[::-1]).repartition(5),
        str(tmp_path / "shards"),
        7,
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_shard_assignments(written_df) == placed
    assert written_df.select("key", "row", "`odd.name`").distinct().collect() == [
        ("key", "row", "odd.name")
    ]


def test_rows_with_null_ids_are_shuffled_by_seed(spark):
    documents_df = make_corpus_df(
        spark, [(None, text, source) for _, text, source in random_rows(100)]
    )
    first, second = (
        collect_shard_assignments(assign_shards(documents_df, 7, seed=seed))
        for seed in (1, 2)
    )
    assert len(set(first) & set(second)) < 20


def test_fewer_rows_than_shards(spark):
    rows = assign_shards(make_corpus_df(spark, CORPUS_ROWS[:3]), 40).collect()
    assert len({row.shard for row in rows}) == 3 and {row.slot for row in rows} == {0}


def test_stratified_shards_job_matches_reference_interleaving(spark, sample_dir):
    def shuffle_key(doc_id):
        digest = 42
        for value in (42, doc_id):
            digest = xxh64_intdigest(struct.pack("<q", value), digest)
        return digest ^ 2**63

    ids_by_source = defaultdict(list)
    for row in (
        jobs.read_documents(spark, sample_dir).select("doc_id", "source").collect()
    ):
        ids_by_source[row.source].append(row.doc_id)
    interleaved = sorted(
        ((rank + 0.5) / len(ids), source, doc_id)
        for source, ids in ids_by_source.items()
        for rank, doc_id in enumerate(sorted(ids, key=shuffle_key))
    )
    rows_per_shard = len(interleaved) // 40
    expected = [
        (row[2], *divmod(index, rows_per_shard))
        for index, row in enumerate(interleaved)
    ]
    actual_df = jobs.stratified_shards(spark, sample_dir).select(
        "doc_id", "shard", "slot"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_shards(make_corpus_df(spark, []), str(tmp_path / "shards"), 7)
    assert not list(tmp_path.glob("shards/shard=*"))
