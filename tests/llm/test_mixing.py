from collections import Counter

import pytest

from issueclock.llm import mixing
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_native_plan,
    make_corpus_df,
    edge_case_rows,
    random_rows,
    split_on_whitespace,
    sort_rows,
)

CORPUS_ROWS = edge_case_rows() + random_rows(300) + [(900, None, "silent")]
BLOCK, SHARDS = 50, 7


@pytest.fixture(scope="module")
def mixture(spark):
    documents = make_corpus_df(spark, CORPUS_ROWS)
    weights = mixing.assign_cyclic_weights(documents, (5, 2, 1))
    return mixing.mix_sources(
        documents, weights, scale=1.5, block_size=BLOCK, shards=SHARDS
    )


@pytest.fixture(scope="module")
def targets():
    source_sizes = Counter()
    for _, text, source in CORPUS_ROWS:
        source_sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    target_by_source = brute_force.capped_targets(source_sizes, weights, 1.5, 2)
    return {source: target_by_source[source] for source in sorted_sources}


def test_sources_are_within_one_block_of_capped_targets(mixture, targets):
    rows = mixture.documents.collect()
    assert sort_rows((r.doc_id, r["size"], r.source) for r in rows) == sort_rows(
        (doc_id, len(split_on_whitespace(text)), source)
        for doc_id, text, source in CORPUS_ROWS
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.source_size for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= BLOCK
    assert all(0 <= row.taken <= 2 * row["size"] for row in rows)
    assert_native_plan(mixture.documents)


def test_shard_quotas_match_slices_of_highest_quotient_allocation(mixture, targets):
    n_blocks = round(sum(targets.values()) / BLOCK)
    block_sources = brute_force.allocate_by_highest_quotient(
        {s: t for s, t in targets.items() if t}, n_blocks
    )
    expected = Counter(
        (shard, source)
        for shard in range(SHARDS)
        for source in block_sources[
            n_blocks * shard // SHARDS : n_blocks * (shard + 1) // SHARDS
        ]
    )
    assert {
        (q.shard, q.source): q.blocks for q in mixture.quotas.collect() if q.blocks
    } == expected


def test_quotient_ties_break_by_source_name(spark):
    tied_targets = spark.createDataFrame(
        [(None, 10.0), ("b", 10.0), ("a", 10.0)], "source string, target double"
    )
    quotas = mixing.allocate_sainte_lague(tied_targets, block_size=10, shards=3).filter(
        "blocks > 0"
    )
    assert sort_rows(quotas.collect()) == sort_rows(
        [(0, "a", 1, 0), (1, "b", 1, 0), (2, None, 1, 0)]
    )


def test_placements_sum_to_sampled_word_counts(mixture):
    placed_words, sampled_words = Counter(), Counter()
    for placement in mixture.placements().collect():
        placed_words[placement.doc_id] += placement.n_words
    for row in mixture.documents.collect():
        sampled_words[row.doc_id] += row.taken
    assert placed_words == sampled_words


def test_resampling_repeats_whole_rows(spark, mixture):
    documents = make_corpus_df(spark, CORPUS_ROWS)
    resampled_df = mixture.resample(documents)
    assert resampled_df.columns == documents.columns
    copy_counts = Counter(row.doc_id for row in resampled_df.collect())
    for row in mixture.documents.filter("doc_id >= 100 OR doc_id < 20").collect():
        assert copy_counts[row.doc_id] == (
            row["size"] and int(row.taken / row["size"] + 0.5)
        )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_duplicate_ids_are_resampled_individually(spark, doc_id):
    rows = [(doc_id, text, source) for _, text, source in random_rows(300)]
    documents = make_corpus_df(spark, rows)
    mixture = mixing.mix_sources(
        documents, mixing.assign_cyclic_weights(documents, [1]), scale=0.5
    )
    word_counts = Counter()
    for row in mixture.resample(documents).collect():
        word_counts[row.source] += len(split_on_whitespace(row.text))
    max_doc_words = max(len(split_on_whitespace(text)) for _, text, _ in rows)
    for source, target in (
        mixture.documents.select("source", "target").distinct().collect()
    ):
        assert (
            abs(word_counts[source] - target)
            <= max_doc_words / 2 + 2 * mixture.block_size
        )


def test_mixture_is_independent_of_partitioning_and_row_order(
    spark, mixture, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})
    documents = make_corpus_df(spark, CORPUS_ROWS[::-1], clashing=False).repartition(5)
    weights = mixing.assign_cyclic_weights(documents, (5, 2, 1))
    recomputed = mixing.mix_sources(
        documents, weights, scale=1.5, block_size=BLOCK, shards=SHARDS
    )
    assert sort_rows(recomputed.documents.collect()) == sort_rows(
        mixture.documents.collect()
    )


def test_source_without_weight_is_not_sampled(spark):
    documents = make_corpus_df(
        spark, [(1, "a b c d", "x"), (2, "a b", "y"), (3, "a b", "z")]
    )
    weights = spark.createDataFrame(
        [("x", 1), ("y", None), ("gone", 9)], "source string, weight int"
    )
    mixed_df = mixing.mix_sources(documents, weights, scale=5, block_size=1).documents
    assert sort_rows(mixed_df.select("doc_id", "target", "taken").collect()) == [
        (1, 8.0, 8),
        (2, 0.0, 0),
        (3, 0.0, 0),
    ]


def test_shard_word_counts_match_quotas(mixture):
    shard_words = mixture.placements().groupBy("shard", "source").sum("n_words")
    shard_words = {
        (shard, source): n_words for shard, source, n_words in shard_words.collect()
    }
    source_sizes = dict(mixture.documents.select("source", "source_size").collect())
    for quota in mixture.quotas.collect():
        remaining_words = max(
            2 * source_sizes[quota.source] - quota.first_block * BLOCK, 0
        )
        assert shard_words.get((quota.shard, quota.source), 0) == min(
            quota.blocks * BLOCK, remaining_words
        )


def test_shard_assignment_follows_quotas_and_separates_duplicates(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_QUOTAS", 0)
    unique_rows = random_rows(400)
    rows = [
        *unique_rows,
        *unique_rows[:150],
        *edge_case_rows()[:4],
        (None, None, None),
        (None, None, None),
    ]
    sharded_rows = mixing.assign_mixture_shards(
        make_corpus_df(spark, rows), block_size=10, shards=5
    ).collect()
    assert sort_rows(row[:3] for row in sharded_rows) == sort_rows(rows)
    shard_words, source_sizes = Counter(), Counter()
    for row in sharded_rows:
        shard_words[row.shard, row.source] += len(split_on_whitespace(row.text))
        source_sizes[row.source] += len(split_on_whitespace(row.text))
    assert all(
        abs(shard_words[shard, source] - source_sizes[source] / 5) <= 220
        for shard in range(5)
        for source in source_sizes
    )
    assert (
        len(
            {
                (row.doc_id, row.shard)
                for row in sharded_rows
                if (row.doc_id or 0) >= 100
            }
        )
        == 550
    )


def test_empty_input_produces_no_placements_or_shards(spark):
    empty_df = make_corpus_df(spark, [])
    assert (
        mixing.mix_sources(empty_df, mixing.assign_cyclic_weights(empty_df, [1]))
        .placements()
        .isEmpty()
    )
    assert mixing.assign_mixture_shards(empty_df).isEmpty()
