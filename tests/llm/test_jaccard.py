import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issueclock.llm import jaccard, shingles
from issueclock.llm.arrays import from_binary
from issueclock.operators.components import connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    edge_case_rows,
    random_rows,
    random_text,
    sort_rows,
    vocabulary,
)


def apply_random_edits(rng, words, n_edits, replacements):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(replacements)
    return words


def near_duplicate_rows():
    """Build a large near-threshold cluster, a long chain, exact duplicates and a shared passage."""
    rng = random.Random(3)
    base_words, texts = random_text(rng, 90).split(), []
    for _ in range(150):
        texts.append(
            apply_random_edits(rng, base_words, rng.randint(0, 4), ["a", "b"])[
                : rng.randint(80, 90)
            ]
        )
    chain_words = random_text(rng, 120).split()
    for _ in range(40):
        texts.append(
            chain_words := apply_random_edits(rng, chain_words, 1, vocabulary(500))
        )
    texts += [["Same", "short"], ["SAME", "short"], ["same", "short", "text"]] * 8
    texts += [
        base_words[:50] + random_text(rng, rng.randint(1, 30)).split()
        for _ in range(40)
    ]
    ids = rng.sample(range(1_000, 9_000), len(texts))
    return [(doc_id, " ".join(words), "web") for doc_id, words in zip(ids, texts)]


CORPUS_ROWS = edge_case_rows() + random_rows(30) + near_duplicate_rows()


@pytest.mark.parametrize(
    "width, threshold, block_sets", [(4, 0.85, 256), (5, 0.8, 4), (1, 0.95, 16)]
)
def test_components_match_brute_force(spark, monkeypatch, width, threshold, block_sets):
    monkeypatch.setattr(shingles, "BUCKET_BYTES", 5_000)
    result_df = jaccard.find_similarity_components(
        make_corpus_df(spark, CORPUS_ROWS),
        width=width,
        threshold=threshold,
        block_sets=block_sets,
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force.components(CORPUS_ROWS, width, threshold)
    )


def test_relays_preserve_shingle_sets_and_components(spark, monkeypatch):
    docs_df = make_corpus_df(spark, CORPUS_ROWS).repartition(7)
    low_threshold = Fraction(1, 1_000)
    direct_sets = shingles.build_shingle_sets(docs_df, 4, low_threshold).collect()
    monkeypatch.setattr(shingles, "DIRECT_BUCKETS", 1)
    relayed_sets = shingles.build_shingle_sets(docs_df, 4, low_threshold).collect()
    assert any(row.shared for row in direct_sets)
    assert sort_rows(relayed_sets) == sort_rows(direct_sets)
    result_df = jaccard.find_similarity_components(docs_df, width=4, threshold=0.85)
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force.components(CORPUS_ROWS, 4, 0.85)
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "", " "], ["one text", "and another one"]]
)
def test_relays_handle_no_shared_shingles(spark, monkeypatch, texts):
    monkeypatch.setattr(shingles, "DIRECT_BUCKETS", 1)
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    shingle_sets = shingles.build_shingle_sets(
        make_corpus_df(spark, rows), 4, Fraction(4, 5)
    ).collect()
    assert sorted((row.doc_id, row.shared) for row in shingle_sets) == [
        (row[0], b"") for row in rows
    ]


def test_relay_batches_requests_and_aggregates_hot_shingle():
    fanout, n_chunks, hot_hash = 362, 300, 12_345
    rng, requests = np.random.default_rng(0), []
    for chunk in range(n_chunks):
        chunk_hashes = np.append(
            hot_hash, np.sort(rng.integers(hot_hash + 1, 2**64 // fanout - 2**32, 800))
        )
        holders = np.append(-16_000, np.arange(800)).astype(np.int16)
        requests.append(
            pa.table(
                shingles._build_bucket_requests(
                    chunk, chunk_hashes.view(np.uint64), holders, fanout
                )
            )
        )
    assert {len(chunk_requests) for chunk_requests in requests} == {1}

    aggregated = shingles._aggregate_relay_requests(
        pa.concat_tables(requests), fanout**2
    )
    hashes = from_binary(aggregated["shingles"], np.uint64)[1]
    counts = -from_binary(aggregated["holders"], np.int64)[1]
    assert len(aggregated["bucket"]) == fanout
    assert counts[hashes == hot_hash].tolist() == [16_000 * n_chunks]
    assert counts[hashes != hot_hash].sum() == 800 * n_chunks


@pytest.mark.parametrize("width, threshold, block_sets", [(4, 0.85, 256), (5, 0.8, 16)])
def test_similarity_join_finds_all_similar_pairs(spark, width, threshold, block_sets):
    rows = list({row[0]: row for row in CORPUS_ROWS if row[0] is not None}.values())
    ignored_rows = [*rows[::7], (None, *rows[-1][1:])]
    result = jaccard.similarity_join(
        make_corpus_df(spark, rows + ignored_rows),
        width=width,
        threshold=threshold,
        block_sets=block_sets,
    )
    expected = brute_force.pairwise_similarities(rows, width, threshold)
    class_ids = {row[0]: row[0] for row in rows}
    for (left_id, right_id), similarity in expected.items():
        if similarity == 1:
            class_ids[right_id] = min(class_ids[right_id], left_id)
    assert sort_rows(result.pairs.collect()) == sort_rows(
        (*pair, similarity)
        for pair, similarity in expected.items()
        if all(class_ids[doc_id] == doc_id for doc_id in pair)
    )
    link_counts = Counter(doc_id for pair in expected for doc_id in pair)
    assert sort_rows(result.link_counts().collect()) == sort_rows(
        (doc_id, class_id, link_counts[doc_id])
        for doc_id, class_id in class_ids.items()
    )


def test_similarity_join_handles_empty_input(spark):
    result = jaccard.similarity_join(make_corpus_df(spark, []))
    assert result.pairs.isEmpty() and result.link_counts().isEmpty()


def test_similarity_join_rejects_conflicting_texts_for_same_id(spark):
    with pytest.raises(ValueError, match="doc_id 1 has several"):
        jaccard.similarity_join(
            make_corpus_df(spark, [(1, "one text", None), (1, "another", None)])
        )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [
        (1, " ".join(words), None),
        (2, " ".join(words[:17]), None),
        (3, " ".join(words[4:]), None),
    ]
    result_df = jaccard.find_similarity_components(
        make_corpus_df(spark, rows), width=1, threshold=0.85
    )
    assert sort_rows(result_df.collect()) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.sampled_from(["0.5", "0.8", "0.85", "1"]),
    st.randoms(use_true_random=True),
)
def test_similar_sets_share_a_signature(overlap, threshold, rng):
    threshold = Fraction(threshold)
    levels = rng.choice([[2, 5, 11], [5], [11], [5, 11]])

    def generate_shingles(count):
        return [
            rng.choice(levels) << shingles.LEVEL_SHIFT | rng.getrandbits(58)
            for _ in range(count)
        ]

    common = generate_shingles(overlap)
    total_extra = int(overlap / threshold) - overlap
    left_extra = rng.choice([0, total_extra, rng.randint(0, total_extra)])
    signature_sets = []
    for n_extra in (left_extra, total_extra - left_extra):
        shared = sorted(common + generate_shingles(rng.choice([0, n_extra])))
        signatures = jaccard.generate_signatures(shared, overlap + n_extra, threshold)
        signature_sets.append(
            {
                signature
                for signature, max_overlap in signatures
                if max_overlap >= overlap
            }
        )
    assert signature_sets[0] & signature_sets[1]


def test_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(1, 1_000), 60)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (-1, -2), (0, 0)], "a long, b long"
    )
    expected = {node: min(nodes) for node in nodes if node != min(nodes)} | {-1: -2}
    assert dict(connected_components(edges_df).collect()) == expected


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs_df = make_corpus_df(spark, CORPUS_ROWS)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    roots = {
        root
        for _, _, root in brute_force.components(CORPUS_ROWS, 5, 0.8)
        if root is not None
    }
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        (doc_id,) for doc_id in [*roots, None, None]
    )


def test_templated_texts_do_not_require_tiling(spark, monkeypatch):
    # The template's shingles have a high enough document frequency to be combined into triples.
    rng, verified_counts = random.Random(5), []
    template = random_text(rng, 150).split()

    def render_template():
        fields = {position: f"value{rng.randrange(60)}" for position in (30, 70, 110)}
        return " ".join(
            fields.get(position, word) for position, word in enumerate(template)
        )

    rows = [
        (n, render_template(), None)
        for n in range(jaccard.TRIPLE_FREQUENCY_THRESHOLD + 100)
    ]
    rows += [
        (-1, " ".join(template[:140]), None),
        (-2, render_template().replace("value", "other"), None),
    ]
    original_verify = jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda *args: verified_counts.append(args[0].count()) or original_verify(*args),
    )
    docs_df = make_corpus_df(spark, rows)
    result_df = jaccard.find_similarity_components(
        docs_df, width=4, threshold=0.85, block_sets=32
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force.components(rows, 4, 0.85)
    )
    assert sum(verified_counts[1:]) < 3 * len(rows)
