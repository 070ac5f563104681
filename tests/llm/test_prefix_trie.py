"""Test the prefix trie against a dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issueclock.llm import jobs, prefix_trie, zfast
from issueclock.llm.arrays import lengths_to_offsets
from issueclock.llm.prefix_trie import build_prefix_trie
from issueclock.llm.zfast import PrefixSignatures, ZFastTrie, two_fattest
from tests.llm.corpora import sort_rows

SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = [
    "depth",
    "step",
    "steps",
    "symbols",
    "sizes",
    "range",
    "seam",
    "least",
    "odd.name",
]


def make_turns_df(spark, rows):
    schema = ", ".join([SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)])
    return spark.createDataFrame([(*row, *CONFLICTING_COLUMNS) for row in rows], schema)


def to_turn_rows(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def expected_prefixes(conversations):
    """Compute the expected ``describe_prefixes`` rows for ``{conv_id: [(role, text), ...]}``."""
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaf_counts, saved_bytes, rows = {}, {}, []
    for node in sorted(conv_ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = conv_ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        node_saved_bytes = (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        saved_bytes[node] = node_saved_bytes + sum(map(saved_bytes.get, child_nodes))
        terminal_ids = ",".join(
            str(c) for c in ids if len(conversations[c]) == len(node)
        )
        parent_id = conv_ids_by_prefix[node[:-1]][0] if node else None
        counts = len(ids), len(child_nodes), leaf_counts[node], saved_bytes[node]
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append((ids[0], len(node), parent_id, *counts, digest))
    return sort_rows(rows)


def random_conversations(seed, count, max_segment_turns):
    rng, conversations = random.Random(seed), {}
    for conv_id in rng.sample(range(-count, 10 * count), count):
        prefix = rng.choice([[], *conversations.values()])[
            : rng.randint(0, max_segment_turns)
        ]
        n_new_turns = rng.choice([0, 0, 1, 2, rng.randint(0, max_segment_turns)])
        new_turns = [
            (rng.choice(["user", "bot"]), rng.choice(["", "hi", "né"]))
            for _ in range(n_new_turns)
        ]
        conversations[conv_id] = prefix + new_turns
    return conversations


def collect_prefix_rows(spark, conversations):
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = make_turns_df(spark, to_turn_rows(conversations))
    return sort_rows(jobs.describe_prefixes(turns, ids).collect())


def build_trie(sequences):
    symbols = np.array(
        [[s, s + 1] for sequence in sequences for s in sequence], np.uint64
    )
    offsets = lengths_to_offsets(np.array(list(map(len, sequences))))
    return ZFastTrie(PrefixSignatures.of(offsets, symbols.reshape(-1, 2)))


def test_two_fattest_returns_number_with_most_trailing_zeros():
    low, high = np.triu_indices(70, 1)
    expected = [
        max(range(a + 1, b + 1), key=lambda n: n & -n) for a, b in zip(low, high)
    ]
    assert two_fattest(low, high).tolist() == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), max_size=20), min_size=2, max_size=30))
def test_locate_finds_longest_matching_prefix_in_compacted_trie(sequences):
    trie = build_trie(sequences)
    inserted_ids = np.arange(0, len(sequences), 2)
    terminal_nodes = trie.insert(inserted_ids)
    extents = [
        tuple(sequences[i][:depth]) for i, depth in zip(trie.witness, trie.bottom)
    ]
    assert [extents[terminal] for terminal in terminal_nodes] == [
        tuple(sequences[i]) for i in inserted_ids
    ]
    assert len(set(extents)) == len(extents)
    child_counts = np.bincount(trie.parent[1:], minlength=len(extents))
    assert all(
        child_counts[node] > 1 or node in terminal_nodes
        for node in range(1, len(extents))
    )

    inserted_prefixes = {
        tuple(sequences[i][:d])
        for i in inserted_ids
        for d in range(len(sequences[i]) + 1)
    }
    for sequence, node, depth in zip(
        sequences, *trie.locate(np.arange(len(sequences)))
    ):
        assert depth == max(
            d
            for d in range(len(sequence) + 1)
            if tuple(sequence[:d]) in inserted_prefixes
        )
        assert trie.top[node] < depth <= trie.bottom[node]
        assert extents[node][:depth] == tuple(sequence[:depth])


def test_deep_trie_insert_and_locate_use_few_lookups(monkeypatch):
    sequences = [[0] * depth + [1] for depth in range(1_000)]
    trie = build_trie(sequences)
    lookup_calls = []
    original_lookup = zfast._look_up
    monkeypatch.setattr(
        zfast,
        "_look_up",
        lambda *args: lookup_calls.append(1) or original_lookup(*args),
    )
    trie.insert(np.random.default_rng(0).permutation(1_000))
    assert len(lookup_calls) < 200
    lookup_calls.clear()
    assert trie.locate(np.array([999]))[1] == 1_000
    assert len(lookup_calls) <= 11


@pytest.mark.parametrize(
    "seed, count, longest", [(1, 1, 3), (2, 12, 4), (3, 400, 6), (4, 150, 70)]
)
def test_nodes_match_reference_dictionary(spark, seed, count, longest):
    conversations = random_conversations(seed, count, longest)
    assert collect_prefix_rows(spark, conversations) == expected_prefixes(conversations)


def test_nodes_match_reference_with_small_ranges_and_no_boundary_broadcast(
    strained_spark, monkeypatch
):
    conversations = random_conversations(5, 120, 8)
    turns = make_turns_df(strained_spark, to_turn_rows(conversations))
    monkeypatch.setattr(prefix_trie, "MAX_BROADCAST_SEAM_NODES", 0)
    nodes = build_prefix_trie(turns, turns_per_task=15).nodes.drop("n_bytes")
    nonempty_conversations = {
        conv_id: turns for conv_id, turns in conversations.items() if turns
    }
    assert sort_rows(nodes.collect()) == sort_rows(
        row[:-1] for row in expected_prefixes(nonempty_conversations)
    )


def test_heavily_duplicated_conversation_is_distributed_across_tasks(spark):
    duplicate_turns = [("user", "hello"), ("bot", "hello to you")]
    conversations = random_conversations(6, 200, 4) | {
        10_000 + i: duplicate_turns for i in range(2_000)
    }
    assert collect_prefix_rows(spark, conversations) == expected_prefixes(conversations)
    trie = build_prefix_trie(
        make_turns_df(spark, to_turn_rows(conversations)), turns_per_task=600
    )
    assert max(len(row.ended) for row in trie.endings.collect()) < 500


def assert_valid_trie(trie, conversations):
    expected = expected_prefixes(conversations)
    assert sort_rows(trie.nodes.drop("n_bytes").collect()) == sort_rows(
        r[:-1] for r in expected
    )
    terminals = [
        (c, row.conv_id, row.depth) for row in trie.endings.collect() for c in row.ended
    ]
    assert sorted(c for c, _, _ in terminals) == sorted(conversations)
    assert all(
        conversations[c] == conversations[min_conv_id][:depth]
        for c, min_conv_id, depth in terminals
    )


@pytest.mark.parametrize("block_turns", [1, 4])
def test_pruning_unshared_suffixes_preserves_trie(strained_spark, block_turns):
    conversations = {
        c: turns for c, turns in random_conversations(7, 80, 20).items() if turns
    }
    turns = make_turns_df(strained_spark, to_turn_rows(conversations))
    assert_valid_trie(build_prefix_trie(turns, block_turns=block_turns), conversations)


def test_aggregates_only_shared_prefixes_of_long_conversations(
    strained_spark, monkeypatch
):
    long_conversation = [("user", f"and {i}") for i in range(900)]
    conversations = {
        c: turns for c, turns in random_conversations(8, 60, 4).items() if turns
    }
    conversations |= {
        1_000: long_conversation,
        1_001: long_conversation[:30] + long_conversation[100:],
        1_002: long_conversation[:25],
    }
    duplicate_rows = [(1_003, None, "bot", "again")] * 700
    turns = make_turns_df(strained_spark, to_turn_rows(conversations) + duplicate_rows)
    captured_dfs = []
    original_sequences = prefix_trie._sequences
    monkeypatch.setattr(
        prefix_trie,
        "_sequences",
        lambda *args: captured_dfs.append(args[0]) or original_sequences(*args),
    )
    trie = build_prefix_trie(turns, block_turns=25)
    conversations[1_003] = [("bot", "again")] * 700
    assert_valid_trie(trie, conversations)
    prefix_lengths = dict(
        captured_dfs[0].filter("conv_id >= 1000").groupBy("conv_id").count().collect()
    )
    assert prefix_lengths == {1_000: 50, 1_001: 50, 1_002: 25, 1_003: 25}
    for node in trie.with_turns(turns).filter("depth > 0").collect():
        assert (node.role, node.text) == conversations[node.conv_id][node.depth - 1]
        assert node.n_bytes == len(node.text.encode())


def test_handles_edge_case_turns(spark):
    long_text = "é" * 1_500_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 9, "user", long_text),
        (2, 9, "user", long_text),
        (3, 0, None, ""),
        (3, 1, "user", long_text + "!"),
        (4, 0, "a", "bc"),
        (2**63 - 1, 0, "ab", "c"),
        (None, 0, "user", "ignored"),
    ]
    empty_turn = ("", "")
    long_turn = ("user", long_text)
    expected = {
        1: [empty_turn, long_turn],
        2: [empty_turn, long_turn, long_turn],
        3: [empty_turn, ("user", long_text + "!")],
    }
    expected |= {4: [("a", "bc")], 2**63 - 1: [("ab", "c")]}
    prefixes_df = jobs.describe_prefixes(make_turns_df(spark, rows))
    assert sort_rows(prefixes_df.collect()) == expected_prefixes(expected)


def test_orders_tied_turns_deterministically_and_deduplicates_shared_turns(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 7, "user", "y"),
        (2, 7, "user", "x"),
    ]
    turns = make_turns_df(spark, [*rows, (2, 8, "bot", None)])
    nodes = build_prefix_trie(turns).with_turns(turns).orderBy("depth").collect()
    assert [(row.conv_id, row.n_convs) for row in nodes] == [
        (1, 2),
        (1, 2),
        (1, 2),
        (2, 1),
    ]
    assert (nodes[0].text, {nodes[1].text, nodes[2].text}) == (None, {"x", "y"})
    assert (nodes[3].role, nodes[3].text) == ("bot", "")


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_root(spark):
    assert collect_prefix_rows(spark, {}) == []
    assert collect_prefix_rows(spark, {4: [], 3: []}) == expected_prefixes(
        {4: [], 3: []}
    )


def test_sample_conversation_prefixes_match_reference(spark, sample_dir):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    prefixes_df = jobs.conversation_prefixes(spark, sample_dir)
    assert sort_rows(prefixes_df.collect()) == expected_prefixes(conversations)
