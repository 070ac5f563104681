import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issueclock.llm import decontamination
from issueclock.llm.fm_index import FmIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    edge_case_rows,
    random_rows,
    random_text,
    sort_rows,
)

_rng = random.Random(9)
ITEMS = [(n, random_text(_rng, 30)) for n in range(1, 13)]
ITEMS += [
    (20, ITEMS[0][1]),
    (21, "la la"),
    (22, None),
    (23, "?!"),
    (None, "ÉCOLE école"),
    ITEMS[1],
]
CORPUS_ROWS = edge_case_rows() + [
    (
        n,
        f"{text} {ITEMS[n % 12][1][n % 40 : 120]}, {ITEMS[n % 5][1][: n % 3 * 99]}",
        source,
    )
    for n, text, source in random_rows(60)
]
# A benchmark item split across the end of one document and the start of the next.
CORPUS_ROWS += [
    (300, " ".join(ITEMS[3][1].split()[:6]), None),
    (301, " ".join(ITEMS[3][1].split()[6:12]), None),
]


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 70_000]), max_size=150),
    st.lists(
        st.sampled_from([0, 1, 1, 2, 3, 70_000, 2**17 + 1]), min_size=1, max_size=5
    ),
)
def test_fm_index_finds_all_occurrences(text, phrase):
    index = FmIndex(np.array(text, np.int32))
    (first_row,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 1_200])
def test_contamination_matches_brute_force(spark, benchmark_items, block_bytes):
    result_df = decontamination.find_contamination(
        make_corpus_df(spark, CORPUS_ROWS), benchmark_items, block_bytes=block_bytes
    )
    actual = []
    for row in result_df.collect():
        hit_positions = [
            position
            for span in row.spans
            for position in range(span.first_word, span.first_word + span.n_words)
        ]
        assert len(hit_positions) == row.n_hit
        assert all(
            a.first_word + a.n_words < b.first_word
            for a, b in zip(row.spans, row.spans[1:])
        )
        actual.append((row.doc_id, row.n_words, hit_positions, row["items"]))
    expected = brute_force.contamination(CORPUS_ROWS, ITEMS, 10)
    assert sort_rows(actual) == sort_rows(
        (doc_id, n_words, sorted(hits), items)
        for doc_id, n_words, hits, items in expected
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_removes_contaminated_documents_or_spans(spark):
    items_df = spark.createDataFrame(
        [("q", "What is two plus two?")], "item_id string, text string"
    )
    docs_df = make_corpus_df(
        spark,
        [
            (1, "é😀: WHAT is two, plus two? Four.", None),
            (2, "What is two", None),
            (3, None, None),
        ],
    )
    filtered_df = decontamination.decontaminate(docs_df, items_df, window=4)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs_df.filter("doc_id > 1").collect()
    )
    redacted_df = decontamination.decontaminate(
        docs_df, items_df, window=4, remove="spans"
    )
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        "é😀: ? Four.",
        "What is two",
        None,
    ]


def test_empty_benchmark_removes_no_documents(spark, benchmark_items):
    assert decontamination.decontaminate(
        make_corpus_df(spark, CORPUS_ROWS), benchmark_items.limit(0)
    ).count() == len(CORPUS_ROWS)
