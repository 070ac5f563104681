"""Test the jobs and the pipeline on the sample corpus, edge-case rows and an empty table."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from issueclock.llm import jobs
from issueclock.llm.tasks import SLICE_BYTES
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    edge_case_rows,
    random_rows,
    split_normalized_words,
    random_text,
    split_on_whitespace,
    tokenizer_file,
    sort_rows,
)

JOBS = [
    jobs.source_mix,
    jobs.stratified_shards,
    jobs.compressed_tokens,
    jobs.paragraph_tokens,
    jobs.jaccard_components,
    jobs.license_labels,
    jobs.secret_spans,
    jobs.quality_verdicts,
    jobs.template_line_dedup,
    jobs.benchmark_overlap,
]


def table(data_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def write_data_folder(spark, data_dir, rows):
    make_corpus_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    items = [(1, random_rows(1)[0][1])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def sample(sample_dir):
    return sorted(table(sample_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return write_data_folder(spark, tmp_path_factory.mktemp("corpus"), [])


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_table_returns_no_rows(spark, no_documents, job):
    result_df = job(spark, no_documents)
    assert "doc_id" in result_df.columns and not result_df.collect()


def test_shard_records(spark, sample_dir, sample):
    rows = sorted(jobs.stratified_shards(spark, sample_dir).collect())
    assert [row[:3] for row in rows] == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sample
    ]
    assert Counter(row.shard for row in rows) == dict.fromkeys(
        range(40), len(sample) // 40
    )


def test_token_checksums(spark, sample_dir, sample):
    encodings = Tokenizer.from_file(tokenizer_file()).encode_batch(
        [text for _, text in sample], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_arrays), initial=0)
    assert sorted(jobs.compressed_tokens(spark, sample_dir).collect()) == [
        (doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, _), offset, token_ids in zip(sample, offsets, token_arrays)
    ]


def test_near_duplicates(spark, sample_dir, sample):
    assert sorted(
        jobs.jaccard_components(spark, sample_dir).collect()
    ) == brute_force.components(sample, 4, 0.85)


def test_license_labels(spark, sample_dir, sample):
    for row, (_, text) in zip(
        sorted(jobs.license_labels(spark, sample_dir).collect()), sample, strict=True
    ):
        phrases = brute_force.find_license_phrases(text)
        positions = [start for start, _ in phrases]
        labels = sorted({label for _, label in phrases})
        bounds = min(positions, default=None), max(positions, default=None)
        assert row[1:6] == (
            len(split_normalized_words(text)),
            len(positions),
            *bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))


def test_secret_spans(spark, sample_dir, sample):
    for row, (_, text) in zip(
        sorted(jobs.secret_spans(spark, sample_dir).collect()), sample, strict=True
    ):
        spans = brute_force.find_secrets_by_pattern(text)
        counts = Counter(span.split(":")[0] for span in spans)
        assert row[1:6] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest(spans),
            ",".join(spans),
        )


def test_benchmark_overlap(spark, sample_dir, sample):
    expected = brute_force.contamination(
        sample, table(sample_dir, "benchmark", "item_id", "text"), 10
    )
    assert [
        row[:6] for row in sorted(jobs.benchmark_overlap(spark, sample_dir).collect())
    ] == [
        (doc_id, n_words, len(hits), len(items), digest(items), bool(hits))
        for doc_id, n_words, hits, items in expected
    ]


def test_quality_verdicts_match_held_out_labels(spark, large_sample_dir):
    verdicts = {
        row.doc_id: row
        for row in jobs.quality_verdicts(spark, large_sample_dir).collect()
    }
    labels = table(large_sample_dir, "labels", "doc_id", "quality")
    good_predictions = [
        verdicts[i].kept for i, label in labels if label and not verdicts[i].base_failed
    ]
    bad_predictions = [verdicts[i].kept for i, label in labels if not label]
    assert np.mean(good_predictions) > 0.99 and np.mean(bad_predictions) < 0.1


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    clean_rows = random_rows(80)
    near_duplicate = (500, clean_rows[5][1] + " indeed", "wiki")
    data_dir = write_data_folder(
        spark, tmp_path, [*edge_case_rows(), *clean_rows, near_duplicate]
    )
    docs_df, id_counts_by_stage = jobs.read_documents(spark, data_dir), []
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, mixed, tokenized = id_counts_by_stage
    assert not filtered.keys() & {1, 2, 3, 4, 7, 8} and filtered.keys() >= {
        row[0] for row in clean_rows
    }
    assert filtered - deduplicated == {500: 1, 20: 1, 21: 1}
    assert deduplicated - decontaminated == {100: 1}
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert tokenized == mixed
    assert sort_rows(corpus_pipeline.run(spark, data_dir).collect()) == sort_rows(
        docs_df.collect()
    )


def test_each_stage_handles_edge_case_rows(spark, no_documents):
    docs_df = make_corpus_df(spark, edge_case_rows())
    counts = [
        stage(spark, docs_df, no_documents).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:3] == [8, 14, 16] and 0 < counts[3] <= 24 and counts[4] == 16


def test_token_shards_preserve_source_mix(spark, sample_dir, tmp_path):
    result_df = corpus_pipeline.run(
        spark, sample_dir, token_path=str(tmp_path / "tokens")
    )
    rows = result_df.orderBy("start").collect()
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert len(list(tmp_path.glob("tokens/shards/section=*"))) == 64
    assert (
        len({row.doc_id for row in rows})
        < len({(r.doc_id, r.shard) for r in rows})
        == len(rows)
    )

    documents = table(sample_dir, "documents", "doc_id", "source", "text")
    doc_stats = {
        doc_id: (source, len(split_on_whitespace(text)))
        for doc_id, source, text in documents
    }
    shard_words = Counter()
    source_words = Counter()
    max_doc_words = Counter()
    for row in rows:
        source, n_words = doc_stats[row.doc_id]
        shard_words[row.shard, source] += n_words
        source_words[source] += n_words
        max_doc_words[source] = max(max_doc_words[source], n_words)
    for source, total in source_words.items():
        assert all(
            abs(shard_words[n, source] - total / 64) <= max_doc_words[source] + 64
            for n in range(64)
        )


def test_text_larger_than_slice_is_not_truncated(spark, tmp_path):
    # The password is a dummy value for this test.
    rng = random.Random(1)
    suffix = f"{random_rows(1)[0][1]} password=q8Zr2LmX0vTb7NcY"
    text = f"{random_text(rng, 400_000)} {suffix}"
    assert len(text) > SLICE_BYTES
    rows = [(1, "short", "web"), (2, text, "web"), (3, f"Another start {text}", "web")]
    data_dir = write_data_folder(spark, tmp_path, rows)

    def get_long_text_row(job):
        return job(spark, data_dir).filter("doc_id = 2").first()

    tokens = Tokenizer.from_file(tokenizer_file()).encode(
        text, add_special_tokens=False
    )
    assert get_long_text_row(jobs.paragraph_tokens).n_tokens == len(tokens)
    assert (
        get_long_text_row(jobs.secret_spans).spans
        == f"assign:{len(text) - 25}:{len(text)}"
    )
    assert get_long_text_row(jobs.quality_verdicts)[1:6] == brute_force.base_signals(
        text
    )
    assert (
        get_long_text_row(jobs.benchmark_overlap).n_hit
        == len(split_normalized_words(suffix)) - 2
    )
    components = jobs.jaccard_components(spark, data_dir).collect()
    assert sorted(components) == brute_force.components(rows, 4, 0.85)
