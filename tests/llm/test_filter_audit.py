"""Compare the streaming filter audit with applying the filters sequentially in every order."""

import os
import random
import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from issueclock.llm import filter_audit, jobs, jobs_sql
from issueclock.llm.filter_audit import FilterAudit
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    random_rows,
    random_text,
    split_on_whitespace,
    sort_rows,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EXTRA_COLUMNS = [
    *CONFLICTING_COLUMNS,
    "part",
    "failed",
    "good",
    "toxic",
    "documents",
    "bucket",
    "n_capitals",
]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


def write_input_file(input_dir, file_index, rows):
    """Write a Parquet file, setting its mtime so files are read in ``file_index`` order."""
    dtypes = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    columns = {
        name: pa.array([r[n] for r in rows], dtypes[name])
        for n, name in enumerate(dtypes)
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in EXTRA_COLUMNS
    }
    input_dir.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), input_dir / f"{file_index}.parquet")
    os.utime(input_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index))


def failed_filters(doc_id, text, rows):
    words, text = split_on_whitespace(text), text or ""
    same_text_ids = [
        row_id
        for row_id, row_text, _ in rows
        if (row_text or "") == text and row_id is not None
    ]
    failed = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {filter_id for filter_id in failed if failed[filter_id]}


def brute_force_audit(rows, labels=()):
    good_ids = {doc_id for doc_id, quality, _ in labels if quality == 1} - {None}
    toxic_ids = {doc_id for doc_id, _, is_toxic in labels if is_toxic == 1} - {None}
    filter_results = [
        (source or "", doc_id, failed_filters(doc_id, text, rows))
        for doc_id, text, source in rows
    ]
    steps, shapley = [], Counter()
    for part in {part for part, _, _ in filter_results}:
        part_docs = [
            (doc_id, failed)
            for source, doc_id, failed in filter_results
            if source == part
        ]
        for order in permutations("ABCDE"):
            remaining = part_docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                n_redundant = sum(filter_id in failed for _, failed in part_docs) - len(
                    removed
                )
                n_unique = sum(failed == {filter_id} for _, failed in part_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    *removed_by_label,
                )
                steps.append((filter_id, part, "".join(order), step, *counts))
                shapley[part, filter_id] += len(removed)
    return sort_rows(
        (*row, shapley[row[0], filter_id], filter_id) for filter_id, *row in steps
    )


def mixed_corpus(count):
    """Generate rows and labels for every combination of filter failures, mostly duplicate texts."""
    rng = random.Random(5)
    texts = [
        apply_case((random_text(rng, length) + " ") * repeats) + suffix
        for length in (30, 250)
        for repeats in (1, 3)
        for apply_case in (str, str.upper)
        for suffix in ("", "50%", "", "a|b")
    ]
    rows = [
        (2**60 + n, rng.choice(texts), rng.choice(["a", "a", "b", None]))
        for n in range(count)
    ]
    labels = [
        (row[0], rng.randint(0, 1), rng.choice([0, 1, None])) for row in rows[::2]
    ]
    return rows, labels


def test_out_of_order_files_match_full_table_audit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "TEXTS_PER_STATE_ROW", 16)
    rows, labels = mixed_corpus(120)
    random.Random(1).shuffle(rows)
    for file_index in range(6):
        write_input_file(tmp_path / "files", file_index, rows[file_index::6])
    audit = FilterAudit(spark, str(tmp_path / "audit"))
    query = audit.catch_up(
        str(tmp_path / "files"), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert len(query.recentProgress) == 3
    assert sort_rows(audit.report().collect()) == brute_force_audit(rows, labels)


def test_smaller_id_retracts_previous_mask_across_batch_replay(spark, tmp_path):
    input_dir = tmp_path / "files"
    labels_df = spark.createDataFrame([(9, 1, 0)], LABELS_SCHEMA)

    def run_audit():
        audit = FilterAudit(spark, str(tmp_path / "audit"))
        query = audit.catch_up(str(input_dir), labels_df)
        return audit, sum(progress.numInputRows for progress in query.recentProgress)

    write_input_file(input_dir, 0, [(9, "same words", "late")])
    assert run_audit()[0].counters().collect() == [("late", 1, 1, 1, 0)]
    write_input_file(input_dir, 1, [(3, "same words", "early")])
    assert run_audit()[1] == 1
    for name in ("1", ".1.crc"):
        (tmp_path / "audit" / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    audit, n_replayed = run_audit()
    assert n_replayed == 1
    assert sorted(audit.changes().where("batch = 1").collect()) == [
        (1, "early", 1, 1, 0, 0),
        (1, "late", 1, -1, -1, 0),
        (1, "late", 17, 1, 1, 0),
    ]
    assert sorted(audit.counters().collect()) == [
        ("early", 1, 1, 0, 0),
        ("late", 17, 1, 1, 0),
    ]


def test_hot_key_is_aggregated_before_shuffle():
    skewed_pdf = pd.DataFrame(
        {"text_key": "k", "doc_id": range(5_000, 0, -1), "part": "a", "failed": 1}
    )
    skewed_pdf = skewed_pdf.assign(documents=1, good=1, toxic=0, bucket=0)
    result_pdf = pd.concat(filter_audit._deduplicate_locally([skewed_pdf], copy_bit=16))
    assert result_pdf[["failed", "documents", "good"]].values.tolist() == [
        [1, 1, 1],
        [17, 4_999, 4_999],
    ]
    assert result_pdf.doc_id.iloc[0] == 1


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [*edge_case_rows(), (30, "Long é " * 400_000, "web"), (None, "one", "web")]
    rows += [(19, rows[11][1], "wiki"), *random_rows(5)]
    labels = [
        (20, 1, 1),
        (20, 0, 0),
        (1, None, 1),
        (None, 1, 1),
        (777, 1, 0),
        (2, 1, None),
    ]
    write_input_file(tmp_path / "files", 0, rows[1:13])
    write_input_file(tmp_path / "files", 1, [])
    write_input_file(tmp_path / "files", 2, [rows[0], *rows[13:]])
    audit = FilterAudit(spark, str(tmp_path / "audit"))
    audit.catch_up(
        str(tmp_path / "files"), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert sort_rows(audit.report().collect()) == brute_force_audit(rows, labels)


def test_small_state_store_does_not_preallocate_disk_per_partition(spark, tmp_path):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    write_input_file(tmp_path / "files", 0, random_rows(5))
    FilterAudit(spark, str(tmp_path / "audit")).catch_up(str(tmp_path / "files"))
    allocated_bytes = [
        path.stat().st_blocks * 512
        for path in set(local_dir.rglob("MANIFEST-*")) - existing_manifests
    ]
    assert allocated_bytes and max(allocated_bytes) < 256 * 1024


def test_empty_input_returns_empty_report(spark, tmp_path):
    audit = FilterAudit(spark, str(tmp_path / "audit"))
    assert audit.report().collect() == []
    write_input_file(tmp_path / "files", 0, [])
    audit.catch_up(str(tmp_path / "files"))
    assert audit.report().collect() == []


def test_different_filters_require_separate_audit_dir(spark, tmp_path):
    input_dir = str(tmp_path / "files")
    audit_dir = str(tmp_path / "audit")
    write_input_file(
        tmp_path / "files", 0, [(1, "x", "a"), (2, "x", "a"), (3, "long", "a")]
    )
    audit = FilterAudit(spark, audit_dir, {"S": "n_characters < 2"}, "K")
    audit.catch_up(input_dir)
    removed_df = audit.report().select("filter_order", "step", "removed")
    assert sorted(removed_df.collect()) == [
        ("KS", 1, 1),
        ("KS", 2, 1),
        ("SK", 1, 2),
        ("SK", 2, 0),
    ]
    with pytest.raises(ValueError, match="other filters"):
        FilterAudit(spark, audit_dir).catch_up(input_dir)
    with pytest.raises(ValueError, match="too many"):
        FilterAudit(spark, audit_dir, dict.fromkeys("UVWXYZ", "true"))


def test_sample_audit_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "labels"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(jobs_sql.FILTER_INTERACTIONS)
        columns = expected.columns
        rows = expected.fetchall()
    result_df = jobs.filter_interactions(spark, sample_dir)
    assert (result_df.columns, sort_rows(result_df.collect())) == (
        columns,
        sort_rows(rows),
    )
