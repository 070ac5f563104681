"""Convert documents to sets of word shingles, ordered by corpus-wide document frequency.

A shingle is a 64-bit hash of its words. Nearly all shingles occur in a single document and only
contribute to the size of its set. Counting therefore shuffles packed arrays instead of rows:

1. A task pre-aggregates a chunk of documents and sends each distinct shingle, with its count, to
   its hash bucket. Even a hot shingle reaches its bucket only once per chunk.
2. Each bucket sums the counts and responds to each chunk with those of its shingles that occur in
   multiple documents.
3. Each chunk's responses are joined with its manifest, which lists its documents, to build the sets.

A large corpus has so many buckets that each request would hold only one or two shingles. In that
case relays add an intermediate aggregation stage: each relay merges the requests from a subset of
chunks to a subset of buckets and forwards them. With b buckets, each chunk and each relay sends
about sqrt(b) messages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from issueclock.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    from_binary,
    row_sums,
    run_offsets,
    mix64,
)
from issueclock.llm.tasks import (
    select_id_and_text,
    map_groups,
    map_partitions,
    checkpoint_and_free_shuffles,
    slice_batches,
)
from issueclock.llm.words import NOT_SPACE, Words

# Maximum bytes of text per counting bucket. A task holds one bucket's shingles in memory at a time.
BUCKET_BYTES = 8 * 1024 * 1024
# Buckets are hash-partitioned, so each partition needs several of them to avoid skew.
_BUCKETS_PER_PARTITION = 4
# Maximum buckets a chunk addresses directly, at a few dozen shingles each. Above this, use relays.
DIRECT_BUCKETS = 8_192

# A counted shingle keeps this many low bits of its hash and stores the bit length of its document
# frequency (its level) in the high bits, so sorting a set puts its rarest shingles first.
LEVEL_SHIFT = 58

# `holders` are 16-bit: the document's index in its chunk, or the negated count if several documents
# in the chunk contain the shingle. Relay requests carry only negated counts, which are 64-bit.
# A manifest has `doc_ids` and `sizes`, plus one entry per (shingle, document) pair for shingles that
# occur in several of the chunk's documents.
_MESSAGE_SCHEMA = "bucket long, chunk long, shingles binary, holders binary, doc_ids array<long>, sizes binary"


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by hash."""
    words = Words.of(texts, NOT_SPACE, lower_ascii=True)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[words.ids]
    starts, lengths, doc_indices = words.windows(width)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        word_hash = word_hashes.take(starts + position, mode="clip")
        hashes = mix64(hashes + word_hash * (position < lengths))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = doc_indices[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return hashes[is_first], doc_indices[is_first].astype(np.int16)


def _build_messages(buckets, chunk_ids, offsets, shingles, holders) -> dict:
    nulls = [None] * len(buckets)
    return {
        "bucket": buckets,
        "chunk": chunk_ids,
        "shingles": binary_array(offsets, shingles),
        "holders": binary_array(offsets, holders),
        "doc_ids": nulls,
        "sizes": nulls,
    }


def _build_bucket_requests(
    sender_id: int, shingles: np.ndarray, holders: np.ndarray, buckets: int
) -> dict:
    """Split the sorted ``shingles`` by hash range into one request per non-empty bucket."""
    bucket_ids = (((shingles >> 32) * np.uint64(buckets)) >> 32).astype(np.int64)
    offsets = run_offsets(bucket_ids)
    bucket_ids = bucket_ids[offsets[:-1]]
    return _build_messages(
        bucket_ids, [sender_id] * len(bucket_ids), offsets, shingles, holders
    )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[dict]:
    for chunk_index, chunk in enumerate(slice_batches(batches, "text")):
        chunk_id = TaskContext.get().partitionId() << 32 | chunk_index
        hashes, doc_indices = _hash_shingles(chunk["text"], width)
        runs = run_offsets(hashes)
        distinct_hashes = hashes[runs[:-1]]
        counts = np.diff(runs)
        holders = np.where(counts > 1, -counts, doc_indices[runs[:-1]]).astype(np.int16)
        yield _build_bucket_requests(chunk_id, distinct_hashes, holders, buckets)

        # The manifest gets its own negative bucket id and passes through counting unchanged.
        is_multi_doc = np.repeat(counts > 1, counts)
        offsets = np.array([0, is_multi_doc.sum()])
        manifest = _build_messages(
            [-1 - chunk_id],
            [chunk_id],
            offsets,
            hashes[is_multi_doc],
            doc_indices[is_multi_doc],
        )
        yield manifest | {
            "doc_ids": [chunk["doc_id"].to_pylist()],
            "sizes": [np.bincount(doc_indices, minlength=len(chunk)).tobytes()],
        }


def _count_shingles(bucket: pa.Table, holder_type: type = np.int16) -> dict:
    if bucket["bucket"][0].as_py() < 0:
        return {name: bucket[name].combine_chunks() for name in bucket.column_names}
    offsets, hashes = from_binary(bucket["shingles"], np.uint64)
    _, holders = from_binary(bucket["holders"], holder_type)
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    totals = row_sums(np.maximum(-holders, 1)[order], runs)
    frequencies = np.empty(len(hashes), np.int64)
    frequencies[order] = np.repeat(totals, np.diff(runs))

    shared_indices = np.flatnonzero(frequencies > 1)
    levels = np.frexp(frequencies[shared_indices])[1].astype(np.uint64)
    counted_shingles = (levels << LEVEL_SHIFT) | _strip_level(hashes[shared_indices])
    bucket_ids = bucket["bucket"].to_numpy()
    chunk_ids = bucket["chunk"].to_numpy()
    return _build_messages(
        bucket_ids,
        chunk_ids,
        np.searchsorted(shared_indices, offsets),
        counted_shingles,
        holders[shared_indices],
    )


def _strip_level(shingles: np.ndarray) -> np.ndarray:
    return shingles & np.uint64((1 << LEVEL_SHIFT) - 1)


def _aggregate_relay_requests(relay: pa.Table, buckets: int) -> dict:
    """Merge a relay's requests, forwarding each distinct shingle once with its summed count."""
    _, hashes = from_binary(relay["shingles"], np.uint64)
    _, holders = from_binary(relay["holders"], np.int16)
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    totals = row_sums(np.maximum(-holders, 1)[order], runs)
    return _build_bucket_requests(
        relay["bucket"][0].as_py(), hashes[order[runs[:-1]]], -totals, buckets
    )


def _route_relay_responses(relay: pa.Table) -> dict:
    """Route a relay's bucket responses (rows with a null ``chunk``) to the requesting chunks."""
    is_response = np.asarray(relay["chunk"].is_null())
    requests = relay.filter(~is_response)
    responses = relay.filter(is_response)
    offsets, hashes = from_binary(requests["shingles"], np.uint64)
    _, holders = from_binary(requests["holders"], np.int16)
    _, counted_shingles = from_binary(responses["shingles"], np.uint64)
    match_indices = pc.index_in(
        _strip_level(hashes), pa.array(_strip_level(counted_shingles))
    )
    shared_indices = np.flatnonzero(match_indices.is_valid())
    counted_shingles = counted_shingles[match_indices.drop_null().to_numpy()]
    bucket_ids = requests["bucket"].to_numpy()
    chunk_ids = requests["chunk"].to_numpy()
    return _build_messages(
        bucket_ids,
        chunk_ids,
        np.searchsorted(shared_indices, offsets),
        counted_shingles,
        holders[shared_indices],
    )


def _count_by_relays(messages_df: DataFrame, fanout: int) -> DataFrame:
    """Return responses to requests for ``fanout`` hash ranges, counted in ``fanout ** 2`` buckets.

    Within each range, chunks are hash-partitioned across ``fanout`` relays. A relay therefore holds
    about as many shingles as a bucket, and a bucket receives a hot shingle at most ``fanout`` times.
    """
    messages_df = checkpoint_and_free_shuffles(messages_df)
    is_manifest = col("bucket") < 0
    relay_id = col("bucket") * fanout + pmod(xxhash64("chunk", "bucket"), fanout)
    requests_df = messages_df.filter(~is_manifest).withColumn("bucket", relay_id)
    aggregated_df = map_groups(
        requests_df,
        ["bucket"],
        partial(_aggregate_relay_requests, buckets=fanout**2),
        _MESSAGE_SCHEMA,
    )
    counted_df = map_groups(
        aggregated_df,
        ["bucket"],
        partial(_count_shingles, holder_type=np.int64),
        _MESSAGE_SCHEMA,
    )
    responses_df = counted_df.select(col("chunk").alias("bucket"), "shingles")
    combined_df = requests_df.unionByName(responses_df, allowMissingColumns=True)
    return map_groups(
        combined_df, ["bucket"], _route_relay_responses, _MESSAGE_SCHEMA
    ).union(messages_df.filter(is_manifest))


def _assemble_shingle_sets(chunk: pa.Table, threshold: Fraction) -> dict:
    is_manifest = chunk["bucket"].to_numpy() < 0
    manifest = chunk.filter(is_manifest)
    responses = chunk.filter(~is_manifest)
    _, counted_shingles = from_binary(responses["shingles"], np.uint64)
    _, holders = from_binary(responses["holders"], np.int16)
    multi_doc_shingles = counted_shingles[holders < 0]
    multi_doc_shingles = multi_doc_shingles[
        np.argsort(_strip_level(multi_doc_shingles))
    ]
    manifest_shingles = _strip_level(from_binary(manifest["shingles"], np.uint64)[1])
    manifest_shingles = multi_doc_shingles[
        np.searchsorted(_strip_level(multi_doc_shingles), manifest_shingles)
    ]
    shingles = np.append(counted_shingles[holders >= 0], manifest_shingles)
    doc_indices = np.append(
        holders[holders >= 0], from_binary(manifest["holders"], np.int16)[1]
    )

    doc_ids = manifest["doc_ids"][0].values
    _, sizes = from_binary(manifest["sizes"], np.int64)
    shared_counts = np.bincount(doc_indices, minlength=len(sizes))
    is_candidate = shared_counts * threshold.denominator >= sizes * threshold.numerator
    is_candidate &= np.asarray(doc_ids.is_valid())
    shingles = shingles[is_candidate[doc_indices]]
    doc_indices = doc_indices[is_candidate[doc_indices]]
    sorted_shingles = shingles[np.lexsort((shingles, doc_indices))]
    return {
        "doc_id": doc_ids,
        "size": sizes,
        "shared": binary_array(
            lengths_to_offsets(shared_counts * is_candidate), sorted_shingles
        ),
    }


def build_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and sorted ``shared`` shingles.

    ``shared`` is empty if the document shares too few shingles to reach the similarity
    ``threshold`` with any other document.
    """
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        -(-total_bytes // BUCKET_BYTES), _BUCKETS_PER_PARTITION * n_partitions
    )
    fanout = (
        n_buckets if n_buckets <= DIRECT_BUCKETS else math.ceil(math.sqrt(n_buckets))
    )
    emit_requests = partial(_emit_count_requests, width=width, buckets=fanout)
    # Sort within partitions so that a retried task produces the same chunks.
    texts_df = select_id_and_text(documents).sortWithinPartitions(
        "doc_id", xxhash64("text")
    )
    requests_df = map_partitions(texts_df, emit_requests, _MESSAGE_SCHEMA)
    if fanout == n_buckets:
        responses_df = map_groups(
            requests_df, ["bucket"], _count_shingles, _MESSAGE_SCHEMA
        )
    else:
        responses_df = _count_by_relays(requests_df, fanout)
    assemble_sets = partial(_assemble_shingle_sets, threshold=threshold)
    return map_groups(
        responses_df, ["chunk"], assemble_sets, "doc_id long, size long, shared binary"
    )
