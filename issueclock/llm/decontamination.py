"""Find and remove passages of benchmark items in training documents.

Each task processes its documents one shard at a time and builds one FM-index over the shard's
words. The benchmark is then scanned block by block. Its n-grams are looked up by backward search,
skipping any that contain a bigram absent from the shard. Matches are located, and overlapping or
adjacent ones are merged into spans. The corpus is read once and is never shuffled or copied.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    col,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from issueclock.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    list_array,
    offsets_to_row_indices,
    pack_keys,
    concat_ranges,
    row_sums,
    struct_array,
    unpack_keys,
)
from issueclock.llm.fm_index import FmIndex
from issueclock.llm.tasks import make_text_udf, sanitize_text
from issueclock.llm.words import ALPHANUMERIC, Words, character_offsets
from issueclock.sources import storage

# Approximate text size of each benchmark block sent to executor disks. A task memory-maps one
# block at a time.
BLOCK_BYTES = 16 * 1024 * 1024

_SEPARATOR, _FIRST_WORD = 1, 2
_BIGRAM_HASH_BITS = 22
_CONTAMINATION_SCHEMA = (
    "struct<n_words: long, n_hit: long, items: array<string>, "
    "spans: array<struct<start: long, end: long, first_word: long, n_words: long>>>"
)


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of one benchmark block, as ranges of ``ids``; ``owns`` maps each to its item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owns: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkNgrams:
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC, lower_ascii=True)
        ngram_arrays = (values.astype(np.int32) for values in words.windows(window))
        return cls(
            items["item_id"].combine_chunks(),
            words.vocabulary,
            words.ids,
            *ngram_arrays,
        )

    def send(self, spark: SparkSession) -> str:
        """Distribute the block to the executors as an Arrow file and return its file name."""
        columns = [pa.array(getattr(self, field.name)) for field in fields(self)]
        row = {
            str(i): list_array([0, len(column)], column)
            for i, column in enumerate(columns)
        }
        batch = pa.record_batch(row)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        path = f"{storage.scratch_path(spark, 'phrases')}.arrow"
        storage.write_bytes(spark, path, sink.getvalue().to_pybytes())
        spark.sparkContext.addFile(path)
        return path.rpartition("/")[2]

    @classmethod
    def open(cls, file_name: str) -> _BenchmarkNgrams:
        batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(file_name))).get_batch(0)
        item_ids, vocabulary, *numeric_columns = (
            column.values for column in batch.columns
        )
        return cls(
            item_ids, vocabulary, *(column.to_numpy() for column in numeric_columns)
        )


def _iter_ngram_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkNgrams]:
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text") + 32)).first()[0] or 1
    n_blocks = -(-total_bytes // block_bytes)
    for block_id in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        yield _BenchmarkNgrams.of(items_df.filter(in_block).toArrow(), window)


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent symbols. The multipliers are two of xxHash's primes."""
    symbols = symbols.astype(np.uint32)
    hashes = (symbols[:-1] * np.uint32(2_654_435_761) + symbols[1:]) * np.uint32(
        2_246_822_519
    )
    return hashes >> (32 - _BIGRAM_HASH_BITS)


def _find_occurrences(
    words: Words, index: FmIndex, bigram_filter: np.ndarray, ngrams: _BenchmarkNgrams
) -> tuple[np.ndarray, ...]:
    """Return each match's first word index and length, then the distinct (document, item) pairs."""
    shard_word_ids = pc.index_in(
        ngrams.vocabulary, value_set=words.vocabulary
    ).fill_null(-_FIRST_WORD)
    symbols = (shard_word_ids.to_numpy() + _FIRST_WORD)[ngrams.ids]
    cum_misses = lengths_to_offsets(~bigram_filter[_hash_bigrams(symbols)])
    candidates = np.flatnonzero(
        cum_misses[ngrams.starts] == cum_misses[ngrams.starts + ngrams.lengths - 1]
    )
    rows, counts = index.search(
        symbols, ngrams.starts[candidates], ngrams.lengths[candidates]
    )
    candidates = candidates[counts > 0]
    rows = rows[counts > 0]
    counts = counts[counts > 0]

    # Identical n-grams share the same suffix array rows, so deduplicate before locating them.
    lengths = ngrams.lengths[candidates]
    keys = pack_keys(rows, lengths)
    _, unique_idx, inverse_idx = np.unique(keys, return_index=True, return_inverse=True)
    positions = index.locate(concat_ranges(rows[unique_idx], counts[unique_idx]))
    match_ngrams = offsets_to_row_indices(lengths_to_offsets(counts[unique_idx]))
    match_docs = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    posting_ngrams, posting_docs = unpack_keys(
        np.unique(pack_keys(match_ngrams, match_docs))
    )
    offsets = np.searchsorted(posting_ngrams, np.arange(len(unique_idx) + 1))
    ngram_idx, item_idx = unpack_keys(
        np.unique(pack_keys(inverse_idx, ngrams.owns[candidates]))
    )
    doc_counts = np.diff(offsets)[ngram_idx]
    pairs = np.unique(
        pack_keys(
            posting_docs[concat_ranges(offsets[ngram_idx], doc_counts)],
            np.repeat(item_idx, doc_counts),
        )
    )
    return (
        positions - match_docs,
        lengths[unique_idx][match_ngrams],
        *unpack_keys(pairs),
    )


def _search_shard(texts: pa.Array, blocks: Sequence[str]) -> pa.Array:
    words = Words.of(texts, ALPHANUMERIC, lower_ascii=True)
    symbols = np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _SEPARATOR)
    index = FmIndex(symbols)
    bigram_filter = np.zeros(1 << _BIGRAM_HASH_BITS, bool)
    bigram_filter[_hash_bigrams(symbols)] = True

    size = len(words.ids) + 1
    coverage_deltas = np.zeros(size, np.int64)
    doc_idx_chunks = []
    item_id_chunks = []
    for ngrams in map(_BenchmarkNgrams.open, blocks):
        first_words, lengths, doc_idx, item_idx = _find_occurrences(
            words, index, bigram_filter, ngrams
        )
        coverage_deltas += np.bincount(first_words, minlength=size) - np.bincount(
            first_words + lengths, minlength=size
        )
        doc_idx_chunks.append(doc_idx)
        item_id_chunks.append(ngrams.item_ids.take(item_idx))

    is_hit = np.cumsum(coverage_deltas) > 0
    continues_span = np.append(False, is_hit[1:] & is_hit[:-1])
    continues_span[words.bounds] = False
    span_first_words = np.flatnonzero(is_hit & ~continues_span)
    span_last_words = np.flatnonzero(is_hit[:-1] & ~continues_span[1:])
    span_offsets = np.searchsorted(span_first_words, words.bounds)
    span_docs = offsets_to_row_indices(span_offsets)

    text_offsets, text_bytes = from_binary(texts, np.uint8)
    byte_offsets = np.stack(
        [
            text_offsets[span_docs],
            words.starts[span_first_words],
            words.ends[span_last_words],
        ]
    )
    doc_starts, starts, ends = character_offsets(text_bytes, byte_offsets)
    span_lengths = span_last_words - span_first_words + 1
    spans = struct_array(
        start=starts - doc_starts,
        end=ends - doc_starts,
        first_word=span_first_words - words.bounds[span_docs],
        n_words=span_lengths,
    )
    doc_idx = np.concatenate(doc_idx_chunks)
    item_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    return struct_array(
        n_words=words.counts,
        n_hit=row_sums(span_lengths, span_offsets),
        items=list_array(
            item_offsets, pa.concat_arrays(item_id_chunks).take(np.argsort(doc_idx))
        ),
        spans=list_array(span_offsets, spans),
    )


def _search_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return two struct columns: ``row`` (the input row) and ``found`` (its matches)."""
    if window < 1:
        raise ValueError("window must be positive")
    spark = documents.sparkSession
    blocks = [
        block.send(spark)
        for block in _iter_ngram_blocks(benchmark, window, block_bytes)
    ]
    matches = make_text_udf(
        spark, partial(_search_shard, blocks=blocks), _CONTAMINATION_SCHEMA
    )(sanitize_text())
    results_df = documents.select(struct("*").alias("row"), matches.alias("found"))
    items = array_sort(array_compact(array_distinct("found.items")))
    return results_df.withColumn("found", col("found").withField("items", items))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``items`` and merged ``spans`` per row.

    ``benchmark`` has the columns ``item_id`` and ``text``. An n-gram is ``window`` consecutive
    words of an item, or the whole item if it is shorter. A word counts as a hit if it lies within
    an n-gram match. ``items`` holds distinct, sorted strings; an item with a null id produces hits
    but isn't listed. Each span has ``start`` and ``end`` in code points, ``first_word`` and
    ``n_words``.

    Null and empty texts in either input have no words. A very long text gets its own shard. Rows
    are processed independently, so null and duplicate ids pass through. Other columns are ignored,
    and an empty input returns no rows.
    """
    results_df = _search_documents(
        documents.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return results_df.select("row.doc_id", "found.*")


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(text).cast("long"))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substr(text, start + 1, end - start)
    )
    return when(F.size(spans) == 0, text).otherwise(array_join(clean_segments, ""))


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    remove: str = "documents",
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop contaminated rows, or with ``remove="spans"`` strip only the matched text from them.

    All columns are preserved. See :func:`find_contamination` for the matching rules.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    results_df = _search_documents(documents, benchmark, window, block_bytes)
    if remove == "documents":
        return results_df.filter(col("found.n_hit") == 0).select("row.*")
    cleaned_row = col("row").withField(
        "text", _remove_spans(col("row.text"), col("found.spans"))
    )
    return results_df.select(cleaned_row.alias("row")).select("row.*")
