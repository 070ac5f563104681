"""Store a corpus as a single stream of token ids, compressed per shard with Re-Pair.

The output is two Parquet tables, so Spark's commit protocol protects against executor failures:

``shards``  one row per few megabytes of text: its ``grammar`` (see :mod:`issueclock.llm.grammar`),
            ``doc_ids``, ``doc_lengths`` and ``n_tokens``, the ``part`` (Spark partition) it belongs
            to and its ``offset`` within that part; if the stream is divided into sections, the
            table is partitioned by ``section``
``parts``   the ``start`` of each part in the stream; written last to mark the output as complete
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from issueclock.llm.arrays import binary_array, lengths_to_offsets, run_offsets
from issueclock.llm.grammar import Grammar
from issueclock.llm.tasks import map_partitions, slice_batches, sanitize_text
from issueclock.llm.tokenizing import broadcast_tokenizer, worker_encoder

# Bytes of text per shard. Larger shards reuse more grammar rules but take more memory to build.
SHARD_BYTES = 4 * 1024 * 1024

_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "grammar binary, section int"
)
_PART_SCHEMA = "part int, start long"

# Write one row group per shard so that scans can skip the shards they don't need.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "1",
}


def _split_by_section(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = run_offsets(batch["section"].fill_null(-1).to_numpy())
        yield from (batch[start:stop] for start, stop in zip(offsets, offsets[1:]))


def _compress_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
) -> Iterator[dict]:
    offset = 0
    for shard in slice_batches(_split_by_section(batches), "text", shard_bytes):
        tokens = worker_encoder(tokenizer.value).encode(shard["text"])
        ids = np.insert(tokens.ids, tokens.bounds[1:], end_id)
        yield {
            "part": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": [shard["doc_id"].to_pylist()],
            "doc_lengths": [np.diff(tokens.bounds) + 1],
            "grammar": [Grammar.compress(ids).to_bytes()],
            "section": shard["section"][:1],
        }
        offset += len(ids)


def write_token_files(
    documents: DataFrame,
    path: str,
    *,
    end_id: int,
    tokenizer: str | None = None,
    shard_bytes: int = SHARD_BYTES,
    sections: tuple[str, str] | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write to a new directory in ``doc_id`` order.

    ``sections`` names two columns to sort by instead: the section number and the position within
    it. A null or empty text is encoded as just ``end_id``, and a text longer than ``shard_bytes``
    gets its own shard. Rows with a null id come first. Rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored, and empty input produces a directory with no
    shards.
    """
    spark = documents.sparkSession
    doc_id = col("doc_id").cast("long")
    section, position = map(col, sections) if sections else (lit(None), doc_id)
    df = documents.select(doc_id, sanitize_text(), section.cast("int"), position)
    df = df.toDF("doc_id", "text", "section", "place")
    sort_keys = "section", "place", xxhash64("text")
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    compress = partial(
        _compress_shards,
        tokenizer=broadcast_tokenizer(spark, tokenizer),
        end_id=end_id,
        shard_bytes=shard_bytes,
    )
    writer = map_partitions(sorted_df, compress, _SHARD_SCHEMA).write.options(
        **_FILE_OPTIONS
    )
    writer.parquet(f"{path}/shards", partitionBy="section" if sections else None)

    # One part per shuffle partition keeps this global window and the read-side broadcast small.
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    part_sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    cumulative_window = Window.partitionBy(lit(0)).orderBy("part")
    start = F.sum("size").over(cumulative_window) - col("size")
    part_sizes_df.select("part", start.alias("start")).write.parquet(f"{path}/parts")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the compressed shards, adding each shard's ``start`` position in the token stream."""
    parts_df = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    shards_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .join(broadcast(parts_df), "part")
    )
    return shards_df.withColumn("start", col("start") + col("offset"))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            shard = batch.slice(row_index, 1).to_pylist()[0]
            yield shard, Grammar.from_bytes(shard["grammar"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and decompress the token stream into one row per document.

    Returns ``doc_id``, ``start``, ``n_tokens``, ``section`` and ``ids`` (little-endian uint32).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, grammar in _iter_shards(batches):
            offsets = lengths_to_offsets(np.array(shard["doc_lengths"]))
            yield {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "section": [shard["section"]] * len(shard["doc_ids"]),
                "ids": binary_array(offsets, grammar.extract()),
            }

    schema = "doc_id long, start long, n_tokens long, section int, ids binary"
    return map_partitions(read_shards(spark, path), decode, schema)


def _shard_range_predicate(first: tuple[int, int], last: tuple[int, int]) -> Column:
    """Build an inclusive ``(part, offset)`` range filter that supports Parquet pushdown."""
    part, offset = col("part"), col("offset")
    at_or_after_first = (part > first[0]) | (part == first[0]) & (offset >= first[1])
    return at_or_after_first & (
        (part < last[0]) | (part == last[0]) & (offset <= last[1])
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)``, returning ``start`` and ``ids`` per overlapping shard.

    The shards are located from their metadata columns first, so only their grammars are read. An
    empty range, or one outside the stream, returns no rows.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, grammar in _iter_shards(batches):
            overlap_start = max(start, shard["start"])
            ids = grammar.extract(overlap_start - shard["start"], stop - shard["start"])
            yield {"start": [overlap_start], "ids": [ids.astype(np.int64)]}

    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    shards_df = read_shards(spark, path)
    shard_key = struct("part", "offset")
    key_range = (
        shards_df.filter(overlaps & (start < stop))
        .agg(F.min(shard_key), F.max(shard_key))
        .first()
    )
    matching_df = shards_df.filter(
        _shard_range_predicate(*key_range) if key_range[0] else lit(False)
    ).select("start", "grammar")
    return map_partitions(matching_df, decode, "start long, ids array<long>")
