"""Ready-to-run jobs, each applying one operator to a full table in a data directory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from issueclock.llm import (
    attribution,
    decontamination,
    filter_audit,
    jaccard,
    licenses,
    line_templates,
    mixing,
    neighbors,
    prefix_trie,
    quality,
    secret_scan,
    sharding,
    token_files,
)
from issueclock.llm.license_rules import FAMILY_SIGNATURES, SIGNATURES
from issueclock.llm.tasks import SLICE_ROWS, map_partitions
from issueclock.sources import storage
from issueclock.sources.tables import repartition_to_cores

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_REPEATS = 2
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/documents.parquet"
    return repartition_to_cores(spark.read.parquet(path), path)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")


def build_standard_mixture(documents: DataFrame) -> mixing.Mixture:
    """Build a source mixture with cyclic weights of 5, 2 and 1.

    The budget is 150% of the corpus word count, and each source is capped at twice its own count.
    """
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.mix_sources(
        documents, weights, scale=MIX_SCALE, max_repeats=MAX_REPEATS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards in the standard mixture."""
    return build_standard_mixture(read_documents(spark, data_dir)).documents.drop("key")


def stratified_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, with equal row counts and stratification by source.

    ``size`` is the text's UTF-8 length plus a 16-byte record header. Shards are balanced by
    ``rows``, so adding one would move documents between existing shards; ``grown_shard`` is
    therefore null.
    """
    records = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (coalesce(octet_length("text"), lit(0)) + 16).cast("long").alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(storage.checkpointed(records), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def write_and_list_tokens(
    documents: DataFrame,
    path: str | None = None,
    tokenizer: str | None = None,
    sections: tuple[str, str] | None = None,
) -> DataFrame:
    """Write token files, by default to the scratch directory, and summarize them per document."""
    spark = documents.sparkSession
    path = path or storage.scratch_path(spark, "tokens")
    options = {"end_id": END_ID, "tokenizer": tokenizer, "sections": sections}
    token_files.write_token_files(documents, path, **options)
    stored_tokens = token_files.read_token_files(spark, path)
    section_columns = [col("section").alias(sections[0])] if sections else []
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), *section_columns
    )


def compressed_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Store token ids as Re-Pair grammars and read back each document's offset and checksum."""
    return write_and_list_tokens(read_documents(spark, data_dir), path, tokenizer)


def paragraph_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: str = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count each document's tokens by paragraph."""
    documents = read_documents(spark, data_dir)
    return attribution.count_tokens_by_section(
        documents, rule=rule, tokenizer=tokenizer
    )


def jaccard_components(
    spark: SparkSession, data_dir: str, *, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    documents = read_documents(spark, data_dir)
    return jaccard.find_similarity_components(
        documents, width=width, threshold=threshold
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document.

    The base columns count generic license family phrases, such as "MIT license", even when a more
    specific signature suppresses them. ``labels`` includes both those matches and the detections;
    ``resolved_labels`` includes only the detections.
    """
    family_rules = [SIGNATURES.index(signature) for signature in FAMILY_SIGNATURES]
    base_matches = F.filter("matches", lambda match: match["rule"].isin(family_rules))
    scanned = licenses.scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(concat("base.label", "detections.label")).alias("labels"),
        "score",
        _join_sorted_distinct(col("detections.label")).alias("resolved_labels"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, without the secret values.

    ``base_sha256`` is the hash of the spans detected by pattern matching alone.
    """

    def filter_spans(condition) -> Column:
        return F.filter("spans", condition)

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(filter_spans(lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = filter_spans(lambda span: span["kind"] != secret_scan.NOVEL)
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, secret_scan.SHAPES),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.NOVEL),
        size(filter_spans(lambda span: span["suspicious"]))
        .cast("long")
        .alias("n_suspicious"),
        array_max("spans.novelty").alias("max_novelty"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's filter decision, main signals and probability of being high quality."""
    return quality.score_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from all but one document."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return line_templates.find_boilerplate(documents, keep_one=True).remove(documents)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap a ``benchmark`` item, and list the spans to remove."""
    contamination = decontamination.find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), window=window
    )
    spans = transform("spans", lambda span: concat_ws(":", span["start"], span["end"]))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        array_join(spans, ",").alias("removal_spans"),
    )


def _hash_node_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Incrementally compute one SHA-256 for each run of consecutive rows with the same node."""

    def iter_digests() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, chunks in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(chunks)[2].encode())
            for *_, ids in chunks:
                digest.update(f",{ids}".encode())
            yield *node_key, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, SLICE_ROWS)):
        yield dict(zip(("conv_id", "depth", "ends_sha256"), zip(*rows)))


def describe_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the nodes of the conversation prefix trie, counting each byte as one token.

    ``ends_sha256`` is the hash of the sorted, comma-separated ids of the conversations that end at
    a node, so two tries can be compared without listing those ids.
    """
    trie = prefix_trie.build_prefix_trie(turns, conversations)
    key_columns = ["conv_id", "depth"]
    id_chunks = (
        trie.endings.repartition(*key_columns)
        .sortWithinPartitions(*key_columns, get("ended", 0))
        .select(
            *key_columns,
            array_join(col("ended").cast("array<string>"), ",").alias("ids"),
        )
    )
    digests = map_partitions(
        id_chunks, _hash_node_runs, "conv_id long, depth long, ends_sha256 string"
    )
    nodes = trie.nodes.withColumnRenamed("saved_bytes", "saved_tokens").drop("n_bytes")
    return nodes.join(digests, key_columns, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prefix in ``conversations``, with its usage and the tokens it saves."""
    return describe_prefixes(
        spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` nearest ``embeddings`` for each vector with an id divisible by ``query_every``."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return neighbors.build_hash_index(vectors).nearest(queries, k)


def filter_interactions(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Report, per source, what each of the five filters removes at each step of every ordering.

    Given a dedicated ``folder``, later runs are incremental and read only newly added files.
    """
    base_dir = data_dir.rstrip("/")
    audit = filter_audit.FilterAudit(
        spark, folder or storage.scratch_path(spark, "audit")
    )
    audit.catch_up(
        f"{base_dir}/documents.parquet",
        spark.read.parquet(f"{base_dir}/labels.parquet"),
    )
    return audit.report()
