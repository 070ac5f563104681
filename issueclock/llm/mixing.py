"""Mix sources to target weights by Sainte-Laguë apportionment of equal-sized blocks.

Weights are converted to a target word count per source. The mixture is a sequence of blocks, each
allocated to the source with the highest quotient ``target / (2 * allocated_blocks + 1)``. Shards are
contiguous ranges of that sequence, so each has integer quotas that match the mixture, and rounding
errors never accumulate. A source fills its quota from its documents in seeded shuffle order, and
starts another epoch if they are exhausted.

Only the DataFrame API is used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from issueclock.llm.running import shuffle_key, slice_bits, with_running_total
from issueclock.llm.words import NOT_SPACE
from issueclock.sources.storage import checkpointed

# Capped because a single task apportions each shard, and one row per source is broadcast.
MAX_SOURCES = 200_000
# Broadcast up to this many quotas (one per shard and source); above it, use a regular join.
MAX_BROADCAST_QUOTAS = 2_000_000


def _all_sources_window() -> WindowSpec:
    return Window.partitionBy(lit(0))


def word_count(text: str = "text") -> Column:
    return coalesce(regexp_count(text, lit(f"{NOT_SPACE}+")), lit(0)).cast("long")


def _order_key(seed: int) -> Column:
    return shuffle_key(seed, col("text")).alias("key")


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner", use_broadcast: bool = True
) -> DataFrame:
    renamed_df = lookup_df.withColumnRenamed("source", "same_source")
    join_condition = col("source").eqNullSafe(col("same_source"))
    joined_df = df.join(
        broadcast(renamed_df) if use_broadcast else renamed_df, join_condition, how
    )
    return joined_df.drop("same_source")


def _with_shard_ranges(
    df: DataFrame, quotas_df: DataFrame, block_size: int
) -> DataFrame:
    """Add ``stretches``: the source's word range [``low``, ``high``) in each ``shard``."""
    low = col("first_block") * block_size
    high = low + col("blocks") * block_size
    shard_range = struct("shard", low.alias("low"), high.alias("high"))
    nonzero_quotas_df = quotas_df.filter(col("blocks") > 0)
    ranges_df = nonzero_quotas_df.groupBy("source").agg(
        sort_array(collect_list(shard_range)).alias("stretches")
    )
    use_broadcast = nonzero_quotas_df.count() <= MAX_BROADCAST_QUOTAS
    return _join_on_source(df, checkpointed(ranges_df), "left", use_broadcast)


def _pieces(max_repeats: int) -> Column:
    """Intersect a document's word range with the shard ranges (``stretches``) in each epoch."""

    def get_epoch_spans(epoch: Column) -> Column:
        start = epoch * col("source_size") + col("before")
        end = start + col("size")

        def intersect_range(shard_range: Column) -> Column:
            low = greatest(start, shard_range["low"])
            high = least(end, shard_range["high"])
            return struct(shard_range["shard"], low - start, high - low)

        overlapping_ranges = F.filter(
            "stretches", lambda r: (r["low"] < end) & (r["high"] > start)
        )
        return transform(overlapping_ranges, intersect_range)

    spans_per_epoch = transform(sequence(lit(0), lit(max_repeats - 1)), get_epoch_spans)
    spans = coalesce(when(col("size") > 0, flatten(spans_per_epoch)), array())
    return spans.cast("array<struct<shard: int, first_word: long, n_words: long>>")


def _validate_sources(sources_df: DataFrame) -> DataFrame:
    sources_df = checkpointed(sources_df)
    if (count := sources_df.count()) > MAX_SOURCES:
        raise ValueError(
            f"{count} sources; group them into at most {MAX_SOURCES} to weigh them"
        )
    return sources_df


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = _validate_sources(documents.select("source").distinct())
    source_index = (
        row_number().over(_all_sources_window().orderBy(asc_nulls_last("source"))) - 1
    )
    weight_array = lit([float(weight) for weight in weights])
    return sources_df.select(
        "source", get(weight_array, source_index % len(weights)).alias("weight")
    )


def compute_capped_targets(
    sources_df: DataFrame, scale: float, max_repeats: int
) -> DataFrame:
    """Add ``target``: ``scale`` times the total ``source_size``, distributed by ``weight``.

    Each source is capped at ``max_repeats`` times its size; the excess is redistributed by weight.
    """
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(max_repeats)).otherwise(0.0)
    # Water-filling: sources reach their caps in this order. Assuming all preceding sources are
    # capped gives a candidate level (words per unit weight) for the rest; the true level is the
    # maximum of these.
    saturation_window = _all_sources_window().orderBy(try_divide(cap, weight), "source")
    cumulative_window = saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_words = F.sum("source_size").over(_all_sources_window()) * scale - (
        F.sum(cap).over(cumulative_window) - cap
    )
    remaining_weight = F.sum(weight).over(_all_sources_window()) - (
        F.sum(weight).over(cumulative_window) - weight
    )
    levels_df = sources_df.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least(cap, F.max("level").over(_all_sources_window()) * weight)
    return levels_df.withColumn("target", target).drop("level")


def allocate_sainte_lague(
    targets_df: DataFrame, block_size: int, shards: int
) -> DataFrame:
    """Allocate each shard's blocks among the sources with a positive target.

    Returns ``shard``, ``source``, the number of ``blocks`` and the ``first_block`` offset. Tied
    quotients are broken by source in code point order, with nulls last.
    """
    target = col("target")
    total_target = F.sum("target").over(_all_sources_window())
    shares_df = targets_df.filter(target > 0).select(
        "source",
        "target",
        (target / total_target).alias("share"),
        F.count("*").over(_all_sources_window()).alias("parties"),
        F.round(total_target / block_size).cast("long").alias("all_blocks"),
    )
    # `house` is the cumulative block count through the end of a shard. The cutoff quotient is
    # within `parties` (the source count) blocks of the proportional one, so only the candidate
    # blocks in that margin need ranking.
    cumulative_blocks = col("house")
    margin = col("parties")
    share = col("share")
    shard_window = Window.partitionBy("shard")
    candidates_df = (
        shares_df.withColumn("shard", explode(sequence(lit(0), lit(shards - 1))))
        .withColumn("house", expr(f"all_blocks * (shard + 1) div {shards}"))
        .withColumn(
            "sure", greatest(floor((cumulative_blocks - margin) * share), lit(0))
        )
        .withColumn("open", cumulative_blocks - F.sum("sure").over(shard_window))
        .withColumn(
            "seat",
            explode(sequence("sure", ceil((cumulative_blocks + margin) * share))),
        )
    )
    quotient_window = shard_window.orderBy(
        (target / (2 * col("seat") + 1)).desc(), asc_nulls_last("source")
    )
    cumulative_quotas_df = (
        candidates_df.withColumn(
            "wins", row_number().over(quotient_window) <= col("open")
        )
        .groupBy("shard", "source")
        .agg((F.max("sure") + count_if("wins")).alias("won"))
    )
    preceding_blocks = lag("won", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return cumulative_quotas_df.select(
        "shard",
        "source",
        (col("won") - preceding_blocks).alias("blocks"),
        preceding_blocks.alias("first_block"),
    )


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a data mixture.

    ``quotas`` is the result of :func:`allocate_sainte_lague`. ``documents`` has one row per input
    row: ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, ``key`` (the
    seeded sort key within the source), ``position`` (the word offset in that order), ``pieces``
    (the spans assigned to shards, as ``shard``, ``first_word``, ``n_words``), and ``taken`` (the
    total words in those spans).
    """

    quotas: DataFrame
    documents: DataFrame
    block_size: int
    seed: int

    def placements(self) -> DataFrame:
        """Return one row per span: ``shard``, ``source``, ``doc_id``, ``first_word``, ``n_words``."""
        spans_df = self.documents.select("source", "doc_id", inline("pieces"))
        return spans_df.select("shard", "source", "doc_id", "first_word", "n_words")

    def resample(self, documents: DataFrame) -> DataFrame:
        """Repeat each input row as many times as the plan samples it, preserving all columns.

        The document at each source's quota boundary is included if at least half of it is sampled.
        Rows without words are dropped. To avoid shuffling text, rows are selected by a cutoff in
        each source's seeded order, so rows with the same id, text and source all get the same
        repeat count as the first of them.
        """
        n_copies = F.round(col("taken") / col("size")).cast("int")
        cutoffs_df = (
            self.documents.filter(col("size") > 0)
            .groupBy("source")
            .agg(F.max(struct(n_copies.alias("copies"), "key")))
            .toDF("source", "cut")
        )
        keyed_df = documents.filter(col("text").rlike(NOT_SPACE)).select(
            struct("*").alias("row"), "source", _order_key(self.seed)
        )
        repeat_count = col("cut.copies") - (col("key") > col("cut.key")).cast("int")
        exploded_repeats = explode(array_repeat(lit(0), repeat_count))
        return (
            _join_on_source(keyed_df, cutoffs_df)
            .select("row", exploded_repeats)
            .select("row.*")
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    max_repeats: int = 2,
    block_size: int = 32,
    shards: int = 64,
    seed: int = 42,
) -> Mixture:
    """Plan a mixture of ``scale`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns. Each source is sampled to within about one
    block of its target, and no document is sampled more than ``max_repeats`` times. Null is treated
    as a source of its own. Sources without a positive weight are not sampled, and multiple weights
    for a source are summed.

    Null or empty texts have size 0 and are never sampled. Duplicate rows are counted separately.
    The seeded order depends on both id and text, so rows with duplicate or null ids are distributed
    like any others. Texts are never truncated. Other columns are ignored, and empty input returns
    no rows.
    """
    if scale < 0 or min(max_repeats, block_size, shards) < 1:
        raise ValueError("scale must not be negative, and the counts must be positive")
    spark = documents.sparkSession
    doc_sizes_df = checkpointed(
        documents.select(
            "doc_id", "source", word_count().alias("size"), _order_key(seed)
        )
    )
    source_sizes_df = _validate_sources(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weights = weights.filter(col("weight") > 0).groupBy("source")
    weights = _validate_sources(
        weights.agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources_df = _join_on_source(source_sizes_df, weights, "left").fillna(0.0, "weight")
    targets_df = checkpointed(compute_capped_targets(sources_df, scale, max_repeats))
    quotas_df = checkpointed(allocate_sainte_lague(targets_df, block_size, shards))

    offsets_df = with_running_total(
        doc_sizes_df,
        col("size"),
        ["source"],
        shiftright("key", 64 - slice_bits(spark)),
        ["key", "doc_id", "size"],
    )
    with_ranges_df = _with_shard_ranges(
        _join_on_source(offsets_df, targets_df), quotas_df, block_size
    )
    plan_df = with_ranges_df.withColumn("pieces", _pieces(max_repeats)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        aggregate("pieces.n_words", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "taken"
        ),
        "source",
        "key",
        col("before").alias("position"),
        "pieces",
    )
    return Mixture(quotas_df, plan_df, block_size, seed)


def assign_mixture_shards(
    mixed_df: DataFrame, *, block_size: int = 32, shards: int = 64, seed: int = 42
) -> DataFrame:
    """Shard already mixed rows, returning ``doc_id``, ``text``, ``source``, ``shard`` and ``slot``.

    Every shard gets its Sainte-Laguë quota of each source's words, to within one document at each
    boundary. Each copy of a row belongs to a separate epoch of its source, so copies are a full
    epoch apart. ``slot`` is a seeded sort key within the shard. Every row is assigned, including
    rows without words, and empty input returns no rows.
    """
    keyed_df = mixed_df.select(
        struct("source", _order_key(seed), "doc_id").alias("identity"), "text"
    )
    copy_counts_df = keyed_df.groupBy("identity", word_count().alias("size")).count()
    copy_number = explode(sequence(lit(1), "count")).alias("copy")
    copies_df = checkpointed(copy_counts_df).select(
        "identity", "identity.source", "size", copy_number
    )
    targets_df = copies_df.groupBy("source").agg(
        F.sum("size").cast("double").alias("target")
    )
    quotas_df = checkpointed(
        allocate_sainte_lague(_validate_sources(targets_df), block_size, shards)
    )

    bucket_bits = slice_bits(mixed_df.sparkSession)
    epoch_bucket = col("copy") * 2**bucket_bits + shiftright(
        "identity.key", 64 - bucket_bits
    )
    offsets_df = with_running_total(
        copies_df, col("size"), ["source"], epoch_bucket, ["identity"]
    )
    ranges_up_to_midpoint = F.filter(
        "stretches", lambda r: r["low"] <= col("before") + col("size") / 2
    )
    assignments_df = _with_shard_ranges(offsets_df, quotas_df, block_size).select(
        "identity",
        coalesce(array_max(ranges_up_to_midpoint["shard"]), lit(0)).alias("shard"),
        xxhash64("identity", "copy").alias("slot"),
    )
    sharded_df = keyed_df.dropDuplicates(["identity"]).join(
        checkpointed(assignments_df), "identity"
    )
    return sharded_df.select(
        "identity.doc_id", "text", "identity.source", "shard", "slot"
    )
