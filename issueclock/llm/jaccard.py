"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Candidates are generated by prefix filtering: two similar sets must overlap in their prefixes, that
is, their rarest shingles. A rare shingle in the prefix is a signature by itself. A frequent one
would produce too many candidates, so the prefix is extended and its signatures are pairs or triples
of frequent shingles from the same bucket. Sets that share a signature are then verified.

Candidate pairs are never materialized. Each signature selects its most typical set as the pivot,
and all sets with the same pivot form a candidate group, which is verified in blocks of bounded
size. In a large group of near duplicates, almost every set connects to the pivot within its own
block. Only the disconnected sets are compared with the remaining blocks. If there are many, this is
narrowed to the sets outside the group's largest component, based on all edges found so far. When
the similar pairs themselves are needed, every pair of blocks in a group is compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    md5,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from issueclock.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    factorize,
    concat_ranges,
    row_sums,
)
from issueclock.llm.shingles import LEVEL_SHIFT, build_shingle_sets
from issueclock.llm.tasks import (
    map_groups,
    map_partitions,
    checkpoint_and_free_shuffles,
    slice_batches,
    sanitize_text,
)
from issueclock.operators.components import connected_components

# Minimum document frequency for combining shingles into pairs and triples. Must be powers of two.
PAIR_FREQUENCY_THRESHOLD = 16
TRIPLE_FREQUENCY_THRESHOLD = 1_024

SETS_PER_BLOCK = 256

_MIN_PAIR_SHINGLE = PAIR_FREQUENCY_THRESHOLD.bit_length() << LEVEL_SHIFT
_MIN_TRIPLE_SHINGLE = TRIPLE_FREQUENCY_THRESHOLD.bit_length() << LEVEL_SHIFT
_SIGNATURE_MASK = (1 << 63) - 1


def generate_signatures(
    shared: list[int], size: int, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield signatures for a set of ``size`` shingles; every similar set shares at least one.

    A similar set may be missing up to ``size - ceil(threshold * size)`` shingles. The prefix grows
    until that many mismatches cannot eliminate all signatures: in a bucket that combines k
    shingles, each shingle from the k-th onward requires one more mismatch. Shingles unique to this
    document come first and count as one mismatch each.

    Each signature is yielded with its ``reach``: the maximum overlap with a set that shares no
    earlier signature, and therefore has incurred every mismatch up to that point.
    """
    min_overlap = ceil(threshold * size)
    # Both sets must use the same buckets, so the bucket count follows the larger set's size band.
    for band in range(size.bit_length(), floor(size / threshold).bit_length() + 1):
        # Use few enough buckets that their pending shingles never exhaust a set in this band.
        num_buckets = floor(threshold**2 * 2 ** (band - 1) / 8)
        buckets = defaultdict(list)
        max_overlap = len(shared)
        for shingle in shared:
            if max_overlap < min_overlap:
                break
            if shingle < _MIN_PAIR_SHINGLE or not num_buckets:
                yield shingle + band, max_overlap
                max_overlap -= 1
                continue
            num_others = 1 if shingle < _MIN_TRIPLE_SHINGLE else 2
            bucket = buckets[num_others, shingle % num_buckets]
            for others in combinations(bucket, num_others):
                yield (shingle + sum(others) + band) & _SIGNATURE_MASK, max_overlap
            max_overlap -= len(bucket) >= num_others
            bucket.append(shingle)


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[dict]:
    for batch in slice_batches(batches, "shared"):
        offsets, shingles = from_binary(batch["shared"], np.int64)
        sizes = batch["size"].to_numpy()
        signatures = [
            np.fromiter(
                generate_signatures(shingles[start:stop].tolist(), size, threshold),
                (np.int64, 2),
            )
            for start, stop, size in zip(offsets, offsets[1:], sizes.tolist())
        ]
        set_columns = {
            "doc_id": batch["doc_id"].to_numpy(),
            "size": sizes,
            "typical": row_sums(shingles >> LEVEL_SHIFT, offsets) / sizes,
        }
        signature_counts = [len(set_signatures) for set_signatures in signatures]
        repeated_columns = {
            name: np.repeat(values, signature_counts)
            for name, values in set_columns.items()
        }
        yield repeated_columns | dict(
            zip(("signature", "reach"), np.concatenate(signatures).T.copy())
        )


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate groups as ``pivot`` and ``doc_id`` rows.

    Any two similar sets either share a pivot, or one is the pivot of the other.
    """
    schema = "signature long, doc_id long, size long, reach long, typical double"
    signatures = map_partitions(
        sets, partial(_compute_batch_signatures, threshold=threshold), schema
    )
    pivots = signatures.groupBy("signature").agg(
        F.max(struct("typical", "doc_id"))["doc_id"].alias("pivot"),
        F.min("size").alias("smallest"),
        count("*").alias("sets"),
    )
    pivots = checkpoint_and_free_shuffles(pivots.filter("sets > 1").drop("sets"))
    # Positional filter: a set's maximum overlap must suffice for at least the smallest candidate.
    numerator, denominator = threshold.as_integer_ratio()
    can_meet_threshold = (
        col("reach") * (numerator + denominator)
        >= (col("size") + col("smallest")) * numerator
    )
    members = (
        signatures.join(pivots, "signature")
        .filter(can_meet_threshold)
        .filter("doc_id <> pivot")
    )
    return checkpoint_and_free_shuffles(members.select("pivot", "doc_id").distinct())


def _find_block_components(block: pa.Table, threshold: Fraction) -> dict:
    """Find the connected components within a block, comparing only against unvisited sets."""
    doc_ids = block["doc_id"].to_numpy()
    sizes = block["size"].to_numpy()
    offsets, shingles = from_binary(block["shared"], np.int64)
    unique_shingles, codes = factorize(shingles)
    lengths = np.diff(offsets)
    in_current_set = np.zeros(len(unique_shingles), bool)
    numerator, denominator = threshold.as_integer_ratio()

    roots = doc_ids.copy()
    unvisited, frontier = np.argsort(doc_ids), []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        unvisited_codes = codes[concat_ranges(offsets[unvisited], lengths[unvisited])]
        starts = lengths_to_offsets(lengths[unvisited])[:-1]
        while frontier and len(unvisited):
            current = frontier.pop()
            current_codes = codes[offsets[current] : offsets[current + 1]]
            in_current_set[current_codes] = True
            overlaps = np.add.reduceat(
                in_current_set[unvisited_codes], starts, dtype=np.int64
            )
            in_current_set[current_codes] = False
            is_similar = (
                overlaps * denominator
                >= (sizes[current] + sizes[unvisited] - overlaps) * numerator
            )
            if is_similar.any():
                roots[unvisited[is_similar]] = roots[current]
                frontier.extend(unvisited[is_similar])
                unvisited = unvisited[~is_similar]
                break

    pivots = block["pivot"].to_numpy()
    is_disconnected = ~np.isin(roots, roots[doc_ids == pivots]) & (
        block["blocks"].to_numpy() > 1
    )
    return {
        "pivot": pivots,
        "doc_id": doc_ids,
        "root": roots,
        "is_apart": is_disconnected,
    }


def _verify(placed: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the connected components within each ``pivot`` and ``block``.

    ``blocks`` is the pivot's block count. ``is_apart`` flags sets that are not connected to the
    pivot within their block and have yet to be compared with other blocks.
    """
    schema = "pivot long, doc_id long, root long, is_apart boolean"
    find_components = partial(_find_block_components, threshold=threshold)
    return checkpoint_and_free_shuffles(
        map_groups(
            placed.join(sets, "doc_id"), ["pivot", "block"], find_components, schema
        )
    )


def _count_blocks(members: DataFrame, name: str, block_sets: int) -> DataFrame:
    return members.groupBy("pivot").agg(F.ceil(count("*") / block_sets).alias(name))


def _assign_block(count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count_col))


def _explode_blocks(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _exclude_largest_component(
    verified: DataFrame, skewed_pivots: DataFrame
) -> DataFrame:
    """Return ``pivot`` and ``doc_id`` of the sets under ``skewed_pivots`` that may still add edges.

    Any pair that is not yet connected has at least one set outside its candidate group's largest
    component. Texts from the same template share one group, but mostly connect in smaller groups.
    """
    components = connected_components(verified.select("doc_id", "root")).toDF(
        "doc_id", "component"
    )
    members = verified.filter("doc_id <> pivot").join(
        skewed_pivots, "pivot", "left_semi"
    )
    member_components = checkpoint_and_free_shuffles(
        members.join(components, "doc_id", "left").select(
            "pivot", "doc_id", coalesce("component", "doc_id").alias("component")
        )
    )
    sizes_by_pivot = (
        member_components.groupBy("pivot", "component").count().groupBy("pivot")
    )
    largest = checkpoint_and_free_shuffles(
        sizes_by_pivot.agg(max_by("component", "count").alias("component"))
    )
    return member_components.join(largest, ["pivot", "component"], "left_anti").select(
        "pivot", "doc_id"
    )


def _build_component_edges(
    sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return ``doc_id`` to ``root`` edges that yield the same components as all similar pairs."""
    members = _build_candidate_groups(sets, threshold)
    block_counts = checkpoint_and_free_shuffles(
        _count_blocks(members, "blocks", block_sets)
    )
    member_blocks = members.join(block_counts, "pivot").select(
        "pivot", "doc_id", _assign_block("blocks").alias("block"), "blocks"
    )
    pivot_blocks = block_counts.select(
        "pivot",
        col("pivot").alias("doc_id"),
        _explode_blocks("blocks").alias("block"),
        "blocks",
    )
    first_pass = _verify(member_blocks.union(pivot_blocks), sets, threshold)

    disconnected = first_pass.filter("is_apart").select("pivot", "doc_id")
    skewed_pivots = checkpoint_and_free_shuffles(
        _count_blocks(disconnected, "rows", block_sets).filter("rows > 1")
    )
    if skewed_pivots.count():
        non_skewed = disconnected.join(skewed_pivots, "pivot", "left_anti")
        disconnected = checkpoint_and_free_shuffles(
            non_skewed.union(_exclude_largest_component(first_pass, skewed_pivots))
        )
    grid_shapes = checkpoint_and_free_shuffles(
        _count_blocks(disconnected, "rows", block_sets).join(block_counts, "pivot")
    )
    if not grid_shapes.count():
        return first_pass.select("doc_id", "root")
    # Build one grid per candidate group: disconnected sets form the rows, all members the columns.
    row_tiles = disconnected.join(grid_shapes, "pivot").select(
        "pivot",
        "doc_id",
        _assign_block("rows").alias("row"),
        _explode_blocks("blocks").alias("column"),
    )
    column_tiles = members.join(grid_shapes, "pivot").select(
        "pivot",
        "doc_id",
        _explode_blocks("rows").alias("row"),
        _assign_block("blocks").alias("column"),
    )
    tile_key = struct("row", "column").alias("block")
    tiles = row_tiles.union(column_tiles).select(
        "pivot", "doc_id", tile_key, lit(1).alias("blocks")
    )
    return first_pass.union(_verify(tiles.distinct(), sets, threshold)).select(
        "doc_id", "root"
    )


def _validate_threshold(width: int, threshold: float) -> Fraction:
    exact_threshold = Fraction(str(threshold))
    if width < 1 or not 0 < exact_threshold <= 1 or exact_threshold.denominator > 10**6:
        raise ValueError(
            "width must be positive, and threshold in (0, 1] with up to six decimals"
        )
    return exact_threshold


def _deduplicate_sets(shingle_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the shingle sets that could match another set.

    Return the distinct sets, each keyed by its minimum id, and a mapping from each ``doc_id`` to
    that id as ``root``.
    """
    # A set with shingles unique to its document cannot equal any other set.
    has_unique_shingles = octet_length("shared") < 8 * col("size")
    dedup_key = struct(md5("shared"), "size", when(has_unique_shingles, col("doc_id")))
    candidates = shingle_sets.filter(octet_length("shared") > 0).withColumn(
        "identity", dedup_key
    )
    sets = checkpoint_and_free_shuffles(
        candidates.groupBy("identity", "size").agg(
            F.min("doc_id").alias("doc_id"), any_value("shared").alias("shared")
        )
    )
    doc_roots = candidates.select("identity", "doc_id").join(
        sets.select("identity", col("doc_id").alias("root")), "identity"
    )
    return sets.drop("identity"), doc_roots.select("doc_id", "root")


def find_similarity_components(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the minimum id in the document's connected component.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Its shingle set holds the
    distinct sequences of ``width`` words, or a single shingle of all words if there are fewer. Two
    documents match if their Jaccard similarity is greater than or equal to ``threshold``. Shingles
    are compared by hash, so two different shingles collide with a probability of about 2 ** -58.

    Null texts and texts without words match nothing. Rows with a null id also match nothing and get
    a null component. Rows with the same id form one node with all of their edges. Texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    exact_threshold = _validate_threshold(width, threshold)
    shingle_sets = checkpoint_and_free_shuffles(
        build_shingle_sets(documents, width, exact_threshold)
    )
    sets, doc_roots = _deduplicate_sets(shingle_sets)
    edges = _build_component_edges(sets, exact_threshold, block_sets).union(doc_roots)
    return shingle_sets.join(
        connected_components(edges), col("doc_id") == col("node"), "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving all columns.

    Ties on that id are broken by the text that sorts first. Rows with a null id are always kept.
    """
    components = find_similarity_components(documents, width=width, threshold=threshold)
    is_canonical = bool_and(col("doc_id") == col("component_id")).alias("stays")
    id_stats = (
        components.dropna()
        .groupBy("doc_id")
        .agg(is_canonical, count("*").alias("rows"))
    )
    duplicate_ids = checkpoint_and_free_shuffles(
        id_stats.filter("NOT stays OR rows > 1")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    unique_rows = rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
    repeated_canonical_ids = duplicate_ids.filter("stays")
    if not repeated_canonical_ids.count():
        return unique_rows
    first_row = min_by("row", struct("row.text")).alias("row")
    deduplicated = (
        rows.join(repeated_canonical_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _find_similar_pairs(tile: pa.Table, threshold: Fraction) -> dict:
    """Find the similar pairs between a tile's two blocks, or within the block if it has only one."""
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    offsets, shingles = from_binary(tile["shared"], np.int64)
    unique_shingles, codes = factorize(shingles)
    lengths = np.diff(offsets)
    in_left_set = np.zeros(len(unique_shingles), bool)
    numerator, denominator = threshold.as_integer_ratio()

    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left_indices = np.flatnonzero(block == low)
    right_indices = np.flatnonzero(block == high)
    right_codes = codes[concat_ranges(offsets[right_indices], lengths[right_indices])]
    right_offsets = lengths_to_offsets(lengths[right_indices])
    overlaps = np.zeros((len(left_indices), len(right_indices)), np.int64)
    for row, left_index in enumerate(left_indices):
        left_codes = codes[offsets[left_index] : offsets[left_index + 1]]
        in_left_set[left_codes] = True
        overlaps[row] = row_sums(in_left_set[right_codes], right_offsets)
        in_left_set[left_codes] = False

    unions = sizes[left_indices, None] + sizes[right_indices] - overlaps
    left_ids, right_ids = np.meshgrid(
        doc_ids[left_indices], doc_ids[right_indices], indexing="ij"
    )
    is_match = (overlaps * denominator >= unions * numerator) & (
        (left_ids < right_ids) | (low[0] < high[0])
    )
    return {
        "left_id": np.minimum(left_ids, right_ids)[is_match],
        "right_id": np.maximum(left_ids, right_ids)[is_match],
        "similarity": overlaps[is_match] / unions[is_match],
    }


@dataclass(frozen=True)
class SimilarityJoin:
    """All similar pairs in a corpus, with identical shingle sets grouped into equivalence classes.

    ``members`` maps each ``doc_id`` to its ``class_id``, the minimum id with an identical set.
    ``pairs`` has one row per pair of similar classes: ``left_id``, ``right_id`` and ``similarity``,
    where ``left_id < right_id``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents similar to each."""
        class_sizes = checkpoint_and_free_shuffles(
            self.members.groupBy("class_id").agg(count("*").alias("n_members"))
        )
        forward_edges = self.pairs.select("left_id", "right_id").toDF(
            "owner", "class_id"
        )
        directed_edges = forward_edges.union(self.pairs.select("right_id", "left_id"))
        neighbor_counts = directed_edges.join(class_sizes, "class_id").select(
            "owner", "n_members"
        )
        duplicate_counts = class_sizes.select("class_id", col("n_members") - 1)
        totals = (
            neighbor_counts.union(duplicate_counts)
            .toDF("class_id", "n")
            .groupBy("class_id")
        )
        totals = checkpoint_and_free_shuffles(totals.agg(F.sum("n").alias("n_links")))
        return self.members.join(totals, "class_id").select(
            "doc_id", "class_id", "n_links"
        )


def similarity_join(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = SETS_PER_BLOCK,
) -> SimilarityJoin:
    """Return all similar pairs, as defined by :func:`find_similarity_components`, with their scores.

    Exact duplicates add no pairs, but n distinct, mutually similar texts produce n * (n - 1) / 2.
    Pairs are computed in tiles of bounded size. If only the clusters are needed, finding the
    components is far cheaper.

    A null text or a text without words forms its own class and has no pairs. Duplicate rows count
    once, and rows with a null id are dropped. An id with several different texts is ambiguous and
    raises ``ValueError``. Texts are never truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    exact_threshold = _validate_threshold(width, threshold)
    documents = documents.filter(col("doc_id").isNotNull())
    text_hash = xxhash64(sanitize_text())
    ids = documents.groupBy(col("doc_id").cast("long").alias("doc_id"))
    ids = checkpoint_and_free_shuffles(
        ids.agg((F.min(text_hash) < F.max(text_hash)).alias("is_ambiguous"))
    )
    if ambiguous := ids.filter("is_ambiguous").first():
        raise ValueError(f"doc_id {ambiguous['doc_id']} has several different texts")
    sets, doc_roots = _deduplicate_sets(
        checkpoint_and_free_shuffles(
            build_shingle_sets(documents, width, exact_threshold)
        )
    )
    members = ids.join(doc_roots.distinct(), "doc_id", "left").select(
        "doc_id", coalesce("root", "doc_id").alias("class_id")
    )

    candidates = _build_candidate_groups(sets, exact_threshold)
    group_members = candidates.union(candidates.select("pivot", "pivot").distinct())
    block_counts = checkpoint_and_free_shuffles(
        _count_blocks(group_members, "blocks", block_sets)
    )
    block_pairs = group_members.join(block_counts, "pivot").select(
        "pivot",
        "doc_id",
        _assign_block("blocks").alias("block"),
        _explode_blocks("blocks").alias("met"),
    )
    tiles = block_pairs.withColumns(
        {"low": least("block", "met"), "high": greatest("block", "met")}
    )
    pairs = map_groups(
        tiles.join(sets, "doc_id"),
        ["pivot", "low", "high"],
        partial(_find_similar_pairs, threshold=exact_threshold),
        "left_id long, right_id long, similarity double",
    )
    return SimilarityJoin(
        checkpoint_and_free_shuffles(members),
        checkpoint_and_free_shuffles(pairs.distinct()),
    )
