"""Count tokens per part (section or field) of a document.

Encoding each part separately would produce different tokens from those the model sees. Instead, the
full document is encoded once and the tokens' character spans are joined to the parts' spans. Both
are in the same row, so the join needs no shuffle. A crossing token, one that overlaps multiple
parts, is allocated by one of these rules:

``first``, ``last``  to the first or last part it overlaps
``majority``         to the part with the largest character overlap; ties go to the first
``proportional``     to each part in proportion to its share of the overlapping characters

Under every rule, the per-part counts plus ``n_outside`` (tokens in no part) sum to ``n_tokens``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat_ws, length, lit, map_from_arrays

from issueclock.llm.arrays import (
    lengths_to_offsets,
    list_array,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    struct_array,
)
from issueclock.llm.tasks import make_text_udf, sanitize_text
from issueclock.llm.tokenizing import Tokens, broadcast_tokenizer, worker_encoder

ATTRIBUTION_RULES = ("first", "last", "majority", "proportional")

# A paragraph is a non-empty line plus its trailing newlines.
PARAGRAPH_PATTERN = r"[^\n]+\n*"

_COUNTS = (
    "struct<n_tokens: long, n_crossing: long, n_outside: long, "
    "parts: array<struct<start: long, end: long, tokens: double>>>"
)
_SLICE_BYTES = 1024 * 1024


def _allocate_crossing_tokens(
    token_indices: np.ndarray, overlaps: np.ndarray, rule: str
) -> np.ndarray:
    """Return each part's share of a crossing token, given pairs sorted by token and then part."""
    group_offsets = run_offsets(token_indices)
    if rule == "proportional":
        return overlaps / np.repeat(
            row_sums(overlaps, group_offsets), np.diff(group_offsets)
        )
    if rule == "majority":
        selected_pairs = np.lexsort((-overlaps, token_indices))[group_offsets[:-1]]
    else:
        selected_pairs = (
            group_offsets[:-1] if rule == "first" else group_offsets[1:] - 1
        )
    shares = np.zeros(len(token_indices))
    shares[selected_pairs] = 1
    return shares


def _attribute_tokens(
    texts: pa.Array, spans: pa.ListArray, tokens: Tokens, rule: str
) -> pa.Array:
    """Count tokens per part, given each text's ascending (start, end) pairs as a flat list."""
    part_offsets = lengths_to_offsets(pc.list_value_length(spans).to_numpy() // 2)
    local_starts, local_ends = spans.flatten().to_numpy().reshape(-1, 2).T
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())[
        offsets_to_row_indices(part_offsets)
    ]
    starts = local_starts + text_starts
    ends = local_ends + text_starts

    # Tokens and parts are both sorted, so binary search finds the token range overlapping a part.
    first_tokens = np.searchsorted(tokens.ends, starts, "right")
    tokens_per_part = np.where(
        ends > starts, np.searchsorted(tokens.starts, ends) - first_tokens, 0
    ).clip(0)
    pair_tokens = concat_ranges(first_tokens, tokens_per_part)
    parts_per_token = np.bincount(pair_tokens, minlength=len(tokens.ids))

    crossing_pairs = np.flatnonzero(parts_per_token[pair_tokens] > 1)
    part_indices = (
        np.searchsorted(lengths_to_offsets(tokens_per_part), crossing_pairs, "right")
        - 1
    )
    order = np.argsort(pair_tokens[crossing_pairs], kind="stable")
    crossing_tokens = pair_tokens[crossing_pairs][order]
    part_indices = part_indices[order]
    overlaps = np.minimum(tokens.ends[crossing_tokens], ends[part_indices])
    overlaps -= np.maximum(tokens.starts[crossing_tokens], starts[part_indices])
    overcount = np.bincount(
        part_indices,
        1 - _allocate_crossing_tokens(crossing_tokens, overlaps, rule),
        len(starts),
    )

    def count_per_document(token_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(token_mask), tokens.bounds))

    part_counts = struct_array(
        start=local_starts,
        end=local_ends,
        tokens=tokens_per_part - overcount.astype(float),
    )
    return struct_array(
        n_tokens=np.diff(tokens.bounds),
        n_crossing=count_per_document(parts_per_token > 1),
        n_outside=count_per_document(parts_per_token == 0),
        parts=list_array(part_offsets, part_counts),
    )


def _make_token_counter(
    df: DataFrame, tokenizer: str | None, rule: str
) -> Callable[..., pa.Array]:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    tokenizer_broadcast = broadcast_tokenizer(df.sparkSession, tokenizer)

    def count_tokens(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        return _attribute_tokens(
            texts,
            spans,
            worker_encoder(tokenizer_broadcast.value, True).encode(texts),
            rule,
        )

    return count_tokens


def count_tokens_by_section(
    documents: DataFrame,
    section_pattern: str = PARAGRAPH_PATTERN,
    *,
    rule: str = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count the tokens in each section of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_crossing``, ``n_outside`` and ``sections`` per input row.
    Sections are matches of the Python regex ``section_pattern``; each has ``start`` and ``end``
    offsets in code points and a ``tokens`` count.

    Null text is treated as empty and has no tokens. Rows are processed independently, so null and
    duplicate ids pass through. Texts are encoded without truncation. Other columns are ignored,
    and empty input returns no rows.
    """
    count_tokens = _make_token_counter(documents, tokenizer, rule)
    pattern = re.compile(section_pattern)

    def count_section_tokens(texts: pa.Array) -> pa.Array:
        spans = [
            [offset for match in pattern.finditer(text) for offset in match.span()]
            for text in texts.to_pylist()
        ]
        return count_tokens(texts, pa.array(spans, pa.list_(pa.int64())))

    counts = make_text_udf(
        documents.sparkSession, count_section_tokens, _COUNTS, _SLICE_BYTES
    )(sanitize_text())
    counts_df = documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
    return counts_df.withColumnRenamed("parts", "sections")


def count_tokens_by_field(
    df: DataFrame,
    fields: Sequence[str],
    *,
    separator: str = "\n\n",
    rule: str = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count tokens per field in the text formed by concatenating ``fields`` with ``separator``.

    The output matches :func:`count_tokens_by_section`, except that the last column is ``fields``,
    a map from field name to token count. Null fields are treated as empty.
    """
    texts = [sanitize_text(field) for field in fields]
    offsets = []
    for index, text in enumerate(texts):
        start = reduce(add, map(length, texts[:index]), lit(index * len(separator)))
        offsets += [start, start + length(text)]
    count_udf = make_text_udf(
        df.sparkSession, _make_token_counter(df, tokenizer, rule), _COUNTS, _SLICE_BYTES
    )
    counts = count_udf(
        concat_ws(separator, *texts), array(*offsets).cast("array<long>")
    )
    counts_df = df.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
    counts_by_field = map_from_arrays(lit(list(fields)), "parts.tokens")
    return counts_df.withColumn("fields", counts_by_field).drop("parts")
