"""Compute the word and character counts used by simple text filters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from issueclock.llm.arrays import (
    from_binary,
    factorize,
    offsets_to_row_indices,
    pack_keys,
    struct_array,
)
from issueclock.llm.tasks import make_text_udf
from issueclock.llm.words import NOT_SPACE, Words

_COUNTS = "struct<n_words: long, n_distinct_words: long, n_capitals: long, n_characters: long>"


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = Words.of(texts, NOT_SPACE)
    terms, _ = factorize(pack_keys(offsets_to_row_indices(words.bounds), words.ids))
    offsets, text_bytes = from_binary(texts, np.uint8)
    capital_positions = np.flatnonzero(
        (text_bytes >= ord("A")) & (text_bytes <= ord("Z"))
    )
    return struct_array(
        n_words=words.counts,
        n_distinct_words=np.bincount(terms >> 32, minlength=len(texts)),
        n_capitals=np.diff(np.searchsorted(capital_positions, offsets)),
        n_characters=pc.utf8_length(texts),
    )


def with_text_counts(df: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_distinct_words``, ``n_capitals`` and ``n_characters`` for ``text``.

    Words are split on ASCII whitespace and are case-sensitive, capitals are A to Z, and characters
    are code points. The text must not be null.
    """
    counts = make_text_udf(df.sparkSession, _compute_text_counts, _COUNTS)(col("text"))
    return df.select("*", counts.alias("counts")).select(*df.columns, "counts.*")
