"""Tokenization and length features for issue text. Null text is treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
)

from issueclock.functions.columns import ColumnOrName, or_zero

# A token is a maximal run of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def issue_text(
    title: ColumnOrName = "issue_title", body: ColumnOrName = "issue_body"
) -> Column:
    """Concatenate the title and body with a space so that no token spans both."""
    return concat_ws(" ", title, body)


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def issue_tokens() -> Column:
    return tokenize(issue_text())


def char_count(text: ColumnOrName) -> Column:
    return or_zero(length(text))


def token_count(text: ColumnOrName) -> Column:
    return or_zero(regexp_count(text, lit(TOKEN_PATTERN)))


def text_chars(
    title: ColumnOrName = "issue_title", body: ColumnOrName = "issue_body"
) -> Column:
    """Return the combined length of the title and body in code points."""
    return char_count(title) + char_count(body)


def issue_length(
    title: ColumnOrName = "issue_title", body: ColumnOrName = "issue_body"
) -> list[Column]:
    """Return the code point and token counts of the title and body as four aliased columns."""
    return [
        char_count(title).alias("title_chars"),
        char_count(body).alias("body_chars"),
        token_count(title).alias("title_tokens"),
        token_count(body).alias("body_tokens"),
    ]
