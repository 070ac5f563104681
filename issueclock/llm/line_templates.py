"""Remove boilerplate lines, i.e. lines whose template recurs across documents.

Templates are mined with a fixed-depth parse tree, as in log parsing. Clearly variable tokens, such
as numbers and addresses, are masked with wildcards. The token count and leading tokens then assign
each line to a leaf. Sharing a leaf does not imply similarity, so lines are clustered by their core
tokens: the fraction of their remaining tokens that are most frequent at their positions in the leaf.
Lines with the same core tokens share a template, with a wildcard wherever they differ (e.g. "Posted
in News by Ann" and "Posted in News by Bo"). Core tokens are selected by frequency rank alone, so a
field stays variable however often its values recur, and the result is independent of line order.
A line that is mostly wildcards is matched verbatim instead and forms its own template.

Only the DataFrame API is used; no Python runs on the executors. Both sides of each join are
checkpointed or scanned, never aggregated inline, so Spark can split the skewed partition of a very
common line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from issueclock.llm.tasks import checkpoint_and_free_shuffles
from issueclock.llm.words import NOT_SPACE

WILDCARD = "<*>"

# Matches email addresses, URLs and tokens containing a digit.
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])(?=[^ ]*?(?:[0-9@]|://))[^ ]+"


def _text_key() -> Column:
    return struct(xxhash64("text").alias("hash"), octet_length("text").alias("bytes"))


def _normalize_whitespace(line: Column) -> Column:
    """Trim and collapse whitespace. Most lines are already single-spaced and skip the regex."""
    has_irregular_whitespace = reduce(
        or_, map(line.contains, ("  ", "\t", "\r", "\v", "\f"))
    )
    collapsed = regexp_replace(line, r"[\x20\x09-\x0D]+", " ")
    return trim(when(has_irregular_whitespace, collapsed).otherwise(line))


def _mask_variables(text: Column) -> Column:
    return regexp_replace(text, _VARIABLE_TOKEN_PATTERN, WILDCARD)


def _explode_lines(documents: DataFrame, depth: int) -> DataFrame:
    """Return ``text_key``, ``number``, ``line``, ``n_tokens`` and ``leaf`` per non-blank line."""
    lines_df = documents.select(_text_key().alias("text_key"), "text").select(
        "text_key", posexplode(split("text", "\n")).alias("number", "line")
    )
    line = col("line")
    normalized_df = lines_df.filter(line.rlike(NOT_SPACE)).withColumn(
        "line", _normalize_whitespace(line)
    )
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" "), lit("")))
    leaf = xxhash64(n_spaces, _mask_variables(substring_index(line, " ", depth)))
    return normalized_df.withColumns({"n_tokens": n_spaces + 1, "leaf": leaf})


def _find_frequent_keys(df: DataFrame, key: str, min_documents: int) -> DataFrame:
    """Return each ``key`` in at least ``min_documents`` texts, with their count and minimum hash."""
    texts_by_key = df.select(key, "text_key").distinct().groupBy(key)
    counts_df = texts_by_key.agg(
        count("*").alias("n_documents"), F.min("text_key.hash").alias("keeper")
    )
    return checkpoint_and_free_shuffles(
        counts_df.filter(col("n_documents") >= min_documents)
    )


def _aggregate_variants(lines_df: DataFrame) -> DataFrame:
    """Return each ``variant`` (distinct ``masked`` line) with its document count as ``support``."""
    variants_df = lines_df.groupBy("leaf", "variant").agg(
        any_value("line").alias("line"), count_distinct("text_key").alias("support")
    )
    return checkpoint_and_free_shuffles(
        variants_df.withColumn("masked", _mask_variables(col("line"))).drop("line")
    )


def _assign_template_keys(
    variants_df: DataFrame, min_documents: int, depth: int, min_similarity: float
) -> DataFrame:
    """Hash each ``variant``'s leaf and core tokens into a ``template_key``.

    Variants with too few frequent tokens to form a core are omitted.
    """
    tokens = split("masked", " ")
    suffix_tokens = F.slice(tokens, depth + 1, size(tokens))
    n_required = greatest(floor(min_similarity * size(suffix_tokens)), lit(1))
    n_core_tokens = least(n_required, size(array_remove(suffix_tokens, WILDCARD))).cast(
        "int"
    )
    fields_df = variants_df.select("*", n_core_tokens.alias("n_kept")).select(
        "*", posexplode(tokens).alias("place", "token")
    )
    is_suffix_literal = (col("place") >= depth) & (col("token") != WILDCARD)
    # Keep the first token as a placeholder for the leaf, so lines with no literal suffix tokens
    # are not dropped.
    fields_df = fields_df.filter(is_suffix_literal | (col("place") == 0)).withColumn(
        "field", xxhash64("leaf", "place", "token")
    )
    # A core with a token below the support threshold can't be frequent, so prune before ranking.
    support_df = fields_df.groupBy("field").agg(F.sum("support").alias("support"))
    frequent_fields_df = checkpoint_and_free_shuffles(
        support_df.filter(col("support") >= min_documents)
    )
    sort_key = when(col("place") > 0, struct(-col("support"), "place", "field"))
    ranked_df = (
        fields_df.drop("support")
        .join(frequent_fields_df, "field")
        .groupBy("leaf", "variant", "n_kept")
        .agg(sort_array(collect_list(sort_key)).alias("ranked"))
        .filter(size("ranked") >= col("n_kept"))
    )
    template_key = xxhash64("leaf", F.slice("ranked.field", 1, col("n_kept")))
    return checkpoint_and_free_shuffles(
        ranked_df.select("variant", template_key.alias("template_key"))
    )


def _merge_variants(variants_df: DataFrame) -> DataFrame:
    """Build one ``template`` per ``template_key``, with wildcards where its variants differ."""
    tokens_df = variants_df.select(
        "template_key", posexplode(split("masked", " ")).alias("place", "token")
    )
    merged_token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    merged_tokens_df = tokens_df.groupBy("template_key", "place").agg(
        merged_token.alias("token")
    )
    sorted_tokens = sort_array(collect_list(struct("place", "token")))
    return merged_tokens_df.groupBy("template_key").agg(
        array_join(sorted_tokens["token"], " ").alias("template")
    )


@dataclass(frozen=True)
class Boilerplate:
    """Mined boilerplate templates and the lines to remove.

    ``templates`` holds each recurring ``template`` with its ``n_documents``. ``lines`` holds the
    zero-based line ``numbers`` to remove, for each text that has any.
    """

    templates: DataFrame
    lines: DataFrame

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove boilerplate lines from the mined documents' ``text`` and add ``n_dropped_lines``.

        Other columns are preserved; an existing ``n_dropped_lines`` is overwritten. Remaining
        lines, including blank ones, are unchanged. A text with every line removed becomes empty,
        and a null text stays null.
        """
        keyed_df = documents.select(
            struct("*").alias("row"), _text_key().alias("text_key")
        )
        joined_df = keyed_df.join(self.lines, "text_key", "left").withColumn(
            "lines", split("row.text", "\n")
        )
        retained_indices = array_except(sequence(lit(0), size("lines") - 1), "numbers")
        cleaned_text = array_join(
            transform(retained_indices, lambda i: get("lines", i)), "\n"
        )
        n_dropped_lines = coalesce(size("numbers"), lit(0)).cast("long")
        row = col("row").withField("text", coalesce(cleaned_text, "row.text"))
        row = row.withField("n_dropped_lines", n_dropped_lines)
        return joined_df.select(row.alias("row")).select("row.*")


def find_boilerplate(
    documents: DataFrame,
    *,
    min_documents: int = 3,
    depth: int = 3,
    min_similarity: float = 0.5,
    keep_one: bool = False,
) -> Boilerplate:
    """Find templates that occur in at least ``min_documents`` documents, and their matching lines.

    Lines are split on line feeds, and tokens on ASCII whitespace. The first ``depth`` tokens select
    the leaf. A template must also retain a ``min_similarity`` fraction of the remaining tokens
    (rounded down, minimum one), and a line of numbers is boilerplate only if it recurs verbatim.
    The same rule applies to all line lengths. With ``keep_one``, each template's lines are retained
    in the text with the lowest hash, so a widely shared passage is not lost from the corpus.

    Identical texts count as one document regardless of id; duplicates are left to document
    deduplication. Null, empty and blank texts have no lines. Lines and texts are never truncated.
    Other columns are ignored, and empty input yields no boilerplate.
    """
    if min_documents < 2 or depth < 1:
        raise ValueError("min_documents must be 2 or more, and depth positive")
    lines_df = _explode_lines(documents, depth)
    masked_df = lines_df.join(
        _find_frequent_keys(lines_df, "leaf", min_documents), "leaf", "left_semi"
    ).withColumn("masked", _mask_variables(col("line")))
    n_literal_tokens = size(array_remove(split("masked", " "), WILDCARD))
    flagged_df = masked_df.withColumn(
        "is_wordy", n_literal_tokens >= min_similarity * col("n_tokens")
    )
    candidates_df = checkpoint_and_free_shuffles(
        flagged_df.select(
            *("text_key", "number", "line", "leaf"),
            when(col("is_wordy"), xxhash64("masked")).alias("variant"),
            when(~col("is_wordy"), xxhash64("line")).alias("template_key"),
        )
    )
    verbatim_lines_df = candidates_df.filter(col("template_key").isNotNull())
    variant_lines_df = candidates_df.filter(col("variant").isNotNull()).drop(
        "template_key"
    )

    variants_df = _aggregate_variants(variant_lines_df)
    template_keys_df = _assign_template_keys(
        variants_df, min_documents, depth, min_similarity
    )
    columns = "text_key", "number", "template_key"
    clustered_lines_df = variant_lines_df.join(template_keys_df, "variant")
    keyed_lines_df = checkpoint_and_free_shuffles(
        clustered_lines_df.select(*columns).union(verbatim_lines_df.select(*columns))
    )
    frequent_keys_df = _find_frequent_keys(
        keyed_lines_df, "template_key", min_documents
    )
    is_retained = (col("text_key.hash") == col("keeper")) & keep_one
    dropped_lines_by_text = (
        keyed_lines_df.join(frequent_keys_df, "template_key")
        .filter(~is_retained)
        .groupBy("text_key")
    )
    templates_df = _merge_variants(variants_df.join(template_keys_df, "variant")).union(
        verbatim_lines_df.select("template_key", "line")
    )
    return Boilerplate(
        templates_df.join(frequent_keys_df, "template_key")
        .select("template", "n_documents")
        .distinct(),
        checkpoint_and_free_shuffles(
            dropped_lines_by_text.agg(collect_set("number").alias("numbers"))
        ),
    )
