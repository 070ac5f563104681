"""Score document quality using weak supervision.

Each rule votes a document good or bad, or abstains. No labels are needed: expectation-maximization
estimates each rule's accuracy on good and bad documents from the votes across the whole corpus, and
a document's votes then determine the probability that it is good. Unlike a filter that requires all
rules to pass, a single negative vote from an unreliable rule does not reject a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, get, lit, struct, when

from issueclock.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    factorize,
    offsets_to_row_indices,
    pack_keys,
    row_sums,
    struct_array,
)
from issueclock.llm.tasks import make_text_udf, sanitize_text
from issueclock.llm.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    UTF8_START_BYTE,
    Words,
    byte_table,
)
from issueclock.models.numerics import NotConvergedError
from issueclock.sources.storage import checkpointed

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that occur more than once",
    "n_lines": "lines with a word",
    "n_sentence_lines": "those that end as a sentence does",
    "n_letters": "ASCII letters and characters beyond ASCII",
    "n_capitals": "ASCII capitals",
    "n_digits": "ASCII digits",
    "n_noise_words": "words without a letter or digit, or ending in a doubled mark but a period",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the commonest word",
}
_SIGNAL_TYPE = f"struct<{', '.join(f'{name}: long' for name in SIGNALS)}>"

_CHARACTER_SIGNALS = {
    "word_chars": UTF8_START_BYTE,
    "n_symbols": r"[#*$%&|<>]",
    "n_letters": r"[A-Za-z\xC0-\xFF]",
    "n_capitals": "[A-Z]",
    "n_digits": "[0-9]",
}


@dataclass(frozen=True)
class Rule:
    """A labeling function with two SQL predicates on the signals. Abstains if neither matches."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


def _make_ratio_rule(
    name: str, part: str, total: str, good_below: float, bad_above: float
) -> Rule:
    return Rule(
        name, f"{part} > {bad_above} * {total}", f"{part} < {good_below} * {total}"
    )


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 12 * n_words",
        "word_chars BETWEEN 3.5 * n_words AND 9 * n_words AND n_words > 0",
    ),
    Rule(
        "variety",
        "n_words >= 20 AND n_distinct_words < 2.5 * sqrt(n_words)",
        "n_distinct_words > 4 * sqrt(n_words)",
    ),
    _make_ratio_rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    _make_ratio_rule("non_letters", "word_chars - n_letters", "word_chars", 0.1, 0.25),
    _make_ratio_rule("capitals", "n_capitals", "n_letters", 0.15, 0.4),
    _make_ratio_rule("digits", "n_digits", "word_chars", 0.05, 0.3),
    _make_ratio_rule("noise_words", "n_noise_words", "n_words", 0.05, 0.2),
    _make_ratio_rule("repeated_windows", "n_repeat_words", "n_words", 0.1, 0.3),
    _make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    _make_ratio_rule("commonest_word", "top_word_count", "n_words", 0.15, 0.25),
    _make_ratio_rule(
        "unfinished_lines", "n_lines - n_sentence_lines", "n_lines", 0.4, 0.8
    ),
)

# Fitting collects one count per distinct vote pattern to the driver, up to 3 ** len(rules) rows.
MAX_RULES = 13

# The prior assumes a rule passes nearly all good documents but catches only some bad ones, since
# bad documents fail in different ways. The prior weight is a pseudo-count of documents.
_PRIOR = {"good_share": 0.8, "passes_good": 0.98, "catches_bad": 0.4}
_PRIOR_WEIGHT = 20
MAX_ROUNDS, _TOLERANCE = 100_000, 1e-7


def _count_repeated_words(
    words: Words, text_indices: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Count the words in each text that are covered by a repeated 8-word window.

    ``labels`` gives equal words within a text the same id. Three rounds of prefix doubling extend
    these ids to 8-word windows.
    """
    n_words, text_ends = len(labels), words.bounds[1:]
    positions = np.arange(n_words)
    for width in (1, 2, 4):
        is_repeated = np.bincount(labels)[labels] > 1
        label_at = np.full(n_words + width, -1, np.int32)
        positions = positions[is_repeated]
        label_at[positions] = labels[is_repeated]
        in_bounds = positions + width < text_ends[text_indices[positions]]
        positions = positions[in_bounds & (label_at[positions + width] >= 0)]
        _, labels = factorize(
            pack_keys(label_at[positions], label_at[positions + width])
        )
    positions = positions[np.bincount(labels)[labels] > 1]
    deltas = np.bincount(positions, minlength=n_words + 1) - np.bincount(
        positions + 8, minlength=n_words + 1
    )
    return row_sums(np.cumsum(deltas) > 0, words.bounds)


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(line_lists.flatten(), NOT_SPACE)
    lines = line_lists.flatten().filter(has_word)
    text_indices = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    distinct_line_text_indices = (
        np.unique(pack_keys(text_indices, lines.dictionary_encode().indices.to_numpy()))
        >> 32
    )
    is_sentence = pc.match_substring_regex(lines, r"""[.!?:…。"'”)]\s*$""")
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_line_text_indices, minlength=len(texts)),
        "n_sentence_lines": np.bincount(
            text_indices[np.asarray(is_sentence)], minlength=len(texts)
        ),
    }


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts, NOT_SPACE)
    text_indices = offsets_to_row_indices(words.bounds)
    terms, labels = factorize(pack_keys(text_indices, words.ids))
    term_ids = terms & 0xFFFFFFFF
    term_counts = np.bincount(labels)
    term_offsets = lengths_to_offsets(np.bincount(terms >> 32, minlength=len(texts)))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values[term_ids] * term_counts, term_offsets)

    offsets, vocab_bytes = from_binary(words.vocabulary, np.uint8)
    signals = {
        name: sum_per_text(row_sums(byte_table(pattern)[vocab_bytes], offsets))
        for name, pattern in _CHARACTER_SIGNALS.items()
    }
    is_alphanumeric = byte_table(ALPHANUMERIC)
    last = vocab_bytes[offsets[1:] - 1]
    second_last = vocab_bytes[np.maximum(offsets[1:] - 2, offsets[:-1])]
    ends_in_repeated_punct = (
        (last == second_last) & ~is_alphanumeric[last] & (last != ord("."))
    )
    is_noise = ends_in_repeated_punct | (
        row_sums(is_alphanumeric[vocab_bytes], offsets) == 0
    )
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, terms >> 32, term_counts)
    signals |= _compute_line_signals(texts) | {
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_words(words, text_indices, labels),
        "n_noise_words": sum_per_text(is_noise),
        "n_distinct_words": np.diff(term_offsets),
        "top_word_count": top_word_count,
    }
    return struct_array(**{name: signals[name] for name in SIGNALS})


def _with_signals(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    signals = make_text_udf(documents.sparkSession, _compute_signals, _SIGNAL_TYPE)(
        sanitize_text()
    )
    signals_df = documents.select(
        passthrough_col.alias("row"), signals.alias("signals")
    )
    return signals_df.select("row", "signals.*")


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    rules: tuple[Rule, ...]
    good_share: float
    passes_good: np.ndarray
    catches_bad: np.ndarray

    @classmethod
    def fit(cls, signals_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
        """Fit the model to the rule votes on all rows of ``signals_df``."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"between 1 and {MAX_RULES} rules can vote")
        pattern = reduce(
            add, ((rule.vote() + 1) * 3**i for i, rule in enumerate(rules))
        )
        pattern_counts = (
            signals_df.groupBy(pattern.alias("pattern"))
            .count()
            .toArrow()
            .sort_by("pattern")
        )
        votes = (
            pattern_counts["pattern"].to_numpy()[:, None]
            // 3 ** np.arange(len(rules))
            % 3
            - 1
        )
        return cls.from_votes(rules, votes, pattern_counts["count"].to_numpy())

    @classmethod
    def from_votes(
        cls, rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit the model by expectation-maximization over vote patterns (1, -1 or 0) and counts.

        Iterates until the posteriors converge, and raises ``NotConvergedError`` if they do not.
        """
        voted_good = votes > 0
        voted_bad = votes < 0
        voted = votes != 0

        def smoothed_rate(
            name: str, successes: np.ndarray, trials: np.ndarray
        ) -> np.ndarray:
            return (successes + _PRIOR_WEIGHT * _PRIOR[name]) / (trials + _PRIOR_WEIGHT)

        # Initialize by treating a document as good only if no rule votes it bad.
        posterior = (~voted_bad.any(axis=1)).astype(float)
        for _ in range(MAX_ROUNDS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            passes_good = smoothed_rate(
                "passes_good", good_counts @ voted_good, good_counts @ voted
            )
            # Clamp each rule to at least chance level so that its votes are never inverted.
            catches_bad = np.maximum(
                smoothed_rate(
                    "catches_bad", bad_counts @ voted_bad, bad_counts @ voted
                ),
                1 - passes_good,
            )
            good_share = float(
                smoothed_rate("good_share", good_counts.sum(), counts.sum())
            )
            model = cls(tuple(rules), good_share, passes_good, catches_bad)
            prior, good_weights, bad_weights = model._log_odds()
            log_odds = prior + voted_good @ good_weights + voted_bad @ bad_weights
            prev_posterior = posterior
            posterior = 1 / (1 + np.exp(-log_odds))
            if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
                return model
        raise NotConvergedError(
            f"the rules' accuracies still moved after {MAX_ROUNDS} rounds"
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.passes_good / (1 - self.catches_bad)),
            np.log((1 - self.passes_good) / self.catches_bad),
        )

    def quality(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        prior, good_weights, bad_weights = self._log_odds()
        log_likelihood_ratios = (
            get(lit([float(bad), 0.0, float(good)]), rule.vote() + 1)
            for rule, good, bad in zip(
                self.rules, good_weights, bad_weights, strict=True
            )
        )
        return 1 / (1 + exp(-reduce(add, log_likelihood_ratios, lit(prior))))


def _apply_label_model(
    signals_df: DataFrame, model: LabelModel, min_quality: float
) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < 20) | (100 * col("n_repeat_words") > 30 * n_words)
    scored_df = signals_df.withColumns(
        {"base_failed": base_failed, "quality": model.quality()}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def score_quality(
    documents: DataFrame, *, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``SIGNALS``, ``base_failed``, ``quality`` and ``kept`` for each row.

    Regardless of the votes, a document fails the base check if it has fewer than 20 words or more
    than 30% of its words are in repeated windows. Null and empty texts have all-zero signals and
    also fail. Any other document is kept if its ``quality`` is at least ``min_quality``.

    Duplicate rows each count toward the fit and get the same result; ids are only passed through.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    signals_df = checkpointed(_with_signals(documents, col("doc_id")))
    scored_df = _apply_label_model(
        signals_df, LabelModel.fit(signals_df, rules), min_quality
    )
    return scored_df.withColumnRenamed("row", "doc_id")


def filter_by_quality(
    documents: DataFrame, *, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, with all their original columns.

    Signals are computed twice, to fit and to filter, so the texts are never shuffled or persisted.
    """
    model = LabelModel.fit(_with_signals(documents, lit(0)), rules)
    scored_df = _apply_label_model(
        _with_signals(documents, struct("*")), model, min_quality
    )
    return scored_df.filter("kept").select("row.*")
