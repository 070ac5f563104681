"""Learn word vectors from word co-occurrence in the issue texts.

Word association is measured by positive pointwise mutual information (PPMI): how much more often
two words co-occur than expected by chance. A word's vector is its row of the PPMI matrix projected
onto the top components. Skip-gram training factorizes much the same matrix, but needs the whole
model in one process. Here every step is a shuffle, so there is no limit on vocabulary size.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    size,
    xxhash64,
)

from issueclock.functions.text import tokenize
from issueclock.models.embeddings import MeanWordVectors
from issueclock.models.factorization import project_rows
from issueclock.operators.skew import HotKeys
from issueclock.sources.storage import checkpointed, scratch_path
from issueclock.sources.word_vectors import VECTOR_WIDTH, write_word_vectors

WINDOW, MIN_COUNT = 5, 5

_WORD_PAIR_COLUMNS = ("word", "neighbor")


def _tokenize_titles_and_bodies(issues: DataFrame) -> DataFrame:
    """Tokenize titles and bodies into separate ``tokens`` rows so that no window spans both."""
    texts = issues.select(explode(array("issue_title", "issue_body")).alias("text"))
    return texts.select(tokenize("text").alias("tokens"))


def count_cooccurrences(issues: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``(word, neighbor, count)`` for word pairs at most ``window`` tokens apart.

    Each pair is counted in one canonical order on the map side and mirrored only after the shuffle.
    """
    offset = col("gap")
    length = greatest(size("tokens") - col("gap"), lit(0))
    with_offsets = _tokenize_titles_and_bodies(issues).withColumn(
        "gap", explode(sequence(lit(1), lit(window)))
    )
    zipped_tokens = arrays_zip(
        F.slice("tokens", 1, length), F.slice("tokens", offset + 1, length)
    )
    pairs = with_offsets.select(inline(zipped_tokens)).toDF(*_WORD_PAIR_COLUMNS)
    counts = (
        pairs.groupBy(least(*_WORD_PAIR_COLUMNS), greatest(*_WORD_PAIR_COLUMNS))
        .count()
        .toDF("low", "high", "n")
    )
    mirrored = counts.withColumn("word", explode(array_distinct(array("low", "high"))))
    return mirrored.select(
        "word",
        expr("if(word = low, high, low)").alias("neighbor"),
        expr("if(low = high, 2 * n, n)").alias("count"),
    )


def train_cooccurrence_vectors(
    issues: DataFrame,
    window: int = WINDOW,
    width: int = VECTOR_WIDTH,
    min_count: int = MIN_COUNT,
    seed: int = 42,
) -> DataFrame:
    """Return a ``vector`` for each ``word`` with at least ``min_count`` ``occurrences``.

    ``pairs`` is the word's total co-occurrence count and ``neighbours`` its number of distinct
    context words. Rarer tokens are excluded from the counts but still occupy window positions.
    A word with no positive PMI entry gets a zero vector.
    """
    if window < 1 or width < 1:
        raise ValueError("window and width must be positive")
    tokens = _tokenize_titles_and_bodies(issues).select(explode("tokens").alias("word"))
    word_counts = tokens.groupBy("word").agg(count("*").alias("occurrences"))
    vocabulary = checkpointed(word_counts.filter(col("occurrences") >= min_count))
    counts = checkpointed(count_cooccurrences(issues, window))
    hot_keys = HotKeys.of(counts, _WORD_PAIR_COLUMNS, *_WORD_PAIR_COLUMNS)

    neighbor_counts = hot_keys.lookup(
        counts, vocabulary.toDF("neighbor", "known"), "neighbor"
    )
    totals = (
        neighbor_counts.dropna(subset="known")
        .groupBy("word")
        .agg(F.sum("count").alias("pairs"), count("*").alias("neighbours"))
    )
    words = vocabulary.join(totals, "word", "left").fillna(0)
    words = checkpointed(words.withColumn("id", monotonically_increasing_id()))
    total_pairs = words.agg(F.sum("pairs")).first()[0] or 0

    for join_key, index_col in zip(_WORD_PAIR_COLUMNS, ("row", "column")):
        marginals = words.select("word", "id", "pairs").toDF(
            join_key, index_col, f"{index_col}_pairs"
        )
        counts = hot_keys.lookup(counts, marginals, join_key).dropna(subset=index_col)
    marginal_product = col("row_pairs").cast("double") * col("column_pairs")
    pmi = log(col("count") * float(total_pairs) / marginal_product).alias("value")
    ppmi_entries = counts.select("row", "column", pmi).filter("value > 0")

    indices = words.select("id", xxhash64("word", lit(seed)).alias("draw"))
    vectors = words.join(project_rows(ppmi_entries, indices, width), "id", "left").drop(
        "id"
    )
    zero_vector = array_repeat(lit(0.0), width)
    return checkpointed(vectors.withColumn("vector", coalesce("vector", zero_vector)))


def save_word_vectors(words: DataFrame, path: str) -> None:
    """Write the word vector table that jobs accept as their ``vectors`` input."""
    write_word_vectors(words.select("word", col("vector").cast("array<float>")), path)


class CooccurrenceWordVectors(Estimator):
    """Fits a text encoder with :func:`train_cooccurrence_vectors`, saving vectors to ``path``."""

    def __init__(
        self,
        path: str | None = None,
        width: int = VECTOR_WIDTH,
        window: int = WINDOW,
        min_count: int = MIN_COUNT,
    ):
        super().__init__()
        self.path = path
        self.width = width
        self.window = window
        self.min_count = min_count

    def _fit(self, issues: DataFrame) -> MeanWordVectors:
        path = self.path or f"{scratch_path(issues.sparkSession, 'words')}.parquet"
        word_vectors = train_cooccurrence_vectors(
            issues, self.window, self.width, self.min_count
        )
        save_word_vectors(word_vectors, path)
        return MeanWordVectors(path, self.width)
