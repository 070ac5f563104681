"""Embed each issue as the mean of its word vectors, either pretrained or learned from the issues."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    md5,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from issueclock.functions.text import issue_text, issue_tokens
from issueclock.models.stage import (
    TEXT_VECTOR_COLUMN,
    PersistableTransformer,
    set_slot_names,
    text_slot_names,
)
from issueclock.operators.keyed import MAX_BROADCAST_KEYS
from issueclock.operators.skew import lookup
from issueclock.sources.storage import checkpointed, scratch_path
from issueclock.sources.word_vectors import (
    VECTOR_WIDTH,
    read_word_vectors,
    write_word_vectors,
)

# Broadcast word vectors up to this many elements (256 MB as floats); join larger tables.
MAX_BROADCAST_ELEMENTS = 64_000_000

# Shrink each learned vector toward zero, as if the word occurred in this many extra average issues.
PRIOR_ISSUES = 10

_MEANS_COLUMN = "_means"


def _mean_vector(width: int) -> Column:
    """Aggregate non-null ``vector`` values into a double-precision mean, or zeros if none exist."""
    mean_exprs = (
        f"coalesce(sum(vector[{index}]) / count(vector), 0D)" for index in range(width)
    )
    return expr(f"array({', '.join(mean_exprs)})")


def _mean_vectors_via_broadcast(vectors: DataFrame, width: int) -> Column:
    """Build the struct column for :class:`MeanWordVectors` with a map-side broadcast lookup."""
    table = vectors.toArrow().combine_chunks()
    matrix = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, width)
    broadcast_vectors = vectors.sparkSession.sparkContext.broadcast(
        (table["word"], matrix.T.copy())
    )

    # Avoid calling into this package here, so that executors don't need it installed.
    @arrow_udf("token_count int, known_tokens int, vector array<double>")
    def compute_mean_vectors(tokens: pa.Array) -> pa.Array:
        words, dimensions = broadcast_vectors.value
        word_indices = pc.index_in(pc.list_flatten(tokens), words)
        row_indices = (
            pc.list_parent_indices(tokens).filter(word_indices.is_valid()).to_numpy()
        )
        word_indices = word_indices.drop_null().to_numpy()
        known_counts = np.bincount(row_indices, minlength=len(tokens))
        # Sum one dimension at a time, so memory scales with tokens rather than tokens * width.
        sums = [
            np.bincount(row_indices, dimension[word_indices], len(tokens))
            for dimension in dimensions
        ]
        flat_means = (
            np.column_stack(sums) / np.maximum(known_counts, 1)[:, None]
        ).ravel()
        offsets = np.arange(len(tokens) + 1, dtype=np.int32) * width
        fields = {
            "token_count": pc.list_value_length(tokens).cast(pa.int32()),
            "known_tokens": pa.array(known_counts, pa.int32()),
            "vector": pa.ListArray.from_arrays(offsets, flat_means),
        }
        return pa.StructArray.from_arrays(fields.values(), names=list(fields))

    return compute_mean_vectors(issue_tokens())


def _add_mean_vectors_via_join(
    issues: DataFrame, vectors: DataFrame, width: int
) -> DataFrame:
    """Add mean vectors using joins, once per distinct text. Frequent words and texts are salted."""
    keyed_issues = issues.withColumn("_text", md5(issue_text()))
    distinct_texts = keyed_issues.select(
        "_text", issue_tokens().alias("tokens")
    ).dropDuplicates(["_text"])
    words = distinct_texts.select("_text", explode_outer("tokens").alias("word"))
    means_struct = struct(
        count("word").cast("int").alias("token_count"),
        count("vector").cast("int").alias("known_tokens"),
        _mean_vector(width).alias("vector"),
    )
    words_with_vectors = lookup(words, vectors, "word", ["_text", "word"])
    means_by_text = words_with_vectors.groupBy("_text").agg(
        means_struct.alias(_MEANS_COLUMN)
    )
    return lookup(keyed_issues, means_by_text, "_text", ["issue_id"]).drop("_text")


class MeanWordVectors(PersistableTransformer):
    """Encodes text as the mean of the frozen word vectors stored at ``path``.

    Repeated words count once per occurrence and out-of-vocabulary words are ignored; text with no
    known words gets a zero vector. Tables of up to ``max_broadcast`` elements are broadcast to
    avoid a shuffle. Larger tables are joined, with the same result for every row.
    """

    def __init__(
        self,
        path: str = "",
        width: int = VECTOR_WIDTH,
        max_broadcast: int = MAX_BROADCAST_ELEMENTS,
    ):
        super().__init__(path=path, width=width, max_broadcast=max_broadcast)
        self._means: Column | None = None

    def issue_vectors(self, issues: DataFrame) -> DataFrame:
        """Return ``(issue_id, token_count, known_tokens, vector)`` for each issue."""
        return self._with_means(issues).select("issue_id", f"{_MEANS_COLUMN}.*")

    def _transform(self, issues: DataFrame) -> DataFrame:
        vector = array_to_vector(col(_MEANS_COLUMN)["vector"])
        encoded = (
            self._with_means(issues)
            .withColumn(TEXT_VECTOR_COLUMN, vector)
            .drop(_MEANS_COLUMN)
        )
        return set_slot_names(
            encoded, TEXT_VECTOR_COLUMN, text_slot_names(self["width"])
        )

    def _with_means(self, issues: DataFrame) -> DataFrame:
        if self._means is None:
            width = self["width"]
            vectors = read_word_vectors(issues.sparkSession, self["path"], width)
            if vectors.count() * width > self["max_broadcast"]:
                return _add_mean_vectors_via_join(issues, vectors, width)
            self._means = _mean_vectors_via_broadcast(vectors, width)
        return issues.withColumn(_MEANS_COLUMN, self._means)


def _join_vocabulary(issue_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Inner-join ``issue_words`` with the materialized vocabulary.

    Spark estimates the exploded words to be as small as their source texts. Without an explicit
    join strategy, it may broadcast them and run all downstream work in the vocabulary's one task.
    """
    if vocabulary.count() <= MAX_BROADCAST_KEYS:
        return issue_words.join(broadcast(vocabulary), "word")
    return lookup(issue_words, vocabulary, "word", ["issue_id", "word"]).dropna(
        subset="rarity"
    )


class RandomIndexingWordVectors(Estimator):
    """Learns vectors for tokens with at least ``min_count`` occurrences and saves them to ``path``.

    Uses random indexing. Each word is hashed to a fixed vector of random signs. An issue's context
    vector is the IDF-weighted sum of its words' sign vectors, scaled to about unit length. A word's
    vector is the mean of the contexts it occurs in minus the global mean, so words used in similar
    contexts get similar vectors. Training consists only of aggregations: no single process holds
    the model, so there is no limit on vocabulary size.
    """

    def __init__(
        self,
        path: str | None = None,
        width: int = VECTOR_WIDTH,
        min_count: int = 5,
        seed: int = 42,
    ):
        super().__init__()
        self.path = path
        self.width = width
        self.min_count = min_count
        self.seed = seed

    def _fit(self, issues: DataFrame) -> MeanWordVectors:
        path = self.path or f"{scratch_path(issues.sparkSession, 'words')}.parquet"
        texts = checkpointed(issues.select("issue_id", issue_tokens().alias("tokens")))
        issue_words = texts.select(
            "issue_id", explode(array_distinct("tokens")).alias("word")
        )
        tokens = texts.select(
            explode("tokens").alias("word"), lit(True).alias("is_token")
        )
        vocabulary = (
            tokens.union(issue_words.select("word", lit(False)))
            .groupBy("word")
            .agg(count_if("is_token"), count_if(~col("is_token")))
            .toDF("word", "occurrences", "issues")
            .filter(col("occurrences") >= self.min_count)
            .select("word", log((texts.count() + 1) / col("issues")).alias("rarity"))
        )
        contexts = checkpointed(
            self._contexts(_join_vocabulary(issue_words, checkpointed(vocabulary)))
        )

        mean_context = contexts.agg(_mean_vector(self.width)).first()[0]
        centered_mean_exprs = (
            f"(sum(vector[{slot}]) - count(*) * {mean!r}D) / (count(*) + {PRIOR_ISSUES})"
            for slot, mean in enumerate(mean_context)
        )
        vector = expr(f"array({', '.join(centered_mean_exprs)})").cast("array<float>")
        word_contexts = contexts.select(explode("words").alias("word"), "vector")
        write_word_vectors(
            word_contexts.groupBy("word").agg(vector.alias("vector")), path
        )
        return MeanWordVectors(path, self.width)

    def _contexts(self, issue_words: DataFrame) -> DataFrame:
        """Return each issue's distinct ``words`` and its context ``vector``."""
        hashes = {
            f"signs_{hash_index}": xxhash64("word", lit(self.seed), lit(hash_index))
            for hash_index in range(self.width // 64 + 1)
        }
        sum_exprs = (
            f"sum(rarity * (2 * getbit(signs_{slot // 64}, {slot % 64}) - 1))"
            for slot in range(self.width)
        )
        context_sums = (
            issue_words.withColumns(hashes)
            .groupBy("issue_id")
            .agg(
                collect_list("word").alias("words"),
                expr(f"array({', '.join(sum_exprs)})").alias("vector"),
                # Distinct words' sign vectors are nearly orthogonal, so this approximates the L2 norm.
                sqrt(F.sum(col("rarity") ** 2) * self.width).alias("length"),
            )
        )
        normalized = transform("vector", lambda x: x / col("length"))
        return context_sums.select("words", normalized.alias("vector"))
