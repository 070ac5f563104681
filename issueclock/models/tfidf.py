"""TF-IDF weights for issue tokens, using a vocabulary fitted on the training issues."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    arrays_zip,
    broadcast,
    col,
    explode,
    inline,
    lit,
    unwrap_udt,
)

from issueclock.functions.text import issue_tokens
from issueclock.models.stage import (
    TEXT_VECTOR_COLUMN,
    PersistableTransformer,
    set_slot_names,
    get_slot_names,
)
from issueclock.sources.tables import create_local_df

# Each vocabulary term has its own vector slot; out-of-vocabulary (OOV) terms share hash buckets.
MODEL_VOCAB_SIZE = 1_000
OOV_BUCKETS = 64

# Tokens are never empty, so this is safe for counting documents and padding an empty vocabulary.
_PLACEHOLDER_TERM = ""


def get_top_terms_by_doc_freq(
    documents: DataFrame, terms: Column, size: int, min_documents: int = 1
) -> tuple[int, dict[str, int]]:
    """Return the document count and the top ``size`` terms with their document frequencies.

    Ties are broken by code point, whereas ``CountVectorizer`` breaks them nondeterministically.
    Only the selected terms are collected to the driver.
    """
    term, count = col("term"), col("count")
    with_placeholder = array_union(terms, lit([_PLACEHOLDER_TERM]))
    counts = (
        documents.select(explode(with_placeholder).alias("term"))
        .groupBy("term")
        .count()
    )
    candidates = counts.filter((count >= min_documents) | (term == _PLACEHOLDER_TERM))
    doc_freq = dict(candidates.orderBy(count.desc(), term).limit(size + 1).collect())
    return doc_freq.pop(_PLACEHOLDER_TERM, 0), doc_freq


def count_terms(
    df: DataFrame,
    terms: Column,
    vocabulary: Sequence[str],
    output_col: str,
    binary: bool = False,
) -> DataFrame:
    """Add a sparse vector of vocabulary term counts, or presence flags if ``binary`` is set."""
    slot_terms = list(vocabulary) or [_PLACEHOLDER_TERM]
    vectorizer = CountVectorizerModel.from_vocabulary(
        slot_terms, "_terms", output_col, binary=binary
    )
    vectorized = vectorizer.transform(df.withColumn("_terms", terms)).drop("_terms")
    return set_slot_names(
        vectorized, output_col, [f"{output_col}:{term}" for term in slot_terms]
    )


def count_terms_with_oov(
    df: DataFrame,
    terms: Column,
    vocabulary: Sequence[str],
    output_col: str,
    binary: bool = False,
) -> DataFrame:
    """Like :func:`count_terms`, but append hash buckets for out-of-vocabulary terms."""
    vectorized = count_terms(
        df.withColumn("_all", terms), col("_all"), vocabulary, "_own", binary
    )
    stages = [
        StopWordsRemover(
            inputCol="_all",
            outputCol="_rest",
            stopWords=list(vocabulary),
            caseSensitive=True,
        ),
        HashingTF(
            inputCol="_rest",
            outputCol="_hashed",
            numFeatures=OOV_BUCKETS,
            binary=binary,
        ),
        VectorAssembler(inputCols=["_own", "_hashed"], outputCol=output_col),
    ]
    slot_names = [
        f"{output_col}:{term}" for term in list(vocabulary) or [_PLACEHOLDER_TERM]
    ]
    slot_names += [f"{output_col} overflow {bucket}" for bucket in range(OOV_BUCKETS)]
    assembled = (
        PipelineModel(stages)
        .transform(vectorized)
        .drop("_all", "_own", "_rest", "_hashed")
    )
    return set_slot_names(assembled, output_col, slot_names)


class TfIdf(Estimator):
    """Fits the top ``size`` tokens by document frequency, each in at least ``min_documents`` issues."""

    def __init__(self, size: int = MODEL_VOCAB_SIZE, min_documents: int = 2):
        super().__init__()
        self.size = size
        self.min_documents = min_documents

    def _fit(self, issues: DataFrame) -> TfIdfModel:
        num_docs, doc_freq = get_top_terms_by_doc_freq(
            issues, issue_tokens(), self.size, self.min_documents
        )
        return TfIdfModel(list(doc_freq), list(doc_freq.values()), num_docs)


class TfIdfModel(PersistableTransformer):
    """Weights each term as count * ln((documents + 1) / (document frequency + 1)).

    The text vector keeps OOV terms in hash buckets, weighted with a document frequency of 0.
    """

    def __init__(
        self,
        terms: Sequence[str] = (),
        doc_freq: Sequence[int] = (),
        documents: int = 0,
    ):
        super().__init__(
            terms=list(terms), doc_freq=list(doc_freq), documents=documents
        )

    @property
    def idf(self) -> list[float]:
        return [
            math.log((self["documents"] + 1) / (count + 1))
            for count in self["doc_freq"]
        ]

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        rows = zip(self["terms"], range(len(self["terms"])), self["doc_freq"], self.idf)
        return create_local_df(
            spark, rows, "term string, term_index int, doc_freq bigint, idf double"
        )

    def term_weights(self, issues: DataFrame) -> DataFrame:
        """Return one weight row per issue and vocabulary term it contains, without a shuffle."""
        vectorized = count_terms(issues, issue_tokens(), self["terms"], "counts")
        sparse = vectorized.select("issue_id", unwrap_udt("counts").alias("counts"))
        entries = sparse.select(
            "issue_id", inline(arrays_zip("counts.indices", "counts.values"))
        ).toDF("issue_id", "term_index", "term_count")
        # Safe to broadcast: the vocabulary size is capped at fit time.
        vocabulary = broadcast(self.vocabulary(issues.sparkSession))
        return entries.join(vocabulary, "term_index").select(
            "issue_id",
            "term",
            "term_index",
            col("term_count").cast("int").alias("term_count"),
            (col("term_count") * col("idf")).alias("weight"),
        )

    def _transform(self, issues: DataFrame) -> DataFrame:
        vectorized = count_terms_with_oov(issues, issue_tokens(), self["terms"], "word")
        weights = (self.idf or [0.0]) + [math.log(self["documents"] + 1)] * OOV_BUCKETS
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(weights),
            inputCol="word",
            outputCol=TEXT_VECTOR_COLUMN,
        )
        weighted = idf_scaler.transform(vectorized).drop("word")
        return set_slot_names(
            weighted, TEXT_VECTOR_COLUMN, get_slot_names(vectorized, "word")
        )
