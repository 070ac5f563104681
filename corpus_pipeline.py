"""Pipeline that converts raw documents into compressed token files for language model training.

    spark-submit corpus_pipeline.py <data directory> <new output directory for token files>

Each stage reads the previous stage's output and is checkpointed as Parquet on shared storage, so
losing an executor never recomputes an earlier stage. All stages but the last preserve their input
columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from issueclock.llm import decontamination, jaccard, jobs, mixing, quality
from issueclock.session import build_session
from issueclock.sources import storage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null, empty and very short texts.

    Texts are scored without truncation, and a quality score of exactly 0.5 passes. Duplicate rows
    each contribute votes and are kept or dropped together.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near-duplicates.

    Documents match when the Jaccard similarity of their five-word shingles is at least 0.8. Texts
    are shingled without truncation, and duplicate rows are reduced to one. Rows with no words or
    a null id never match and are kept.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of any length that share a word 10-gram with a benchmark item.

    Null and empty texts never match. Rows are checked independently, so duplicates are kept or
    dropped together.
    """
    return decontamination.decontaminate(docs, jobs.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero, one or two times to match the target source weights.

    Copies keep their original id, and duplicate rows are all sampled the same number of times.
    A null source is treated as a separate source, and texts with no words are dropped. Documents
    are counted and sampled without truncation; one is included if exactly half of it fits the
    remaining budget.
    """
    return jobs.build_standard_mixture(docs).resample(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token files and read them back to return each row's position, checksum and shard.

    Each of the 64 shards is a directory holding its quota of every source, shuffled with a fixed
    seed. Duplicate rows are all written, spaced far apart. A null text is encoded as just the
    end-of-text token, and texts are never truncated.
    """
    return jobs.write_and_list_tokens(
        mixing.assign_mixture_shards(docs), path, sections=("shard", "slot")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, *, token_path: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    scratch_dir = storage.scratch_path(spark, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"path": token_path} if stage is write_tokens else {}
        result = stage(spark, docs, sf_dir, **options)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    data_dir, token_dir = sys.argv[1:]
    written = run(build_session(), data_dir, token_path=token_dir)
    written.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
