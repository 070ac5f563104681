"""Helpers shared by the job modules for reading inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issueclock.functions.times import utc
from issueclock.models.embeddings import MeanWordVectors
from issueclock.models.encoder import FrozenEncoder, encoder_files
from issueclock.schemas import ARCHIVE_LINES, TRAINING_ISSUES, WORD_VECTORS
from issueclock.sources import storage
from issueclock.sources.archive import read_archive
from issueclock.sources.tables import (
    resolve_table_path,
    read_table,
    repartition_to_cores,
    table_path,
)
from issueclock.sources.word_vectors import VECTOR_WIDTH

# Default start dates of the validation and test periods.
VALIDATION_FROM = utc(2023, 8, 1)
TEST_FROM = utc(2023, 10, 1)


def resolve_archive_path(spark: SparkSession, data_dir: str) -> str:
    """Return the ``archive_lines`` table path if it exists, else ``data_dir`` (hourly files)."""
    lines_path = resolve_table_path(spark, data_dir, ARCHIVE_LINES)
    return lines_path if storage.exists(spark, lines_path) else data_dir


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, resolve_archive_path(spark, data_dir))


def training_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAINING_ISSUES)


def read_issue_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training issues, repartitioning as needed for jobs dominated by text processing."""
    issues = training_issues(spark, data_dir)
    path = table_path(data_dir, TRAINING_ISSUES)
    return repartition_to_cores(issues, path) if storage.exists(spark, path) else issues


def load_pretrained_word_vectors(
    data_dir: str, vectors_path: str | None = None, width: int = VECTOR_WIDTH
) -> MeanWordVectors:
    """Build an encoder from a word vector table or text file (default: table in ``data_dir``)."""
    return MeanWordVectors(vectors_path or table_path(data_dir, WORD_VECTORS), width)


def load_frozen_encoder(spark: SparkSession, encoder: str | None) -> FrozenEncoder:
    """Load the transformer from the ``encoder`` directory, failing fast if it is missing."""
    encoder_files(spark, encoder)
    return FrozenEncoder(encoder)
