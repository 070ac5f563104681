"""Load pretrained word vectors from a Parquet table or a GloVe or word2vec text file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, forall, get, split, trim

from issueclock.functions.columns import is_finite
from issueclock.schemas import WORD_VECTORS
from issueclock.sources import storage

VECTOR_WIDTH = 50

# Marks a directory as containing only word vectors, so a later run can safely overwrite it.
_MARKER_FILE = "_WORD_VECTORS"


class NoUsableVectorsError(ValueError):
    """A file contains words, but none has a valid vector of the expected width."""


def _is_table_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _is_valid_vector(width: int) -> Column:
    return ((array_size("vector") == width) & forall("vector", is_finite)).eqNullSafe(
        True
    )


def _parse_vector_file(spark: SparkSession, path: str) -> DataFrame:
    """Parse a text file into ``(line, word, vector)`` rows, skipping blank lines and any header."""
    raw_df = spark.read.text(path)
    lines_df = raw_df.select(
        col("value").alias("line"), col("_metadata.file_path").alias("file")
    )
    first_file_df = lines_df = lines_df.filter(trim("line") != "")
    if len(raw_df.inputFiles()) > 1:
        # Spark reads the largest file first, but any header is in the first file by name.
        first_file_df = lines_df.filter(
            col("file") == lines_df.agg(F.min("file")).first()[0]
        )
    header = (
        first_file_df.limit(1).filter(trim("line").rlike(r"\A\d+[ \t]+\d+\z")).first()
    )
    if header:
        lines_df = lines_df.filter(col("line") != header.line)
    fields_df = lines_df.withColumn("fields", split(trim("line"), r"[ \t]+"))
    vector = F.slice("fields", 2, array_size("fields")).try_cast("array<float>")
    return fields_df.select(
        "line", get("fields", 0).alias("word"), vector.alias("vector")
    )


def read_word_vectors(
    spark: SparkSession, path: str, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return ``(word, vector)`` for the words whose vector has exactly ``width`` finite values.

    A path ending in ``.parquet`` is read as a table with one row per word. Any other path is read
    as text with a word and its vector on each line. Text input may start with a header of two
    counts, and duplicate words are resolved by keeping the lexicographically smallest vector.
    Raises :class:`NoUsableVectorsError` if there are words but no valid vectors, as happens with
    the wrong ``width``.
    """
    if _is_table_path(path):
        vectors_df = spark.read.schema(WORD_VECTORS.schema).parquet(path)
    else:
        vectors_df = _parse_vector_file(spark, path)
    valid_df = vectors_df.filter(_is_valid_vector(width))
    if valid_df.isEmpty() and (
        first_row := vectors_df.select(array_size("vector")).first()
    ):
        raise NoUsableVectorsError(
            f"no word in {path} has {width} finite numbers; the first has {first_row[0]} entries"
        )
    return (
        valid_df
        if _is_table_path(path)
        else valid_df.groupBy("word").agg(F.min("vector").alias("vector"))
    )


def write_word_vectors(vectors_df: DataFrame, path: str) -> None:
    """Write vectors to ``path`` as Parquet. Only overwrites tables written by this function."""
    if not _is_table_path(path):
        raise ValueError(
            f"word vectors are saved as a table ending in .parquet, not {path}"
        )
    spark = vectors_df.sparkSession
    marker_path = f"{path}/{_MARKER_FILE}"
    vectors_df.write.parquet(
        path, mode="overwrite" if storage.exists(spark, marker_path) else "error"
    )
    storage.write_bytes(spark, marker_path)


def import_word_vectors(
    spark: SparkSession, source_path: str, width: int, table_path: str
) -> DataFrame:
    """Convert a text file to a Parquet table at ``table_path``, and read it back.

    Invalid lines are quarantined as text in the table's ``_rejected`` subdirectory.
    """
    write_word_vectors(read_word_vectors(spark, source_path, width), table_path)
    rejected_df = _parse_vector_file(spark, source_path).filter(
        ~_is_valid_vector(width)
    )
    rejected_df.select("line").write.text(f"{table_path}/_rejected")
    return read_word_vectors(spark, table_path, width)
