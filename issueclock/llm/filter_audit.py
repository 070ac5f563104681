"""Audit how filters interact by reporting what each removes under every possible filter order.

Each document gets a bitmask with one bit per failed filter. The audit only needs counters per part
and mask, which a streaming query updates as files arrive. The duplicate filter rejects a document
if one with a smaller id has the same text, so a mask can change later. Keyed state tracks the
documents with the minimum id for each text; when a smaller id arrives, their counts are retracted
and re-emitted as duplicates. The result is therefore independent of file order, batch boundaries
and restarts.

Text metrics and hashes are computed map-side, so the text itself is never shuffled or stored.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    current_timestamp,
    explode,
    expr,
    left,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from issueclock.llm.tasks import sanitize_text
from issueclock.llm.text_counts import with_text_counts
from issueclock.sources import storage
from issueclock.sources.tables import create_local_df

# Maps each filter's letter to its failure condition: SQL over ``text`` and the text_counts columns.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_characters",
    "D": "text RLIKE '[#$%&*|]'",
}
DUPLICATE_FILTER = "E"

# Includes the duplicate filter. Each part gets one row per step of each order, at most 4,320.
MAX_FILTERS = 6

# Approximate number of texts per state row. Bucketing avoids one Python call per text.
TEXTS_PER_STATE_ROW = 1_024

_COUNTS = ["documents", "good", "toxic"]
_DELTA_COLUMNS = {"part": "string", "failed": "long"} | dict.fromkeys(_COUNTS, "long")
_STATE_COLUMNS = {"text_key": "string", "doc_id": "long"} | _DELTA_COLUMNS

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise RocksDB preallocates megabytes for each partition's logs, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _to_ddl(columns: Mapping[str, str], kind: str = "{}") -> str:
    return ", ".join(
        f"{name} {kind.format(data_type)}" for name, data_type in columns.items()
    )


def _split_duplicates(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split rows with a text key into canonical rows (minimum id, counts summed) and duplicates."""
    keyed = pdf[pdf.text_key.notna()]
    is_min_id = keyed.doc_id == keyed.groupby("text_key", sort=False).doc_id.transform(
        "min"
    )
    canonical = keyed[is_min_id]
    if not canonical.text_key.is_unique:
        group_columns = [name for name in canonical.columns if name not in _COUNTS]
        canonical = canonical.groupby(group_columns, as_index=False)[_COUNTS].sum()
    return canonical, keyed[~is_min_id]


def _deduplicate_locally(
    batches: Iterable[pd.DataFrame], copy_bit: int
) -> Iterator[pd.DataFrame]:
    """Pre-aggregate duplicates within each batch. They need no state, so hot keys become counts."""
    for pdf in batches:
        canonical, duplicates = _split_duplicates(pdf)
        duplicates = duplicates.assign(failed=duplicates.failed | copy_bit)
        finalized = pd.concat([pdf[pdf.text_key.isna()], duplicates])
        # These rows can go to any state bucket; summing their bucket ids spreads the load.
        aggregations = dict.fromkeys([*_COUNTS, "bucket"], "sum") | {"doc_id": "max"}
        yield canonical
        yield finalized.groupby(["part", "failed"], as_index=False).agg(
            aggregations
        ).assign(text_key=None)


def _update_dedup_state(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState, copy_bit: int
) -> Iterator[pd.DataFrame]:
    """Emit deltas for new rows; retract superseded rows and re-emit them as duplicates."""
    canonical = (
        pd.DataFrame(dict(zip(_STATE_COLUMNS, state.get))) if state.exists else None
    )
    for pdf in batches:
        canonical, duplicates = _split_duplicates(
            pd.concat([canonical, pdf[list(_STATE_COLUMNS)]], ignore_index=True)
        )
        yield pdf[list(_DELTA_COLUMNS)]
        if len(duplicates := duplicates[list(_DELTA_COLUMNS)]):
            yield duplicates.assign(**{name: -duplicates[name] for name in _COUNTS})
            yield duplicates.assign(failed=duplicates.failed | copy_bit)
    if canonical is not None and len(canonical):
        state.update(tuple(canonical[name].tolist() for name in _STATE_COLUMNS))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the on-disk RocksDB state store, since state grows with the corpus."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled id, with each flag set if any of its labels is 1."""
    return labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )


class FilterAudit:
    """An incremental audit that stores its streaming checkpoint and counters in ``folder``.

    Null text is treated as empty, so it matches other empty texts. Texts are never truncated. A
    null part is treated as the empty string. A condition that evaluates to null counts as a pass.
    All rows that share a text's minimum id pass the duplicate filter, so a repeated row isn't a
    duplicate of itself. Rows with a null id are excluded from duplicate detection. Other columns
    are ignored, and an audit of no documents has no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        filters: Mapping[str, str] = FILTERS,
        copy_filter: str = DUPLICATE_FILTER,
        part: str = "source",
    ):
        self.spark = spark
        self.folder = folder
        self.filters = dict(filters)
        self.part = part
        self.letters = [*filters, copy_filter]
        if any(len(letter) != 1 for letter in self.letters) or copy_filter in filters:
            raise ValueError("every filter needs a letter of its own")
        if len(self.letters) > MAX_FILTERS:
            raise ValueError(
                f"the orders of more than {MAX_FILTERS} filters are too many to list"
            )

    def catch_up(
        self,
        documents: str,
        labels: DataFrame | None = None,
        *,
        batches: int = 3,
        expected_documents: int | None = None,
    ) -> StreamingQuery:
        """Ingest the unprocessed Parquet files at ``documents`` and return the terminated query.

        Each micro-batch reads up to ``1 / batches`` of all files at that path. ``labels`` has the
        columns ``doc_id``, ``quality`` and ``toxic``. The first call sizes the state for
        ``expected_documents``, which defaults to the current document count; set it higher if the
        corpus will grow severalfold.
        """
        static_df = self.spark.read.parquet(documents)
        n_buckets = self._buckets(lambda: expected_documents or static_df.count())
        reader = self.spark.readStream.schema(static_df.schema).options(
            maxFilesPerTrigger=math.ceil(len(static_df.inputFiles()) / batches),
            maxFileAge="36500d",
        )
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        parent, _, name = documents.rstrip("/").rpartition("/")
        masks_df = self._masks(reader.parquet(f"{parent}/{{{name}}}"), labels)

        copy_bit = 1 << len(self.filters)
        bucketed_df = masks_df.withColumn(
            "bucket", pmod(xxhash64("text_key"), n_buckets)
        )
        deduplicate = partial(_deduplicate_locally, copy_bit=copy_bit)
        deltas_df = (
            bucketed_df.mapInPandas(deduplicate, bucketed_df.schema.toNullable())
            .withColumn("bucket", col("bucket") % n_buckets)
            .groupBy("bucket")
            .applyInPandasWithState(
                partial(_update_dedup_state, copy_bit=copy_bit),
                _to_ddl(_DELTA_COLUMNS),
                _to_ddl(_STATE_COLUMNS, "array<{}>"),
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
        writer = deltas_df.writeStream.outputMode("update").foreachBatch(self._record)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _use_rocksdb_state_store(self.spark):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def changes(self) -> DataFrame:
        """Return the counter deltas for each ``batch``. Retractions can make them negative."""
        path = f"{self.folder}/changes"
        schema = f"batch long, written timestamp, {_to_ddl(_DELTA_COLUMNS)}"
        storage.make_folder(self.spark, path)
        # A batch replayed after a restart is written twice, so keep only the latest attempt.
        attempts = (
            self.spark.read.schema(schema)
            .parquet(path)
            .groupBy("batch", "part", "failed")
        )
        return attempts.agg(*(max_by(name, "written").alias(name) for name in _COUNTS))

    def counters(self) -> DataFrame:
        """Return ``documents``, ``good`` and ``toxic`` counts per ``part`` and ``failed`` mask."""
        return self._summed(self.changes()).where(col("documents") > 0)

    def report(self) -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with its ``filter``.

        ``kept`` counts the documents remaining after the step and ``removed`` those it drops, of
        which ``good_lost`` and ``toxic_lost`` are labelled good and toxic. ``redundant`` counts the
        documents that fail the filter but were removed earlier, and ``unique_fails`` those that
        fail only this filter. ``shapley`` is the filter's removals summed over all orders, which
        equals its Shapley value times the number of orders.
        """
        failed_mask = col("failed")
        filter_bit = col("own")
        earlier_mask = col("earlier")
        fails_filter = failed_mask.bitwiseAND(filter_bit) != 0
        reaches_step = failed_mask.bitwiseAND(earlier_mask) == 0

        def sum_if(
            condition: Column, alias: str, count_column: str = "documents"
        ) -> Column:
            return F.sum(when(condition, col(count_column)).otherwise(0)).alias(alias)

        steps_df = (
            self.counters()
            .repartition("part")
            .join(broadcast(self._steps_by_mask()), "failed")
            .groupBy("part", "filter_order", "step", "filter")
            .agg(
                sum_if(reaches_step & ~fails_filter, "kept"),
                sum_if(reaches_step & fails_filter, "removed"),
                sum_if(~reaches_step & fails_filter, "redundant"),
                sum_if(failed_mask == filter_bit, "unique_fails"),
                sum_if(reaches_step & fails_filter, "good_lost", "good"),
                sum_if(reaches_step & fails_filter, "toxic_lost", "toxic"),
            )
        )
        shapley = (
            F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
        )
        return steps_df.select(*steps_df.drop("filter").columns, shapley, "filter")

    def _buckets(self, count_documents: Callable[[], int]) -> int:
        """Return the bucket count, persisted with the filters because the state depends on both."""
        path = f"{self.folder}/layout.json"
        expected_layout = {
            "letters": self.letters,
            "filters": self.filters,
            "part": self.part,
        }
        if not storage.exists(self.spark, path):
            n_buckets = math.ceil((count_documents() + 1) / TEXTS_PER_STATE_ROW)
            layout_json = json.dumps(expected_layout | {"buckets": n_buckets})
            storage.write_bytes(self.spark, path, layout_json.encode())
        layout = json.loads(storage.read_bytes(self.spark, path))
        n_buckets = layout.pop("buckets")
        if layout != expected_layout:
            raise ValueError(
                f"the audit in {self.folder} was begun with other filters: {layout}"
            )
        return n_buckets

    def _masks(self, documents: DataFrame, labels: DataFrame | None) -> DataFrame:
        """Return one row per document in the state schema, with the duplicate bit not yet set."""
        normalized_df = documents.select(
            col("doc_id").cast("long").alias("doc_id"),
            sanitize_text(self.part).alias("part"),
            sanitize_text().alias("text"),
        )
        conditions = enumerate(self.filters.values())
        bits = (
            when(expr(condition), 1 << i).otherwise(0) for i, condition in conditions
        )
        text_key = when(col("doc_id").isNotNull(), left(sha2("text", 256), lit(32)))
        masks_df = with_text_counts(normalized_df).select(
            text_key.alias("text_key"),
            "doc_id",
            "part",
            sum(bits, lit(0)).cast("long").alias("failed"),
        )
        if labels is None:
            masks_df = masks_df.withColumns({"good": lit(False), "toxic": lit(False)})
        else:
            masks_df = masks_df.join(
                storage.checkpointed(_aggregate_labels(labels)), "doc_id", "left"
            )
        # Fill nulls, or pandas would convert these integer columns to floats.
        filled_columns = {
            name: coalesce(col(name).cast("long"), lit(0))
            for name in ("doc_id", *_COUNTS)
        }
        return (
            masks_df.withColumn("documents", lit(1))
            .withColumns(filled_columns)
            .select(*_STATE_COLUMNS)
        )

    @staticmethod
    def _summed(deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy("part", "failed").agg(
            *(F.sum(name).alias(name) for name in _COUNTS)
        )

    def _record(self, deltas_df: DataFrame, batch: int) -> None:
        metadata_columns = {
            "batch": lit(batch).cast("long"),
            "written": current_timestamp(),
        }
        totals_df = self._summed(deltas_df).withColumns(metadata_columns)
        totals_df.write.parquet(f"{self.folder}/changes", mode="append")

    def _steps_by_mask(self) -> DataFrame:
        """Return every combination of failure mask, filter order and step.

        ``own`` is the bit of the step's filter and ``earlier`` the mask of the preceding filters.
        """
        filter_bits = {letter: 1 << i for i, letter in enumerate(self.letters)}
        rows = (
            (
                "".join(order),
                step + 1,
                letter,
                filter_bits[letter],
                sum(map(filter_bits.get, order[:step])),
            )
            for order in permutations(self.letters)
            for step, letter in enumerate(order)
        )
        schema = "filter_order string, step int, filter string, own long, earlier long"
        masks = sequence(lit(0).cast("long"), lit(2 ** len(filter_bits) - 1))
        return create_local_df(self.spark, rows, schema).withColumn(
            "failed", explode(masks)
        )
