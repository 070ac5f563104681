"""Replay stored rows to a streaming consumer for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from issueclock.concurrency import run_concurrently
from issueclock.sources import storage
from issueclock.sources.archive import WatchedArchive, watch_archive
from issueclock.sources.storage import OwnedFolder, get_checkpoint_dir

Consumer = Callable[..., StreamingQuery]

# Each row group is read by one task, so a few large row groups would leave most cores idle.
_ROW_GROUP_BYTES = 2 * 1024 * 1024


def split_by_time(
    df: DataFrame, time_col: Column, n_deliveries: int
) -> list[DataFrame]:
    """Split rows into consecutive time ranges of equal length. Null timestamps go in the first."""
    epoch_seconds = unix_seconds(time_col)
    min_ts, max_ts = df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    if min_ts is None:
        return [df]
    interval = (max_ts - min_ts) // n_deliveries + 1
    # Literal bounds are pushed down to the scan; arithmetic on the column would prevent that.
    bounds = [
        timestamp_seconds(lit(min_ts + interval * n)) for n in range(n_deliveries + 1)
    ]
    later_dfs = [
        df.filter((time_col >= start) & (time_col < end))
        for start, end in zip(bounds[1:], bounds[2:])
    ]
    return [df.filter((time_col < bounds[1]) | time_col.isNull()), *later_dfs]


def _replay_deliveries(
    deliveries: Sequence[Sequence[DataFrame]],
    write: Callable[[DataFrame, str], None],
    read_stream: Callable[[DataFrame, str], DataFrame | WatchedArchive],
    consumer: Consumer,
) -> None:
    spark = deliveries[0][0].sparkSession
    landing_dir = OwnedFolder(spark, f"{get_checkpoint_dir(spark)}/issueclock/inbox")
    try:
        # A time range often spans only a few source files, so stage all deliveries concurrently.
        write_tasks = (
            partial(write, df, f"{landing_dir.path}/waiting/{stream_id}-{delivery_id}")
            for delivery_id, delivery in enumerate(deliveries)
            for stream_id, df in enumerate(delivery)
        )
        run_concurrently(spark, *write_tasks)
        for delivery_id, delivery in enumerate(deliveries):
            streams = []
            for stream_id, df in enumerate(delivery):
                storage.make_folder(spark, f"{landing_dir.path}/{stream_id}")
                staged_path = f"{landing_dir.path}/waiting/{stream_id}-{delivery_id}"
                storage.rename(
                    spark, staged_path, f"{landing_dir.path}/{stream_id}/{delivery_id}"
                )
                streams.append(read_stream(df, f"{landing_dir.path}/{stream_id}"))
            consumer(*streams).awaitTermination()
    finally:
        landing_dir.remove()


def replay_streams(
    deliveries: Sequence[Sequence[DataFrame]], consumer: Consumer
) -> None:
    """Write each delivery (one DataFrame per stream) to files and run the consumer until caught up.

    The consumer stops after each delivery and resumes from its checkpoint for the next, as a
    scheduled job would.
    """

    def write(df: DataFrame, path: str) -> None:
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)

    def read_stream(df: DataFrame, path: str) -> DataFrame:
        reader = df.sparkSession.readStream.schema(df.schema)
        return reader.parquet(path, recursiveFileLookup=True)

    _replay_deliveries(deliveries, write, read_stream, consumer)


def replay_rows(deliveries: Sequence[DataFrame], consumer: Consumer) -> None:
    """Replay deliveries to a single-stream consumer. See :func:`replay_streams`."""
    replay_streams([[df] for df in deliveries], consumer)


def _to_readable_file_name(file_name: str) -> str:
    """Prefix hidden file names and ensure a ``.gz`` suffix so gzip readers do not skip the file."""
    visible_name = f"file{file_name}" if file_name.startswith(("_", ".")) else file_name
    return visible_name if visible_name.endswith(".gz") else f"{visible_name}.gz"


def replay_archive(deliveries: Sequence[DataFrame], consumer: Consumer) -> None:
    """Replay archive lines as hourly gzip files, simulating a download. See :func:`replay_rows`."""
    spark = deliveries[0].sparkSession
    n_partitions = spark.sparkContext.defaultParallelism

    def write(lines_df: DataFrame, path: str) -> None:
        # Spark can name partition directories but not part files, so stage each file and rename it.
        staging_dir = OwnedFolder(
            spark, f"{get_checkpoint_dir(spark)}/issueclock/staged"
        )
        partitioned_df = lines_df.select("file_name", "line").repartition(
            n_partitions, "file_name"
        )
        try:
            writer = partitioned_df.write.partitionBy("file_name").option(
                "maxRecordsPerFile", 0
            )
            writer.text(staging_dir.path, compression="gzip")
            storage.make_folder(spark, path)
            for partition_dir in storage.list_child_names(spark, staging_dir.path):
                if partition_dir.startswith("file_name="):
                    (part_file,) = storage.list_child_names(
                        spark, f"{staging_dir.path}/{partition_dir}"
                    )
                    name = _to_readable_file_name(
                        partition_dir.removeprefix("file_name=")
                    )
                    storage.rename(
                        spark,
                        f"{staging_dir.path}/{partition_dir}/{part_file}",
                        f"{path}/{name}",
                    )
        finally:
            staging_dir.remove()

    stream_deliveries = [[lines_df] for lines_df in deliveries]
    _replay_deliveries(
        stream_deliveries, write, lambda _, path: watch_archive(spark, path), consumer
    )
