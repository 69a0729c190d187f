"""Helpers for writing streams to stored tables with exactly-once semantics.

A ledger entry may be corrected years later, so no watermark could safely evict state. The jobs therefore keep
their state in stored tables rather than on the executors. Spark replays the last batch on restart; tables that
have already committed it skip it. The checkpoint is stored alongside the tables and must be kept with them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthline.session import splits_of_at_most
from hearthline.sources.files import glob
from hearthline.sources.outputs import Outputs
from hearthline.sources.schemas import SCHEMAS

# Finding the latest entries sorts all rows in a task, and they take many times their Parquet size in memory.
MOST_BYTES_PER_TASK = 16 * 2**20


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing_dir)


def run_stream(
    writer: DataStreamWriter, outputs: Outputs, interval: str | None
) -> None:
    """Process all available data and stop or, given a trigger ``interval`` such as "10 minutes", run until stopped."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # Cap the split size so larger batches get more tasks, not larger ones. The source rereads this setting every batch.
    with splits_of_at_most(outputs.spark, MOST_BYTES_PER_TASK):
        writer.option("checkpointLocation", outputs.path("checkpoint")).trigger(
            **trigger
        ).start().awaitTermination()


def for_each_batch(
    stream: DataFrame,
    outputs: Outputs,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> None:
    """Call ``process_batch`` with the DataFrame and batch name of each micro-batch."""
    # A new checkpoint would restart batch IDs at 0, and the tables would skip those batches as already committed.
    if glob(outputs.spark, outputs.path("*/_batches/batch-0")) and not glob(
        outputs.spark, outputs.path("checkpoint")
    ):
        raise FileNotFoundError(
            f"{outputs.folder} holds the tables of a stream but not its checkpoint"
        )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, f"batch-{batch_id}")

    run_stream(stream.writeStream.foreachBatch(handle_batch), outputs, interval)
