"""Write a stream to an output folder with exactly-once semantics for each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from firstlook.session import (
    LISTING_PARALLELISM_KEY,
    SHUFFLE_PARTITIONS_KEY,
    task_per_core,
)
from firstlook.storage.output import OutputTransaction, Output

BatchHandler = Callable[[OutputTransaction, DataFrame], None]


@dataclass(frozen=True)
class Inbox:
    """A streaming source folder. Files must arrive atomically and never be modified afterwards.

    By default a job processes the available files and stops. With ``poll_every``, an interval such
    as "1 minute", it keeps polling for new files. Avoid wildcards such as ``[`` and ``*`` in
    Parquet file names: they make Spark deliver the files of a batch more than once.
    """

    folder: str
    files_per_batch: int = 1000
    poll_every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that picks up every file, even one with an old timestamp."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


def run_stream(
    stream: DataFrame, inbox: Inbox, output_folder: str, process_batch: BatchHandler
) -> Output:
    """Apply ``process_batch`` to each batch of ``stream`` and commit its changes with the batch id.

    Spark may replay the last batch after a restart. If its id is already committed, it is skipped.
    """
    spark = stream.sparkSession
    output = Output(spark, output_folder)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = output.notes.get("last_batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint in {output.folder} is older than its tables"
            )
        if batch_id == last_committed_id:
            # Stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.draft() as draft:
            process_batch(draft, batch_df)
            draft.notes["last_batch"] = batch_id

    trigger = (
        {"processingTime": inbox.poll_every}
        if inbox.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{output.folder}/_checkpoint")
        .trigger(**trigger)
    )
    with task_per_core(spark, LISTING_PARALLELISM_KEY):
        # The state store's partition count is fixed at first start, however little state it holds.
        with task_per_core(spark, SHUFFLE_PARTITIONS_KEY):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if not output.names:
        # No files have arrived yet. Commit empty tables so that readers can still query them.
        with output.draft() as draft:
            process_batch(draft, spark.createDataFrame([], stream.schema))
    return output
