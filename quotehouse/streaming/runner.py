"""Run streaming queries with a handler that writes each micro-batch to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quotehouse.sources.commits import Commit, CommitLog
from quotehouse.sources.files import HadoopFileSystem
from quotehouse.sources.scratch import ScratchDir
from quotehouse.sources.tables import Table

BatchHandler = Callable[[DataFrame, ScratchDir], object]
# Receives the new rows and the partitions they overwrite; None means all partitions.
ChangeHandler = Callable[[DataFrame, list[str] | None, ScratchDir], object]


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and a scratch directory scoped to that call.

    By default the query stops once all available data is processed. With a trigger interval such
    as ``every="1 minute"`` it keeps polling. Progress is saved in ``checkpoint`` so that the next
    run resumes from there; an interrupted batch is replayed.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            handler(batch_df, scratch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_changes(
    source: Table | DataFrame,
    checkpoint: str,
    handler: ChangeHandler,
    every: str | None = None,
) -> None:
    """Like :func:`run_stream`, but consume either a stream or a table's committed loads.

    Appends to a table are delivered as new rows. For overwritten partitions, the full current
    contents are delivered instead, and ``handler`` must replace its earlier output for them.
    """
    if isinstance(source, DataFrame):
        run_stream(
            source,
            checkpoint,
            lambda batch_df, scratch: handler(batch_df, [], scratch),
            every,
        )
        return
    # Progress is tracked in a separate commit log whose serial is the last processed source version.
    progress_log = CommitLog(HadoopFileSystem(source.spark, f"{checkpoint}/followed"))

    def process_new_commits(_tick: DataFrame, scratch: ScratchDir) -> None:
        last_progress = progress_log.latest()
        source_version = source.log.latest()
        new_commits = [
            commit
            for commit in source.log.between(
                last_progress.serial or 0, source_version.number
            )
            if commit.load
        ]
        if not new_commits:
            return
        if any(commit.replaces is None for commit in new_commits):
            handler(source.read(version=source_version), None, scratch)
        else:
            replaced = sorted(
                {partition for commit in new_commits for partition in commit.replaces}
            )
            appended = {
                partition for commit in new_commits for partition in commit.partitions
            }.difference(replaced)
            changes_df = source.read(
                appended, [commit.load for commit in new_commits], source_version
            ).union(source.read(replaced, version=source_version))
            handler(changes_df, replaced, scratch)
        progress_log.add(Commit(serial=source_version.number), last_progress)

    # Spark's file source is unaware of the commit log, so a rate stream is used only to trigger polling.
    ticks = (
        source.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    if every:
        run_stream(ticks, f"{checkpoint}/ticks", process_new_commits, every)
    else:
        with ScratchDir(source.spark) as scratch:
            process_new_commits(ticks, scratch)
