"""Start streaming queries and run them over whatever input is available."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, sink: str | None, checkpoint: str, fmt: str = "parquet",
          output_mode: str = "append", foreach_batch=None, available_now: bool = True,
          processing_time: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Start ``stream`` into a checkpointed sink.

    With ``available_now`` the query processes the input present at start in
    one or more micro-batches and stops; otherwise it runs on
    ``processing_time`` (for example ``'5 seconds'``).
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "5 seconds")
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format(fmt).start(sink)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
