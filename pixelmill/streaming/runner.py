"""Shared trigger and checkpoint setup for streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a checkpointed streaming query.

    ``every`` is the processing-time trigger interval, such as ``"1 minute"``. If it is ``None``,
    the query processes all available input and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    )
