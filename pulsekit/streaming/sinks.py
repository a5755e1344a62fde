"""Running a streaming query over everything that has arrived."""

from __future__ import annotations


def run_to_end(query_writer, checkpoint: str):
    """Start a stream that processes everything available, then stops; waits for it."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
