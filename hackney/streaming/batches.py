"""Running streams whose micro-batches a function handles, and acting on their state at fixed times."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger_seconds: int | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``handle``: all that is available, or live every ``trigger_seconds``."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    live = {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else {"availableNow": True}
    return writer.trigger(**live).start()


def run_with_ticks(queries: Sequence[StreamingQuery], tick: Callable[[], None], every_seconds: float | None = None,
                   run_seconds: float | None = None) -> None:
    """Call ``tick`` every ``every_seconds`` while the queries run, then stop them.

    The clock doesn't depend on the data, so a quiet stream is reported too.
    ``tick`` is called once at least.  Without ``every_seconds`` the queries end
    by themselves and it is called after that.  A query that fails raises its error here.
    """
    started = due = time.monotonic()
    try:
        while True:
            due += every_seconds or 0
            for query in queries:
                query.awaitTermination(max(due - time.monotonic(), 0.001) if every_seconds else None)
            tick()
            if not every_seconds or (run_seconds is not None and due + every_seconds > started + run_seconds):
                break
    finally:
        for query in queries:
            query.stop()
