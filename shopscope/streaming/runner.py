"""Helpers to run streaming queries and read their progress."""

from __future__ import annotations

import threading
from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait until all queries end; raise as soon as any of them fails, also while others
    run on."""
    waiting = list(queries)
    while waiting:
        for q in list(waiting):
            if q.awaitTermination(1):
                waiting.remove(q)
            if q.exception() is not None:
                raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


class LateRows(StreamingQueryListener):
    """Counts the rows that stateful operators dropped as too late, over whole runs of queries.

    Add it with ``spark.streams.addListener`` before the queries start.  A query's own recent
    progress covers only its last micro-batches.
    """

    def __init__(self) -> None:
        self._dropped: Counter[str] = Counter()
        self._ended: defaultdict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self._dropped[str(progress.runId)] += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def so_far(self, query: StreamingQuery) -> int:
        return self._dropped[str(query.runId)]

    def of_ended(self, query: StreamingQuery, timeout: float = 60) -> int:
        """The rows that a query dropped in its whole run; waits until its last progress is in."""
        if not self._ended[str(query.runId)].wait(timeout):
            raise TimeoutError(f"no end of streaming query {query.name or query.id} was reported")
        return self.so_far(query)
