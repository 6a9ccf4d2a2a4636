"""Statistics of running streams: micro-batches written, failures and observed counters."""

from __future__ import annotations

import threading

from pyspark.sql.streaming import StreamingQueryListener


class StreamStatistics(StreamingQueryListener):
    """Counts micro-batches and failed queries, and sums the metrics a stream observes under ``name``.

    Register with ``spark.streams.addListener``; counters cover every query of
    the session. Events arrive asynchronously, after each micro-batch commits.
    """

    def __init__(self, name: str):
        self.name = name
        self.batches = 0
        self.failures = 0
        self.totals: dict[str, int] = {}
        self._lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        return None

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        with self._lock:
            self.batches += 1
            metrics = progress.observedMetrics.get(self.name)
            if metrics is not None:
                for key, value in metrics.asDict().items():
                    self.totals[key] = self.totals.get(key, 0) + (value or 0)

    def onQueryIdle(self, event) -> None:
        return None

    def onQueryTerminated(self, event) -> None:
        if event.exception:
            with self._lock:
                self.failures += 1


def observed_totals(query, name: str) -> dict[str, int]:
    """Sum of the metrics observed under ``name`` over a finished query's recent progress."""
    totals: dict[str, int] = {}
    for progress in query.recentProgress:
        metrics = progress.observedMetrics.get(name)
        if metrics is not None:
            for key, value in metrics.asDict().items():
                totals[key] = totals.get(key, 0) + (value or 0)
    return totals
