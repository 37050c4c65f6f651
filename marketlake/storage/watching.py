"""Refresh a session's views while other applications load and stream data into the lake.

Every write ends by updating its table's marker file. A background thread polls the marker times,
which takes a few storage requests and no Spark job, and refreshes only the tables that changed.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Event

from pyspark import InheritableThread

from marketlake.storage import catalog
from marketlake.storage.lake import Lake

_log = logging.getLogger("marketlake")


class ViewRefresher:
    """Makes other sessions' writes visible in the views registered by the lake's session."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._last_stamps = defaultdict(lambda: (None, None))

    def catch_up(self) -> list[str]:
        """Refresh recently written tables and return their names.

        Storage timestamps may have one-second resolution, so a write just after this call could
        leave the timestamp unchanged. Each changed table is therefore refreshed on the next call too.
        """
        refreshed = []
        for name in self._lake.written_tables():
            table = self._lake.table(name)
            previous_timestamps = self._last_stamps[name]
            timestamp = table.written_ms()
            if previous_timestamps != (timestamp, timestamp):
                catalog.refresh(table.spark, table.location)
                self._last_stamps[name] = (previous_timestamps[-1], timestamp)
                refreshed.append(name)
        return refreshed


@contextmanager
def watching(lake: Lake, every: timedelta = timedelta(seconds=5)) -> Iterator[None]:
    """Refresh views immediately, then poll at the given interval until the context exits.

    If a background refresh fails, the error is logged and the views stay stale until the next poll.
    """
    refresher = ViewRefresher(lake)
    stop_event = Event()

    def poll() -> None:
        while not stop_event.wait(every.total_seconds()):
            try:
                refresher.catch_up()
            except Exception:
                _log.exception("the views of %s could not be refreshed", lake.root)

    refresher.catch_up()
    thread = InheritableThread(poll, session=lake.spark, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
