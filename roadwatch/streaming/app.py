"""Start the whole application as concurrent streaming queries on a live message source.

The queries are chained through tables in one work folder:

    messages ─ ingest ─ decoded log ─┬─ counts ─ first_sightings, total_traffic, window_traffic
                                     └─ poi ─ poi_traffic

No reading is too late: it counts at its own time, and counts that were written are changed, added
or removed to match. Every query has its own checkpoint under ``root/checkpoints``; starting again
with the same ``root`` resumes each where it stopped. A downstream query is
started only after its upstream table exists, so it reads the table through
the file sink's log (whole micro-batches, in order) from the beginning.
"""

from __future__ import annotations

import posixpath
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadwatch.schema import MESSAGE_ORDER
from roadwatch.sources.avro import decoded_log, log_readings
from roadwatch.streaming import queries as Q
from roadwatch.streaming.sources import read_file_stream
from roadwatch.streaming.tables import Writer, default_paths, poi_writer, sightings_writer
from roadwatch.streaming.workdir import path_exists

#: Columns that name a message's place in the log; copies of one message share them.
POSITION = ("topic", "partition", "offset")
#: Tables that can also be written to a store of the user's choice.
STORES = ("total_traffic", "window_traffic", "poi_traffic")
# Trigger interval of the live application: the batch interval of the counts.
LIVE_TRIGGER = {"processingTime": "5 seconds"}


@dataclass
class Application:
    """Handles of the running queries and the paths of the tables they keep."""

    root: str
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def table(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def stop(self) -> None:
        for q in reversed(list(self.queries.values())):
            q.stop()

    def await_caught_up(self) -> None:
        """Block until every query has processed all input available to it, in chain order."""
        for q in self.queries.values():
            q.processAllAvailable()


def _wait_for_log(spark: SparkSession, path: str, query: StreamingQuery) -> None:
    """Wait until a file-sink table has its log, so readers see whole micro-batches."""
    _wait_for_files(spark, posixpath.join(path, "_spark_metadata"), query)


def _wait_for_files(spark: SparkSession, path: str, query: StreamingQuery) -> None:
    """Wait until ``path`` exists, so a file-stream reader can be started on it."""
    while not path_exists(spark, path):
        if query.exception() is not None:
            raise query.exception()
        time.sleep(0.5)


def start_application(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    stores: dict[str, Writer] | None = None,
    hours: int = 1,
) -> Application:
    """Start the ingest, POI and counts queries on a stream of raw messages.

    ``messages`` is a streaming DataFrame with the message-log columns (for
    example ``read_message_stream(spark, brokers)``). ``root`` must be on
    storage shared by the cluster. With the trigger ``{"availableNow": True}`` each query runs to the end of its
    input before the next starts. ``state_partitions`` is the number of
    shuffle and state partitions of every query (the session's setting when
    None), fixed by each query's first checkpoint.

    The tables are kept as files below ``root``. ``stores`` may name a writer for each of ``total_traffic``,
    ``window_traffic`` and ``poi_traffic``, such as ``cassandra_writer``: it gets, after every trigger, the rows that
    the changed keys of that table should show, with a null count for one that should show nothing. A folder of
    a table holds ``hours`` hours.
    """
    trigger, stores = trigger or LIVE_TRIGGER, stores or {}
    if unknown := set(stores) - set(STORES):
        raise ValueError(f"no such table: {', '.join(sorted(unknown))}")
    app, tables = Application(root), default_paths(root)

    def started(name: str, start: Callable[..., StreamingQuery], rows: DataFrame, sink: str | Writer, **options: str) -> None:
        query = start(rows, sink, posixpath.join(root, "checkpoints", name), trigger=trigger, name=name, **options)
        app.queries[name] = query
        if "availableNow" in trigger:
            query.awaitTermination()

    with Q.shuffle_partitions(spark, state_partitions):
        started("ingest", Q.start_file_sink, decoded_log(messages), tables["decoded"])
        _wait_for_log(spark, tables["decoded"], app.queries["ingest"])

        readings = log_readings(read_file_stream(spark, tables["decoded"], Q.DECODED_LOG, None))
        hits = poi_writer(tables["poi_traffic"], stores.get("poi_traffic"), POSITION, hours)
        started("poi", Q.start_table_sink, Q.poi_stream(readings, keep=POSITION), hits)
        slots = Q.slots_stream(readings, order=MESSAGE_ORDER, watermark_s=None)
        started("counts", Q.start_table_sink, slots, sightings_writer(tables, stores=stores, hours=hours), mode="update")
    return app
