"""Streaming ingestion. Each micro-batch goes through :mod:`adtally.plans.ingest`, so invalid
records never fail the query and restarts do not create duplicates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.plans.ingest import Receipt, append_payloads, consume_messages
from adtally.sources.store import Store
from adtally.streaming.runner import start_foreach_batch

IngestListener = Callable[[Receipt], object]


def _noop_listener(_result: Receipt) -> None:
    pass


def ingest_feed(
    store: Store,
    payloads: DataFrame,
    every: str | None = None,
    source: str = "feed",
    on_batch: IngestListener = _noop_listener,
) -> StreamingQuery:
    """Append a stream of payloads to the event log.

    ``on_batch`` receives each micro-batch's result after the write and before the checkpoint commit.
    """
    return start_foreach_batch(
        payloads,
        lambda batch_df: on_batch(append_payloads(store, batch_df, source=source)),
        store.progress(f"ingest_{source}"),
        every,
    )


def consume_topic(
    store: Store,
    messages: DataFrame,
    every: str | None = None,
    on_batch: IngestListener = _noop_listener,
) -> StreamingQuery:
    """Append a stream of topic messages to the event log and record each one's ingestion status."""
    return start_foreach_batch(
        messages,
        lambda batch_df: on_batch(consume_messages(store, batch_df)),
        store.progress("ingest_topic"),
        every,
    )
