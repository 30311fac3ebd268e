"""Streaming producer for the event topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.submissions import encode_messages
from adtally.streaming.runner import start_foreach_batch


def publish_events(
    events: DataFrame,
    publish_fn: Callable[[DataFrame], None],
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Encode a stream of events and send it to Kafka or a ``FolderTopic`` using ``publish_fn``.

    Delivery is at-least-once: a restart may resend the last micro-batch. Each message includes its
    event ID so that consumers can deduplicate.
    """
    return start_foreach_batch(encode_messages(events), publish_fn, progress, every)
