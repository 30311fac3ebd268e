"""ID generation that needs no coordination between tasks."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id() stores the row index within a partition in its lowest bits.
_ROW_BITS = 33


def uuid5_digest(namespace: uuid.UUID, name: Column) -> Column:
    """Return the SHA-1 digest for the UUIDv5 of ``name``, which is stable across retries."""
    return F.sha1(F.concat(F.lit(namespace.bytes), name.cast("binary")))


def digest_to_uuid(digest_col: str) -> Column:
    """Format a :func:`uuid5_digest` as a UUIDv5 (RFC 9562), preserving nulls.

    The digest must be a separate column, or Spark would recompute it for every part of the UUID.
    """
    digest = F.col(digest_col)
    return F.concat(
        *(
            digest.substr(1, 8),
            F.lit("-"),
            digest.substr(9, 4),
            F.lit("-5"),
            digest.substr(14, 3),
        ),
        *(
            F.lit("-"),
            F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4),
        ),
        *(digest.substr(18, 3), F.lit("-"), digest.substr(21, 12)),
    )


def is_uuid5(identifier: Column) -> Column:
    """Check whether a UUID is version 5, the version produced by :func:`digest_to_uuid`."""
    return identifier.substr(15, 1) == "5"


def split_monotonic_id(monotonic_id: Column) -> tuple[Column, Column]:
    """Split a ``monotonically_increasing_id`` into its partition ID and per-partition row index."""
    return F.shiftright(monotonic_id, _ROW_BITS), monotonic_id.bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
