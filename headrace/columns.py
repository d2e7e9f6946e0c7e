"""Names of the metadata columns propagated from a source to its destination table."""

ARRIVAL_ORDER = "_arrival"
"""ARRAY<BIGINT>: the landing sequence number, followed by the row's position at each nesting level of the payload."""

SEQUENCE = "_sequence"
"""Sequence value that orders changes to the same key."""

DELETED = "_deleted"
"""True for a tombstone."""

REJECTION_REASON = "_problem"
"""Reason the row was rejected; null for valid rows."""

HIDDEN = "_hidden"
"""True for a row that is hidden from readers but retained for later merges, such as a tombstone."""

REMOVAL = "_removal"
"""True for a source delete, as opposed to a tombstone emitted when a record moves to a sibling table."""

DAY = "_day"
"""Day index of the partition that a log row belongs to."""

HOUR = "_hour"
"""Hourly bucket of a log row within its day partition, in hours since the epoch."""

METADATA_COLUMNS = (
    ARRIVAL_ORDER,
    SEQUENCE,
    DELETED,
    REJECTION_REASON,
    HIDDEN,
    REMOVAL,
    DAY,
    HOUR,
)
