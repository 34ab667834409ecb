"""Batch labels of exported tests.

An export carries the batch as a date text in one of three forms. The job derives ``tested_at``
(the date and time, no time zone) and the monthly label ``BYYYYMM``. Any other non-NULL text fails
the job instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted raw forms and their parse patterns.
BATCH_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
]


def parse_batch_date(raw: Column | str) -> Column:
    """Raw batch text -> TIMESTAMP_NTZ; NULL stays NULL; unknown text raises at run time."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    parsed = None
    for pattern, fmt in BATCH_FORMATS:
        branch = F.to_timestamp_ntz(raw, F.lit(fmt))
        parsed = F.when(raw.rlike(pattern), branch) if parsed is None else parsed.when(raw.rlike(pattern), branch)
    parsed = parsed.otherwise(F.lit(None).cast("timestamp_ntz"))
    bad = F.raise_error(F.concat(F.lit("unparseable batch date: "), raw)).cast("timestamp_ntz")
    return F.when(raw.isNull(), F.lit(None).cast("timestamp_ntz")).when(parsed.isNull(), bad).otherwise(parsed)


def batch_label(ts: Column | str) -> Column:
    """TIMESTAMP_NTZ -> 'B' + four-digit year + two-digit month."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "'B'yyyyMM")


def derive_batch_columns(raw: Column | str = "batch_id") -> tuple[Column, Column]:
    """(tested_at, batch_id) derived from the raw batch text."""
    ts = parse_batch_date(raw)
    return ts, batch_label(ts)
