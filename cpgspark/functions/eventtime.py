"""Event timestamps as the producer writes them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time, an optional fraction of exactly 3 or 6 digits, then 'Z' or
# a '+HH:MM'/'-HH:MM' offset; nothing else is accepted.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3}|\.\d{6})?(Z|[+-]\d{2}:\d{2})\z"
_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


def parse_event_time(text: Column) -> Column:
    """UTC instant of an ISO-8601 event timestamp, null for any other form."""
    return F.when(text.rlike(ISO_PATTERN), F.try_to_timestamp(text, F.lit(_FORMAT)))
