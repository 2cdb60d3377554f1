"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_wall_clock(col: Column | str) -> Column:
    """A UTC instant (``timestamp``) as the UTC wall clock (``timestamp_ntz``).

    Casting an instant to ``timestamp_ntz`` or ``date`` reads it in the
    session time zone, which is ambiguous around daylight-saving changes.
    The instant's microseconds since the epoch, added to the wall-clock
    epoch, give the UTC wall clock exactly on every session.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
