"""Column expressions over timestamps that don't depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


def wall_time(moment: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def wall_seconds(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since 1970-01-01 00:00."""
    return (time - wall_time(datetime(1970, 1, 1))).cast("bigint")
