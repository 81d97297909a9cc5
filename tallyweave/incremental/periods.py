"""Split historical data into time periods and load it as a series of batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyweave.functions.clock import wall_time
from tallyweave.sources.store import Commit, Store


@dataclass(frozen=True)
class Period:
    """The half-open time interval ``[start, end)``. A period with no start also includes null timestamps."""

    start: datetime | None
    end: datetime | None

    @property
    def batch_id(self) -> str:
        return "..".join(
            bound.isoformat() if bound else "" for bound in (self.start, self.end)
        )

    def rows_of(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.filter(self.holds(col(time_col)))

    def holds(self, time: Column) -> Column:
        before_end = lit(True) if self.end is None else time < wall_time(self.end)
        return (
            time.isNull() | before_end
            if self.start is None
            else (time >= wall_time(self.start)) & before_end
        )


def build_periods_from_cuts(cutoffs: Sequence[datetime]) -> list[Period]:
    """Return the periods before, between and after ``cutoffs``. Every row belongs to exactly one period."""
    return [
        Period(start, end)
        for start, end in pairwise([None, *sorted(set(cutoffs)), None])
    ]


def build_equal_periods(df: DataFrame, time_col: str, num_periods: int) -> list[Period]:
    """Split the range of a ``timestamp_ntz`` column into ``num_periods`` periods of equal length."""
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        min_time = max_time = datetime(1970, 1, 1)
    duration = max((max_time - min_time) / num_periods, timedelta(microseconds=1))
    return build_periods_from_cuts(
        [min_time + duration * i for i in range(1, num_periods)]
    )


def load_periods(
    store: Store,
    times: DataFrame,
    periods: Sequence[Period],
    load_period: Callable[[Commit, Period], object],
) -> None:
    """Call ``load_period`` for each pending period, one batch each. ``times`` has one column: the rows' timestamps.

    Loading resumes from the store's high-water mark, regardless of earlier period boundaries, and ends just after the
    latest timestamp, so rerunning picks up appended rows. Raises ``ValueError`` if the row count below the high-water
    mark differs from the count loaded: rows arrived late or were deleted, which a time-based load can't reconcile.
    """
    time = col(times.columns[0])
    metadata = store.snapshot().notes
    start = (
        datetime.fromisoformat(metadata["loaded_until"])
        if "loaded_until" in metadata
        else None
    )
    max_time = times.agg(F.max(time)).first()[0]
    end = datetime.min if max_time is None else max_time + timedelta(microseconds=1)
    cutoffs = sorted(
        {
            end,
            *(
                period.end
                for period in periods
                if period.end is not None and period.end < end
            ),
        }
    )
    pending = [
        Period(*bounds)
        for bounds in pairwise(
            [start, *(ts for ts in cutoffs if start is None or ts > start)]
        )
    ]

    is_loaded = lit(False) if start is None else Period(None, start).holds(time)
    prior_count, *counts = times.agg(
        *map(count_if, [is_loaded, *(period.holds(time) for period in pending)])
    ).first()
    if prior_count != metadata.get("loaded_rows", 0):
        raise ValueError(
            f"{metadata['loaded_rows']} rows from before {start} were loaded, but now there are {prior_count}"
        )

    def load_and_checkpoint(period: Period, count: int, commit: Commit) -> None:
        load_period(commit, period)
        commit.notes.update(
            loaded_until=period.end.isoformat(),
            loaded_rows=commit.notes.get("loaded_rows", 0) + count,
        )

    for period, count in zip(pending, counts, strict=True):
        store.apply(period.batch_id, partial(load_and_checkpoint, period, count))
