"""Projections, filters, joins and ordered limits on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.columns import is_nonblank


def filter_optional_in(df: DataFrame, col: str, values: Sequence | None) -> DataFrame:
    """Membership filter where an empty or missing list means no filter."""
    if not values:
        return df
    return df.where(F.col(col).isin(list(values)))


def filter_outlier_cap(df: DataFrame, col: str, cap: float = 500.0) -> DataFrame:
    """Drop values above the cap; NULL is dropped as well."""
    return df.where(F.col(col) <= cap)


# Largest estimated size of a side that joins broadcast, and how much larger than its files a table may be in memory.
BROADCAST_MAX_BYTES = 256 << 20
DECOMPRESSED = 8


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's present estimate of the size of ``df``, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if the optimizer's present estimate of its size is small.

    The estimate starts from the sizes of the files as they are now, runs no
    job, and errs upwards for joins.  Otherwise ``df`` is returned unmarked:
    Spark plans a shuffle join, which adaptive execution may still turn into a
    broadcast once the side's true size is known.
    """
    return F.broadcast(df) if estimated_bytes(df) * DECOMPRESSED <= max_bytes else df


def hashed_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df``, which has few rows per key, as the side of a join that is kept in memory.

    It is broadcast if small, else each task keeps its share of the keys.  Either
    way the other side only passes through, so a key that very many of its rows
    have costs no memory, as sorting them would.
    """
    marked = broadcast_if_small(df, max_bytes)
    return marked if marked is not df else df.hint("shuffle_hash")


def join_semi_selection(fact: DataFrame, selected: DataFrame, key: str) -> DataFrame:
    """Keep fact rows whose key occurs in ``selected``; each fact row at most once."""
    return fact.join(selected.select(key), key, "left_semi")


def event_window_days(
    calendar: DataFrame,
    date_col: str = "full_moon_date",
    before: int = 0,
    after: int = 1,
    day_col: str = "window_day",
) -> DataFrame:
    """One row per (event date, day inside its window), both window ends inclusive."""
    if before < 0 or after < 0:
        raise ValueError("window bounds must be non-negative")
    d = F.col(date_col)
    days = F.sequence(F.date_sub(d, before), F.date_add(d, after))
    return calendar.select(d.alias(date_col), F.explode(days).alias(day_col))


#: Bins of days that a window is cut into, at most.
MAX_BINS = 32


def join_date_window(
    fact: DataFrame,
    calendar: DataFrame,
    fact_date: str = "review_date",
    event_date: str = "full_moon_date",
    before: int = 0,
    after: int = 1,
) -> DataFrame:
    """Range join ``event - before <= fact_date <= event + after``, one row per matching event.

    Rows and events meet by day, or by bins of several days for long windows,
    so an event is repeated at most ``MAX_BINS`` + 1 times, however long its window
    is.  That plans a hash join instead of a nested loop; within a bin the dates are compared.
    """
    if before < 0 or after < 0:
        raise ValueError("window bounds must be non-negative")
    width = -(-(before + after + 1) // MAX_BINS)

    def bin_of(day: Column) -> Column:
        """The first day of the bin."""
        return day if width == 1 else F.date_sub(day, F.pmod(F.unix_date(day), F.lit(width)))

    start, end = F.date_sub(F.col(event_date), before), F.date_add(F.col(event_date), after)
    bins = F.sequence(bin_of(start), bin_of(end), F.make_dt_interval(F.lit(width)))
    events = calendar.select(event_date, start.alias("_start"), end.alias("_end"), F.explode(bins).alias("_bin"))
    inside = (bin_of(F.col(fact_date)) == F.col("_bin")) & F.col(fact_date).between(F.col("_start"), F.col("_end"))
    return fact.join(events, inside).drop("_start", "_end", "_bin")


def semi_join_date_window(
    fact: DataFrame,
    calendar: DataFrame,
    fact_date: str = "review_date",
    event_date: str = "full_moon_date",
    before: int = 0,
    after: int = 1,
    anti: bool = False,
) -> DataFrame:
    """Fact rows dated inside at least one event window (or, with ``anti``, inside none)."""
    days = event_window_days(calendar, event_date, before, after, "_window_day").select("_window_day").distinct()
    how = "left_anti" if anti else "left_semi"
    return fact.join(days, F.col(fact_date) == F.col("_window_day"), how)


def table_preview(df: DataFrame, n: int = 3) -> DataFrame:
    """Any ``n`` rows of a table."""
    return df.limit(n)


def ordered_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with an optional 1-based rank.

    ``orderBy().limit()`` plans a TakeOrderedAndProject, so each partition
    keeps only ``k`` rows; the rank is numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def last_n_periods(series: DataFrame, period_col: str, n: int = 60) -> DataFrame:
    """The latest ``n`` periods present in a series, oldest first."""
    return series.orderBy(F.col(period_col).desc()).limit(n).orderBy(period_col)
