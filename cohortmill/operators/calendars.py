"""Gap-free calendars (date spines) and running totals over them.

Each window partition has one row per day or month, so its size is bounded by the date range
regardless of the input size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    date_add,
    datediff,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from cohortmill.functions.dates import month_index, month_start
from cohortmill.functions.numbers import as_column, indicator, zero_if_null
from cohortmill.operators.joins import Keys, normalize_keys


def build_daily_calendar(
    df: DataFrame, date_col: Column | str, output_col: str = "date"
) -> DataFrame:
    """Return every date from the minimum to the maximum ``date_col`` in ``df``."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    offsets = explode(sequence(lit(0), datediff("last", "first")))
    return bounds.withColumn("step", offsets).select(
        date_add("first", "step").alias(output_col)
    )


def build_monthly_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return the start of every month from the minimum to the maximum ``date_col`` in ``df``."""
    bounds = df.agg(
        month_start(F.min(date_col)).alias("first"), F.max(date_col).alias("last")
    )
    offsets = explode(sequence(lit(0), month_index("last") - month_index("first")))
    return bounds.withColumn("step", offsets).select(
        add_months("first", "step").alias(date_col)
    )


def split_time_range(
    df: DataFrame, time_col: str, num_intervals: int
) -> list[dt.datetime]:
    """Split the range of ``time_col`` into equal intervals and return their end timestamps."""
    start, end = (
        bound or dt.datetime.min
        for bound in df.agg(F.min(time_col), F.max(time_col)).first()
    )
    return [
        start + (end - start) * i // num_intervals for i in range(1, num_intervals + 1)
    ]


def so_far(period_col: str, by: Keys = ()) -> WindowSpec:
    """Return a cumulative window from each group's first period through the current row."""
    window = Window.partitionBy(*normalize_keys(by)).orderBy(period_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def intervals_to_deltas(
    df: DataFrame, period_col: str, start: Column | str, stop: Column | str
) -> DataFrame:
    """Convert half-open intervals to deltas: a ``step`` of +1 at ``start`` and -1 at ``stop``.

    A null start or stop leaves that side unbounded. Empty intervals produce no deltas.
    """
    start, stop = as_column(start), as_column(stop)
    start_delta = struct(start.alias(period_col), lit(1).alias("step"))
    stop_delta = struct(stop.alias(period_col), lit(-1).alias("step"))
    deltas = when(stop.isNull(), array(start_delta)).when(
        start.isNull() | (stop > start), array(start_delta, stop_delta)
    )
    return df.select("*", inline(deltas))


def presence_delta(running_total: Column, delta: Column | str) -> Column:
    """Return +1 if ``delta`` made the running total positive, -1 for the reverse, otherwise 0."""
    return indicator(running_total > 0) - indicator(
        running_total - as_column(delta) > 0
    )


def daily_running_totals(
    deltas: DataFrame, calendar: DataFrame, by: Keys = ()
) -> DataFrame:
    """Compute running totals of the numeric columns of ``deltas`` for each ``calendar`` date.

    Deltas with a null date are opening balances. ``calendar`` must also have the ``by`` columns.
    """
    keys = [*normalize_keys(by), "date"]
    measures = [name for name in deltas.columns if name not in keys]
    daily_deltas = (
        deltas.unionByName(
            calendar.withColumn("_wanted", lit(True)), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            F.max("_wanted").alias("_wanted"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )
    running_totals = {
        name: zero_if_null(F.sum(name).over(so_far("date", by))) for name in measures
    }
    return daily_deltas.withColumns(running_totals).where("_wanted").drop("_wanted")
