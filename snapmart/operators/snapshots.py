"""The ordered list of snapshot dates, and lookups along it.

Snapshots are few (one per scrape, a handful per year), so their dates are
gathered once into the driver and written into the plan as literals: a lookup
of "the previous snapshot" becomes a map expression evaluated inside each task,
with no join and no window over the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snapshot_dates(df: DataFrame, col: str = "snapshot_date") -> list[dt.date]:
    """Distinct non-NULL dates of `col`, ascending."""
    rows = df.where(F.col(col).isNotNull()).select(col).distinct().collect()
    return sorted(r[0] for r in rows)


def _date_map(pairs: list[tuple[dt.date, dt.date]]) -> Column | None:
    if not pairs:
        return None
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def previous_of(dates: list[dt.date], c: Column | str) -> Column:
    """The snapshot just before `c` in `dates`, NULL for the first or unknown."""
    m = _date_map(list(zip(dates[1:], dates[:-1])))
    col = F.col(c) if isinstance(c, str) else c
    return F.lit(None).cast("date") if m is None else F.element_at(m, col)


def next_of(dates: list[dt.date], c: Column | str) -> Column:
    """The snapshot just after `c` in `dates`, NULL for the last or unknown."""
    m = _date_map(list(zip(dates[:-1], dates[1:])))
    col = F.col(c) if isinstance(c, str) else c
    return F.lit(None).cast("date") if m is None else F.element_at(m, col)


def position_of(dates: list[dt.date], c: Column | str) -> Column:
    """1-based position of `c` in `dates`, NULL when absent."""
    col = F.col(c) if isinstance(c, str) else c
    if not dates:
        return F.lit(None).cast("int")
    pos = F.array_position(F.array(*[F.lit(d) for d in dates]), col).cast("int")
    return F.when(pos > 0, pos)


def first_after(dates: list[dt.date], c: Column | str) -> Column:
    """The earliest snapshot strictly after `c`, NULL when none."""
    col = F.col(c) if isinstance(c, str) else c
    if not dates:
        return F.lit(None).cast("date")
    arr = F.array(*[F.lit(d) for d in dates])
    later = F.filter(arr, lambda d: d > col)
    return F.when(F.size(later) > 0, later[0])


def count_in_range(dates: list[dt.date], start: Column | str, end: Column | str) -> Column:
    """Number of snapshots in `[start, end)`."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    if not dates:
        return F.lit(0).cast("bigint")
    arr = F.array(*[F.lit(d) for d in dates])
    return F.size(F.filter(arr, lambda d: (d >= s) & (d < e))).cast("bigint")
