"""Typed views of raw snapshot text, written as JVM-side column expressions.

Every raw payload column is text. These helpers turn it into numbers, dates,
flags and keys without leaving whole-stage code generation: no Python UDF is
involved, so the same expressions run unchanged on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written into a surrogate key in place of a NULL part, so that NULL is
# hashed as a value of its own (the convention of the dbt_utils package).
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# The first `dt=YYYY-MM-DD` part of a landing path names the snapshot date.
SNAPSHOT_PATH_PATTERN = r"dt=(\d{4}-\d{2}-\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(c: Column | str) -> Column:
    """Exact integer id from text; `'2.0'` is 2, NULL stays NULL.

    Text that is not a number stops the job with an error naming the value, as
    an id that cannot be read means the file was mapped wrongly. The value goes
    through `decimal(38,0)`, never through floating point, so 19-digit ids stay
    exact.
    """
    c = _col(c)
    exact = c.try_cast("decimal(38,0)")
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(exact.isNull(), F.raise_error(F.concat(F.lit("not an integer id: "), c)))
        .otherwise(exact.cast("bigint"))
    )


def lenient_integer(c: Column | str) -> Column:
    """Number rounded half away from zero to an integer; malformed text is NULL."""
    return _col(c).try_cast("decimal(38,0)").try_cast("bigint")


def lenient_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Number rounded to `scale` places; malformed or overflowing text is NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def parse_money(c: Column | str) -> Column:
    """`'$1,234.50'` to decimal(10,2); malformed or overflowing text is NULL."""
    return F.translate(_col(c), "$,", "").try_cast("decimal(10,2)")


def parse_percent(c: Column | str) -> Column:
    """`'92.5%'` to 0.93: the percent is rounded to an integer, then divided by 100."""
    whole = F.translate(_col(c), "%", "").try_cast("decimal(38,0)")
    return (whole / F.lit(100)).cast("decimal(38,6)")


def parse_flag(c: Column | str) -> Column:
    """True for exactly `'t'`, false for other text, NULL for NULL."""
    return _col(c) == F.lit("t")


def parse_date(c: Column | str) -> Column:
    """`YYYY-MM-DD` text to a date."""
    return _col(c).cast("date")


def snapshot_date_from_path(c: Column | str) -> Column:
    """Snapshot date of a landing path: its first `dt=YYYY-MM-DD` part, else NULL."""
    # Without a match the text is empty, which is no date either.
    return F.regexp_extract(_col(c), SNAPSHOT_PATH_PATTERN, 1).try_cast("date")


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by `-`, NULL parts written out.

    Dates print as `YYYY-MM-DD` and integers as decimal text. Only integer,
    date and text parts are used, so the text form is stable.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def ntz_literal(t) -> Column:
    """A zone-free timestamp literal: its wall-clock text, not the driver's zone."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(c), "month")


def days_in_month(c: Column | str) -> Column:
    """Number of days in the month of a date."""
    return F.dayofmonth(F.last_day(_col(c)))


def date_attributes(c: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: Sunday is weekday 0 and Saturday 6."""
    d = _col(c)
    weekday = F.dayofweek(d) - 1
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month_num": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_week": weekday.cast("int"),
        "is_weekend": weekday.isin(0, 6),
    }


def to_cents(c: Column | str) -> Column:
    """A decimal(10,2) amount as an exact whole number of cents."""
    return (_col(c) * 100).cast("bigint")


def relative_change_4dp(new_units: Column | str, base_units: Column | str) -> Column:
    """`round((new - base) / base, 4)`, half away from zero, as decimal(17,4).

    Both arguments are exact integers in the same unit (cents, or doubled
    cents). The rounding is done in integer arithmetic, so a tie such as
    1/160 = 0.00625 always rounds to 0.0063. NULL when base is 0 or NULL.
    """
    new_units, base_units = _col(new_units), _col(base_units)
    scaled = (new_units - base_units) * F.lit(10000)
    numerator = F.abs(scaled) * 2 + F.abs(base_units)
    denominator = F.abs(base_units) * 2
    # Exact floor division of non-negative integers: the difference is a whole
    # multiple of the denominator, and both stay far below 2**53.
    magnitude = ((numerator - numerator % denominator) / denominator).cast("bigint")
    signed = F.when((scaled < 0) != (base_units < 0), -magnitude).otherwise(magnitude)
    return F.when(base_units != 0, (signed.cast("decimal(38,0)") / F.lit(10000)).cast("decimal(17,4)"))
