"""Strict parsing of the date layouts the shop accepts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strip_space

#: Year-first timestamp: four-digit year, one or two digits for the other fields.
YEAR_FIRST_TIMESTAMP = r"\A(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"
#: Day-first date without a time, read as midnight.
DAY_FIRST_DATE = r"\A(\d{1,2})-(\d{1,2})-(\d{4})\z"
#: Year-first date, as typed into report requests.
YEAR_FIRST_DATE = r"\A(\d{4})-(\d{1,2})-(\d{1,2})\z"


def _timestamp(parts: Column, year: int, month: int, day: int,
               hour: int | None = None, minute: int | None = None, second: int | None = None) -> Column:
    """A real date and time from numeric text fields of ``parts`` (1-based), else NULL."""
    def field(i):
        return F.element_at(parts, i).try_cast("int") if i else F.lit(0)
    h, mi, se = field(hour), field(minute), field(second)
    valid_clock = (h <= 23) & (mi <= 59) & (se <= 59)
    return F.when(valid_clock, F.try_make_timestamp_ntz(field(year), field(month), field(day), h, mi, se))


def with_parsed_order_date(df: DataFrame, raw: str = "order_date", out: str = "order_date",
                           fixed: str | None = "date_fixed") -> DataFrame:
    """Add ``out`` (TIMESTAMP_NTZ) and ``fixed`` parsed from the raw text column ``raw``.

    The text is trimmed of Unicode white space and read year-first with a time,
    else day-first at midnight (``fixed`` true), else NULL.  The trimmed text and
    its numeric fields are separate projections so every regex runs once per row.
    """
    text, parts = "_date_text", "_date_parts"
    df = df.withColumn(text, strip_space(raw))
    df = df.withColumn(parts, F.split(F.col(text), "[- :]"))
    t, p = F.col(text), F.col(parts)
    year_first = F.when(t.rlike(YEAR_FIRST_TIMESTAMP), _timestamp(p, 1, 2, 3, 4, 5, 6))
    day_first = F.when(t.rlike(DAY_FIRST_DATE), _timestamp(p, 3, 2, 1))
    df = df.withColumn("_year_first", year_first).withColumn("_day_first", day_first)
    df = df.withColumn(out, F.coalesce(F.col("_year_first"), F.col("_day_first")))
    if fixed:
        df = df.withColumn(fixed, F.col("_year_first").isNull() & F.col("_day_first").isNotNull())
    return df.drop(text, parts, "_year_first", "_day_first")


def with_typed_date(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out``: the trimmed ``yyyy-M-d`` text of ``raw`` as DATE, NULL unless a real day."""
    text = f"_{out}_text"
    df = df.withColumn(text, strip_space(raw))
    t = F.col(text)
    day = F.when(t.rlike(YEAR_FIRST_DATE), _timestamp(F.split(t, "-"), 1, 2, 3)).cast("date")
    return df.withColumn(out, day).drop(text)


def parse_typed_date(raw: Column | str) -> Column:
    """A trimmed ``yyyy-M-d`` text as DATE, NULL unless a real calendar day."""
    text = strip_space(F.col(raw) if isinstance(raw, str) else raw)
    return F.when(text.rlike(YEAR_FIRST_DATE), _timestamp(F.split(text, "-"), 1, 2, 3)).cast("date")


def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp or date."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def as_timestamp(value: str) -> Column:
    """A ``yyyy-MM-dd[ HH:mm:ss]`` literal as TIMESTAMP_NTZ."""
    text = value if " " in value else f"{value} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end`` (TIMESTAMP_NTZ).

    Computed from calendar days and seconds of day, so no time zone (and no
    daylight-saving gap) can change the answer.
    """
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days * 86400 + (_second_of_day(b) - _second_of_day(a)).cast("long")


EPOCH_TEXT = "1970-01-01 00:00:00"


def from_epoch_seconds(seconds: Column) -> Column:
    """The TIMESTAMP_NTZ that lies ``seconds`` wall-clock seconds after 1970-01-01 00:00:00."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    rest = seconds - F.floor(seconds / 86400) * 86400
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.floor(rest / 3600).cast("int"), F.floor((rest % 3600) / 60).cast("int"),
                                (rest % 60).cast("decimal(16,6)"))
