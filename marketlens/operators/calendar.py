"""Calendar parts of report days, including the marketplace's retail week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month names, January to December.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")

# German month names as reviews write them, January to December.
GERMAN_MONTHS = ("Januar", "Februar", "März", "April", "Mai", "Juni", "Juli",
                 "August", "September", "Oktober", "November", "Dezember")


def month_name(month) -> Column:
    """English month name of a month number; empty text outside 1-12."""
    m = F.col(month) if isinstance(month, str) else month
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.between(1, 12), F.get(names, m - 1)).otherwise(F.lit(""))


def retail_week(d) -> Column:
    """Sunday-start retail week: the ISO week, plus 1 on Sundays, never wrapped."""
    d = F.col(d) if isinstance(d, str) else d
    return F.weekofyear(d) + F.when(F.dayofweek(d) == 1, 1).otherwise(0)


def add_calendar(df: DataFrame, date_col: str = "start_date", parts=("year", "month", "day", "quarter",
                                                                      "week", "month_str")) -> DataFrame:
    """Add calendar parts of a date column; rows with a NULL date are dropped."""
    d = F.col(date_col)
    exprs = {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
        "week": F.weekofyear(d),
        "month_str": month_name(F.month(d)),
        "week_retail": retail_week(d),
    }
    return df.filter(d.isNotNull()).withColumns({p: exprs[p] for p in parts})


def add_retail_week(df: DataFrame, date_col: str = "start_date", out: str = "week_retail") -> DataFrame:
    """Add the Sunday-start retail week of a date column."""
    return df.withColumn(out, retail_week(date_col))


def normalize_dates(df: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Read text dates as dates, ``{column: pattern}``; unreadable text gives NULL.

    The pattern ``dd?MM?yy`` reads by position with any separator, century 20.
    """
    from marketlens.functions.dates import parse_short_date

    exprs = {}
    for c, fmt in formats.items():
        if fmt == "dd?MM?yy":
            exprs[c] = parse_short_date(c)
        else:
            exprs[c] = F.try_to_date(F.trim(F.col(c)), fmt)
    return df.withColumns(exprs)


def parse_long_dates(df: DataFrame, col: str, month_names=GERMAN_MONTHS, prefix: str = "") -> DataFrame:
    """Split ``23. Juni 2018`` into day, month number, year and a date.

    An unknown month name gives month 0 and a NULL date.
    """
    parts = F.split(F.trim(F.col(col)), " +")
    day = F.regexp_replace(F.get(parts, 0), "\\.", "").try_cast("int")
    names = F.array(*[F.lit(n) for n in month_names])
    month = F.coalesce(F.array_position(names, F.get(parts, 1)).cast("int"), F.lit(0))
    year = F.get(parts, 2).try_cast("int")
    return (df.withColumns({f"{prefix}day": day, f"{prefix}month": month, f"{prefix}year": year})
            .withColumn(f"{prefix}review_date",
                        F.when(F.col(f"{prefix}month") > 0,
                               F.try_to_date(F.concat_ws("-", F.col(f"{prefix}year"), F.col(f"{prefix}month"),
                                                          F.col(f"{prefix}day")), "y-M-d"))))
