"""The mortgage rate series: weekly observations to one rate per month, and the join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.coerce import month_key
from realtyflow.functions.text import strip_text
from realtyflow.operators.joins import bounded_broadcast
from realtyflow.schema import RATE, RATE_DATE_COLUMN, RATE_VALUE_COLUMN, YEAR_MONTH

DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


class EmptyRateSeries(ValueError):
    """The rate series has no parseable date."""


def weekly_rates(raw: DataFrame) -> DataFrame:
    """(observation_ts, year_month, rate) for rows whose date parses as YYYY-MM-DD.

    The rate is null unless the text is a plain decimal ('.' marks a gap).
    """
    day = strip_text(RATE_DATE_COLUMN)
    value = strip_text(RATE_VALUE_COLUMN)
    ts = F.when(day.rlike(DAY_PATTERN), F.try_to_timestamp(day, F.lit("yyyy-MM-dd")))
    return (raw.select(ts.alias("observation_ts"),
                       F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double")).alias(RATE))
               .filter(F.col("observation_ts").isNotNull())
               .withColumn(YEAR_MONTH, month_key("observation_ts")))


def require_valid_dates(weekly: DataFrame) -> None:
    if weekly.limit(1).count() == 0:
        raise EmptyRateSeries("the rate series has no valid observation_date")


def monthly_rates(weekly: DataFrame) -> DataFrame:
    """Mean of the non-null weekly rates per calendar month; months with only gaps are absent."""
    return (weekly.filter(F.col(RATE).isNotNull())
                  .groupBy(YEAR_MONTH).agg(F.avg(RATE).alias(RATE)))


def rate_gaps(weekly: DataFrame) -> DataFrame:
    """Per month: weeks observed, weeks without a rate, and whether a monthly rate exists."""
    return (weekly.groupBy(YEAR_MONTH)
                  .agg(F.count(F.lit(1)).cast("long").alias("weeks"),
                       F.count_if(F.col(RATE).isNull()).cast("long").alias("missing_weeks"))
                  .withColumn("has_rate", F.col("missing_weeks") < F.col("weeks")))


def enrich_with_rates(df: DataFrame, date_column: str, monthly: DataFrame) -> DataFrame:
    """Add year_month of the date column and that month's rate (left join, many to one).

    Earlier rate columns are replaced. A null month never matches. The rate
    table has one row per calendar month, so it is broadcast once its size
    is checked.
    """
    base = df.drop(YEAR_MONTH, RATE)
    month = (month_key(date_column) if date_column in df.columns
             else F.lit(None).cast("string"))
    base = base.withColumn(YEAR_MONTH, month)
    rates = monthly.select(YEAR_MONTH, RATE)
    joined = base.join(bounded_broadcast(rates), YEAR_MONTH, "left")
    return joined.select(*base.columns, RATE)
