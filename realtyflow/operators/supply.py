"""Housing supply: how long listings are on the market, and how many are at any time.

Both reports share one rule for when a listing ends. They first reduce the
listings to counts per month or day, so only those counts are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.functions.coerce import elapsed_days, month_key
from realtyflow.functions.text import fill_unknown, strip_text

# Statuses of listings that are off the market since their last change of status.
ENDED_STATUSES = ("closed", "expired", "canceled")


def market_spans(wide: DataFrame) -> DataFrame:
    """Rows of the wide table with begin, end and on_market.

    A listing begins on its ListingContractDate. It ends when its sale closes;
    without a sale, when its status changed to one that ends it; otherwise not
    at all (null). on_market is false where the begin, or the date of such a
    change, is missing.
    """
    column = lambda name, kind: F.col(name) if name in wide.columns else F.lit(None).cast(kind)
    status = F.lower(strip_text(column("MlsStatus", "string")))
    ended = F.coalesce(status.isin(*ENDED_STATUSES), F.lit(False)) & F.col("CloseDate_sold").isNull()
    changed = column("ContractStatusChangeDate", "timestamp")
    return wide.withColumns({
        "begin": F.col("ListingContractDate"),
        "end": F.when(ended, changed).otherwise(F.col("CloseDate_sold")),
        "on_market": F.col("ListingContractDate").isNotNull() & ~(ended & changed.isNull())})


def market_inventory(wide: DataFrame) -> DataFrame:
    """Per City and month: new listings, sales, homes on the market at month end and months of supply.

    A listing that ends before it begins is never on the market. Months have a
    row if a listing began or a sale closed in them.
    """
    counts = ("new_listings", "sales", "begun", "ended")
    active = F.col("on_market") & F.coalesce(F.col("end") >= F.col("begin"), F.lit(True))

    def event(date: str, *counted: str):
        return F.struct(month_key(date).alias("Month"), *[F.lit(int(c in counted)).alias(c) for c in counts])

    events = F.array(event("begin", "new_listings"), event("CloseDate_sold", "sales"),
                     F.when(active, event("begin", "begun")), F.when(active, event("end", "ended")))
    monthly = (market_spans(wide).select("City", F.explode(events).alias("e")).filter("e.Month is not null")
               .groupBy("City", "e.Month").agg(*[F.sum(f"e.{c}").cast("long").alias(c) for c in counts]))
    so_far = Window.partitionBy("City").orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("active_at_end", F.sum(F.col("begun") - F.col("ended")).over(so_far))
            .filter("new_listings > 0 or sales > 0")
            .select("City", "Month", "new_listings", "sales", "active_at_end",
                    F.try_divide("active_at_end", "sales").alias("months_of_supply")))


def timed_listings(wide: DataFrame, *kept: str) -> DataFrame:
    """(PropertyType, sold, day, the kept columns) of every listing that was on the market.

    ``day`` is when it sold. Listings that have not sold count as unsold for as
    long as they were watched: to their end, or to the latest date in the
    table. Left out are those never on the market and those with an impossible
    timeline.
    """
    last = wide.agg(F.max(F.greatest("ListingContractDate", "CloseDate_sold")).alias("__last"))
    flagged = F.coalesce("negative_timeline_flag", F.lit(False)) | F.coalesce("negative_timeline_flag_sold", F.lit(False))
    kind = fill_unknown("PropertyType") if "PropertyType" in wide.columns else F.lit("Unknown")
    return (market_spans(wide).filter(F.col("on_market") & ~flagged).crossJoin(F.broadcast(last))
            .select(kind.alias("PropertyType"), F.col("CloseDate_sold").isNotNull().alias("sold"),
                    elapsed_days("begin", F.coalesce("end", "__last")).alias("day"), *kept).filter("day >= 0"))


def time_to_sale_curve(wide: DataFrame) -> DataFrame:
    """Share of listings still unsold after each number of days on which one sold, per PropertyType.

    See ``timed_listings`` for which listings count, and for how long.
    """
    timed = timed_listings(wide)
    daily = timed.groupBy("PropertyType", "day").agg(F.count(F.lit(1)).alias("__n"), F.count_if("sold").alias("sales"))
    later = Window.partitionBy("PropertyType").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("PropertyType").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("at_risk", F.sum("__n").over(later)).filter("sales > 0")
            .withColumn("unsold_share", F.product((F.col("at_risk") - F.col("sales")) / F.col("at_risk")).over(earlier))
            .select("PropertyType", "day", "at_risk", "sales", "unsold_share"))
