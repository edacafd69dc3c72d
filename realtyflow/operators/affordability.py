"""What a typical home costs a month, and how much of the change comes from prices and from rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.coerce import month_key
from realtyflow.functions.text import fill_unknown, strip_text
from realtyflow.operators.metrics import first_existing
from realtyflow.operators.quantiles import exact_medians
from realtyflow.schema import RATE

MONTHS = 360


def mortgage_payments(sales: DataFrame) -> DataFrame:
    """Per level (all, county, city), region and close month: sales, median price, its monthly payment and yearly ratios.

    From curated residential sales whose City is already the city's name. The
    payment is the equal one that repays the median price in 360 months at the
    month's rate. price_ratio and payment_ratio compare with twelve months
    earlier; rate_ratio is what the rate alone changed in the payment.
    """
    homes = (sales.filter((F.lower(strip_text(first_existing(sales, ["PropertyType"], "string"))) == "residential") & F.col("CloseDate").isNotNull()
                          & (F.col("ClosePrice") > 0) & ~F.isnan("ClosePrice") & (F.col("ClosePrice") < float("inf"))))
    region = lambda level, name: F.struct(F.lit(level).alias("level"), name.alias("region"))
    regions = F.array(region("all", F.lit("all")), region("county", fill_unknown(first_existing(sales, ["CountyOrParish"], "string"))), region("city", F.col("City")))
    key = ["level", "region", "Month"]
    rows = homes.select(month_key("CloseDate").alias("Month"), "ClosePrice", RATE, F.explode(regions).alias("r")).select("r.level", "r.region", "Month", "ClosePrice", RATE)
    # A month has one rate, so any of its rows can give it.
    counted = rows.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("sales"), (F.max(RATE) / 1200).alias("__rate"))
    payment = F.when(F.col("__rate") == 0, F.col("median_price") / MONTHS).otherwise(
        F.col("median_price") * F.col("__rate") / (1 - F.pow(1 + F.col("__rate"), -MONTHS)))
    months = counted.join(exact_medians(rows, key, "ClosePrice", "median_price"), key).withColumn("payment", payment)
    next_year = F.date_format(F.add_months(F.to_date(F.concat("Month", F.lit("-01"))), 12), "yyyy-MM")
    earlier = months.select("level", "region", next_year.alias("Month"), F.col("median_price").alias("__price"), F.col("payment").alias("__payment"))
    price_ratio, payment_ratio = F.col("median_price") / F.col("__price"), F.col("payment") / F.col("__payment")
    return (months.join(earlier, key, "left")
            .select(*key, "sales", "median_price", "payment", price_ratio.alias("price_ratio"), payment_ratio.alias("payment_ratio"), F.try_divide(payment_ratio, price_ratio).alias("rate_ratio")))
