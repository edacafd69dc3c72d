"""Market reports for people who buy, sell or lend: supply, time to sale, comparable sales, price index and estimates.

All of them read the curated ledgers or the wide table, and share one list of
city names, so that a city is one city whatever its exports call it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.functions.text import strip_text
from realtyflow.operators import affordability, cities, comparables, models, price_estimates, price_index, sale_speed, supply
from realtyflow.plans.curation import curated_ledger
from realtyflow.plans.ledgers import ledger_columns
from realtyflow.plans.publish import wide
from realtyflow.schema import KEY, LISTINGS, RATE, SOLD
from realtyflow.sources.tables import Workspace

SEGMENTS = 4
# Terms of the price regression, its intercept and one sale more.
LEAST_SALES = 8
OWN_TERMS = ("LivingArea", "BedroomsTotal", "OriginalListPrice", RATE)


def city_names(ws: Workspace) -> DataFrame:
    """Published names of all city texts of both ledgers."""
    def build():
        return cities.city_names(ledger_columns(ws, LISTINGS, ["City"]).unionByName(ledger_columns(ws, SOLD, ["City"])))
    return ws.materialize("city_names", build, (LISTINGS.export_table, SOLD.export_table))


def unsold(ws: Workspace) -> DataFrame:
    """Curated listings without a sale."""
    return curated_ledger(ws, LISTINGS).join(curated_ledger(ws, SOLD).select(KEY), KEY, "left_anti")


def segment_sales(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """(ListingKey, place, MarketSegment) of every complete sale, and the report of the segments, cheapest first.

    Both are published. The features are written sorted first, so that every
    start of the clustering sees the same rows in the same order.
    """
    features = ws.output("segment_features")
    features.publish(models.model_features(curated_ledger(ws, SOLD)).orderBy(KEY))
    sales = features.read()
    if sales.select(*models.CLUSTER_FEATURES).distinct().limit(SEGMENTS).count() < SEGMENTS:
        raise models.SampleTooSmall(f"fewer than {SEGMENTS} distinct sales to group")
    clusters = ws.output("sale_clusters")
    clusters.publish(models.kmeans_segments(models.standardize(sales), SEGMENTS))
    labels = models.label_segments(models.cluster_profile(sales, clusters.read())).withColumn(
        "place", F.expr("CAST(rank() OVER (ORDER BY MeanClosePrice, Cluster) AS INT)"))
    report = ws.output("segment_report")
    report.publish(labels.select("place", "MarketSegment", "Records", "MeanClosePrice", "MeanLivingArea", "MeanDaysOnMarket", "Cluster").orderBy("place").coalesce(1))
    found = clusters.read().join(F.broadcast(report.read()), "Cluster").select(KEY, "place", "MarketSegment")
    return found, report.read().drop("Cluster")


def value_unsold(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """(ListingKey, estimate, asking_to_estimate) of every unsold listing, and the fit's (sales_fitted, r_squared)."""
    sales = models.with_interactions(models.model_features(curated_ledger(ws, SOLD)))
    fitted = sales.count()
    if fitted < LEAST_SALES:
        raise models.SampleTooSmall(f"fewer than {LEAST_SALES} complete sales to fit ({fitted})")
    fit = models.OlsFit(sales, "ClosePrice", models.OLS_TERMS)
    listings = unsold(ws)
    own = [F.col(c) if c in listings.columns else F.lit(None).cast("double") for c in OWN_TERMS]
    listings = models.with_interactions(listings.select(KEY, "ListPrice", *[c.alias(name) for c, name in zip(own, OWN_TERMS)]))
    known = F.lit(True)
    for name in OWN_TERMS:
        known = known & F.coalesce(~F.isnan(name) & (F.abs(name) < float("inf")), F.lit(False))
    price = F.lit(float(fit.coef[0]))
    for name, coefficient in zip(models.OLS_TERMS, fit.coef[1:]):
        price = price + F.lit(float(coefficient)) * F.col(name)
    valued = listings.select(KEY, "ListPrice", F.when(known, price).alias("estimate")).select(
        KEY, "estimate", F.when(F.col("estimate") > 0, F.col("ListPrice") / F.col("estimate")).alias("asking_to_estimate"))
    report = ws.output("price_model_report")
    report.publish(ws.spark.createDataFrame([(fitted, float(1 - fit.ssr / fit.sst))], "sales_fitted long, r_squared double"))
    return valued, report.read()


def price_estimates_of_sales(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Every sale's price as earlier sales suggest it, and the median errors per close month. Both are published."""
    sold = lambda: cities.with_city_name(curated_ledger(ws, SOLD), city_names(ws))
    estimates = ws.materialize("price_estimates", lambda: price_estimates.estimate_sales(sold()))
    return estimates, ws.materialize("price_estimate_errors", lambda: price_estimates.estimate_errors(estimates).orderBy("Month").coalesce(1))


def speed_measures(ws: Workspace) -> DataFrame:
    """Published listings with their time to sale and the four measures that may explain it, where all are known."""
    def build():
        listed = set(curated_ledger(ws, LISTINGS).columns)
        own = wide(ws).withColumns({f"own_{c}": F.col(c) if c in listed else F.lit(None).cast("double") for c in OWN_TERMS})
        timed = supply.timed_listings(own, *[f"own_{c}" for c in OWN_TERMS])
        measures = {"ln_LivingArea": F.when(F.col("own_LivingArea") > 0, F.ln("own_LivingArea")), "BedroomsTotal": F.col("own_BedroomsTotal"),
                    "ln_OriginalListPrice": F.when(F.col("own_OriginalListPrice") > 0, F.ln("own_OriginalListPrice")), RATE: F.col(f"own_{RATE}")}
        known = " and ".join(f"abs({m}) < double('infinity')" for m in measures)
        return timed.select("PropertyType", "sold", "day", *[c.alias(m) for m, c in measures.items()]).filter(known)
    return ws.materialize("speed_measures", build)


# Queries over a folder of input tables.

def city_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a city in either ledger with the city's one name."""
    return city_names(Workspace(spark, source_dir))


def market_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly housing supply per city: new listings, sales, homes on the market and months of supply."""
    ws = Workspace(spark, source_dir)
    return supply.market_inventory(cities.with_city_name(wide(ws), city_names(ws)))


def time_to_sale_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of listings still unsold after each number of days, per property type."""
    return supply.time_to_sale_curve(wide(Workspace(spark, source_dir)))


def estimate_sale_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale's price next to what earlier sales alone say about it."""
    return price_estimates_of_sales(Workspace(spark, source_dir))[0]


def sale_speed_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """How size, asking price and the mortgage rate speed up or slow down a sale."""
    timed = speed_measures(Workspace(spark, source_dir))
    return sale_speed.sale_speed(timed, [c for c in timed.columns if c not in ("PropertyType", "sold", "day")])


def comparable_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest recent sales of similar homes for every active listing."""
    ws = Workspace(spark, source_dir)
    usable = (F.col("LivingArea") > 0) & ~F.col("invalid_coordinates_flag") & F.col("PropertyType").isNotNull()
    subjects = unsold(ws).filter(usable & (F.lower(strip_text("MlsStatus")) == "active"))
    return comparables.comparable_sales(subjects, curated_ledger(ws, SOLD).filter(usable & (F.col("ClosePrice") > 0)))


def adjusted_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sale price index, adjusted for size, rooms, city and property type."""
    ws = Workspace(spark, source_dir)
    return price_index.adjusted_price_index(cities.with_city_name(curated_ledger(ws, SOLD), city_names(ws)))


def mortgage_payment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payment for a typical home overall, per county and per city, with its change over a year."""
    ws = Workspace(spark, source_dir)
    return affordability.mortgage_payments(cities.with_city_name(curated_ledger(ws, SOLD), city_names(ws)))


def segment_all_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The market segment of every complete sale."""
    return segment_sales(Workspace(spark, source_dir))[0]


def value_unsold_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated sale price of every unsold listing, and its asking price as a multiple of it."""
    return value_unsold(Workspace(spark, source_dir))[0]
