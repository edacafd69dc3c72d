"""Comparable sales: the nearest recent sales of similar homes, joined over a grid on the map.

Where sales are dense, the nearest ones are looked for close by first. Only
subjects that lack some are compared with sales farther away.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.operators.joins import bounded_broadcast
from realtyflow.schema import KEY
from realtyflow.session import shared_dir

EARTH_KM = 6371.0
MAX_KM = 5.0
MAX_DAYS = 365
AREA_RANGE = (0.75, 1.25)
NEAREST = 5
# Sales of one cell that a subject is compared with in one task; fuller cells are split.
CELL_SALES = 10_000
# Sales that the fullest cell holds at most when the search begins.
NEAR_SALES = 250
# Similar sales at one point that the search begins with, and how many times more each further step takes.
POINT_SALES = 50
MORE_SALES = 8


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere, from degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _column_width(row: Column, height: float, max_km: float) -> Column:
    """Degrees of longitude that points in a row of cells and its neighbours within reach differ by at most."""
    farthest = F.radians(F.least(F.greatest(F.abs((row - 1) * height), F.abs((row + 2) * height)), F.lit(89.0)))
    return F.degrees(2 * F.asin(F.least(math.sin(max_km / EARTH_KM / 2) / F.cos(farthest), F.lit(1.0)))) * 1.000001


def _cells(rows: DataFrame, date: str, height: float, max_km: float, band: float, max_days: int) -> DataFrame:
    """Rows with their cell: as large as the reach on the map, in time and in the logarithm of the area."""
    return (rows.withColumn("row", F.floor(F.col("Latitude") / height))
            .withColumn("column", F.floor(F.col("Longitude") / _column_width(F.col("row"), height, max_km)))
            .withColumn("band", F.floor(F.log("LivingArea") / band)).withColumn("period", F.floor(_day(date) / max_days)))


def _day(c: str) -> Column:
    return F.unix_micros(c) / 86_400_000_000


CELL = ["PropertyType", "row", "column", "band", "period"]


def _first_at_each_point(placed: DataFrame, point_sales: int) -> DataFrame:
    """The first sales by key of each point and cell; the next one, if any, is kept as a mark that more follow."""
    at = Window.partitionBy(*CELL, "Latitude", "Longitude").orderBy(KEY)
    return (placed.withColumn("__n", F.row_number().over(at)).filter(F.col("__n") <= point_sales + 1)
            .withColumn("more", F.col("__n") > point_sales).drop("__n"))


def _nearest_within(subjects: DataFrame, sales: DataFrame, nearest: int, max_km: float, max_days: int,
                    area_range: tuple[float, float], cell_sales: int, point_sales: int | None) -> DataFrame:
    """Each subject's nearest comparable sales within max_km, and marks (more) of points with further sales.

    What comes before the first mark is exact: the sales that a mark stands for
    are as far away as it is and have no smaller keys.
    """
    low, high = area_range
    height = math.degrees(max_km / EARTH_KM) * 1.000001
    band = math.log(high / low) * 1.000001
    placed = _cells(sales, "CloseDate", height, max_km, band, max_days)
    placed = placed.withColumn("more", F.lit(False)) if point_sales is None else _first_at_each_point(placed, point_sales)
    crowded = bounded_broadcast(placed.groupBy(CELL).agg(F.ceil(F.count(F.lit(1)) / cell_sales).cast("int").alias("parts")).filter("parts > 1"))
    one = F.coalesce("parts", F.lit(1))
    placed = (placed.join(crowded, CELL, "left").withColumn("part", F.pmod(F.xxhash64(KEY), one).cast("int"))
              .select(*CELL, "part", "more", F.col(KEY).alias("sale_key"), "ClosePrice", "CloseDate", F.col("LivingArea").alias("__area"),
                      F.col("Latitude").alias("__lat"), F.col("Longitude").alias("__lon")))

    near = lambda c, last=1: F.explode(F.sequence(c - 1, c + last))
    width = _column_width(F.col("row"), height, max_km)
    reach = (subjects.withColumn("row", near(F.floor(F.col("Latitude") / height))).withColumn("column", near(F.floor(F.col("Longitude") / width)))
             .withColumn("band", F.explode(F.sequence(*[F.floor(F.log(F.col("LivingArea") * share) / band) for share in area_range])))
             .withColumn("period", near(F.floor(_day("ListingContractDate") / max_days), 0))
             .join(crowded, CELL, "left").withColumn("part", F.explode(F.sequence(F.lit(0), one - 1))))

    area, days = F.col("__area"), _day("ListingContractDate") - _day("CloseDate")
    comparable = (area >= low * F.col("LivingArea")) & (area <= high * F.col("LivingArea")) & (days >= 0) & (days <= max_days)
    pairs = (reach.join(placed, [*CELL, "part"]).filter(F.col("more") | comparable)
             .withColumn("distance_km", distance_km(F.col("Latitude"), F.col("Longitude"), F.col("__lat"), F.col("__lon")))
             .filter(F.col("distance_km") <= max_km))
    place = F.row_number().over(Window.partitionBy(KEY).orderBy("distance_km", "sale_key"))
    return (pairs.withColumn("place", place).filter(F.col("place") <= nearest)
            .select(KEY, "sale_key", "place", "distance_km", "ClosePrice", (F.col("ClosePrice") / area * F.col("LivingArea")).alias("indicated_price"), "more"))


def comparable_sales(subjects: DataFrame, sales: DataFrame, nearest: int = NEAREST, max_km: float = MAX_KM,
                     max_days: int = MAX_DAYS, area_range: tuple[float, float] = AREA_RANGE,
                     cell_sales: int = CELL_SALES, near_sales: int = NEAR_SALES, point_sales: int = POINT_SALES) -> DataFrame:
    """Each subject's nearest comparable sales, with the price each suggests for it.

    Both tables have ListingKey, PropertyType, LivingArea, Latitude, Longitude;
    subjects ListingContractDate, sales CloseDate and ClosePrice. A comparable
    sale has the subject's type, a living area within the range of its own,
    closed at most ``max_days`` before it was listed and lies within
    ``max_km``. Ties go to the smaller key.

    The search begins with so short a reach that no cell holds many sales, and
    with the first few sales of each point. A subject that finds enough is done;
    the others go on with twice the reach and more sales per point, at last with
    all sales within ``max_km``. So the pairs compared grow with the subjects,
    not with subjects times sales.
    """
    shared_dir(subjects.sparkSession)
    sales = sales.select(KEY, "PropertyType", "LivingArea", "Latitude", "Longitude", "CloseDate", "ClosePrice")
    left = subjects.select(KEY, "PropertyType", "LivingArea", "Latitude", "Longitude", "ListingContractDate").checkpoint()
    height, band = math.degrees(max_km / EARTH_KM) * 1.000001, math.log(area_range[1] / area_range[0]) * 1.000001
    cells = _first_at_each_point(_cells(sales, "CloseDate", height, max_km, band, max_days), point_sales).groupBy(CELL).agg(F.count("*").alias("sales"), F.max("more").alias("more"))
    fullest = cells.agg(F.max("sales").alias("sales"), F.max("more").alias("more")).first()
    halvings = max(0, math.ceil(math.log((fullest["sales"] or 1) / near_sales, 4)))
    steps = [(max_km / 2 ** (halvings - i), point_sales * MORE_SALES ** i) for i in range(halvings + 1)] if halvings or fullest["more"] else []
    parts = []
    for reach, at_point in steps:
        found = _nearest_within(left, sales, nearest, reach, max_days, area_range, cell_sales, at_point).checkpoint()
        done = found.groupBy(F.col(KEY).alias("done")).agg(F.count("*").alias("n"), F.max("more").alias("more")).filter((F.col("n") == nearest) & ~F.col("more")).select("done")
        parts.append(found.join(done, F.col(KEY).eqNullSafe(F.col("done")), "left_semi"))
        left = left.join(done, F.col(KEY).eqNullSafe(F.col("done")), "left_anti").checkpoint()
    parts.append(_nearest_within(left, sales, nearest, max_km, max_days, area_range, cell_sales, None))
    return reduce(DataFrame.unionByName, parts).drop("more")
