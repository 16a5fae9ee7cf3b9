"""Requests that probably report one incident, and postal codes that complain alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicreq.functions.boroughs import borough_for_zip, plain_zip_number
from civicreq.functions.timestamps import wall_clock_micros
from civicreq.operators.reports import CREATED, TYPE

EARTH_RADIUS_M = 6_371_000.0
#: Edge of the cubes that positions are sorted into, in units of the search distance. Larger cubes mean fewer copies of each
#: row near an edge, but more pairs to measure.
CUBE_EDGE = 4


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance in metres along a sphere, by the haversine formula, which is exact for short distances."""
    half_lat, half_lon = F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2), F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    chord = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def nearby_repeats(cleaned: DataFrame, metres: float = 500.0, days: int = 7) -> DataFrame:
    """``key_a, key_b, complaint_type, distance_m``: requests of one type filed close together in place and time.

    ``distance_m`` is the smallest distance of any matching rows of the two keys. Positions become points in space, so that
    neither poles nor the date line need care. Every row lies in one cube and one period; the copy that looks for later
    rows goes to each cube and period that its search reaches, so a pair meets exactly once. Rows without a creation time, a
    type or a position on the globe are left out.
    """
    placed = cleaned.where(
        F.col(CREATED).isNotNull() & F.col(TYPE).isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    rows = placed.select("unique_key", TYPE, "latitude", "longitude", wall_clock_micros(CREATED).alias("at")).distinct()
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    rows = rows.withColumns({axis: EARTH_RADIUS_M * value for axis, value in axes.items()})
    edge, reach = CUBE_EDGE * metres, metres + 0.01
    span = days * 86_400_000_000

    def cell(value: Column, width: float) -> Column:
        return F.floor(value / width).cast("long")

    later = rows.select(
        TYPE, *[cell(F.col(a), edge).alias(f"c{a}") for a in axes], cell(F.col("at"), 2 * span).alias("period"),
        F.col("unique_key").alias("key2"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), F.col("at").alias("at2"))
    search = rows
    for a in axes:
        search = search.withColumn(f"c{a}", F.explode(F.sequence(cell(F.col(a) - reach, edge), cell(F.col(a) + reach, edge))))
    search = search.drop(*axes).withColumn(
        "period", F.explode(F.sequence(cell(F.col("at"), 2 * span), cell(F.col("at") + span, 2 * span))))
    in_order = (F.col("at2") > F.col("at")) | ((F.col("at2") == F.col("at")) & (F.col("key2") > F.col("unique_key")))
    met = search.join(later, [TYPE, "cx", "cy", "cz", "period"]).where(
        in_order & (F.col("key2") != F.col("unique_key")) & (F.col("at2") - F.col("at") <= span))
    distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"))
    return met.withColumn("distance", distance).where(F.col("distance") <= metres).groupBy(
        F.least("unique_key", "key2").alias("key_a"), F.greatest("unique_key", "key2").alias("key_b"), TYPE,
    ).agg(F.min("distance").alias("distance_m"))


def zip_type_counts(cleaned: DataFrame) -> DataFrame:
    """``zip, complaint_type, n``: cleaned rows per postal code of a borough and complaint type."""
    known = cleaned.where(F.col(TYPE).isNotNull() & borough_for_zip("incident_zip").isNotNull())
    return known.groupBy(plain_zip_number("incident_zip").cast("int").alias("zip"), TYPE).agg(F.count(F.lit(1)).alias("n"))


def complaint_similarity(counts: DataFrame) -> DataFrame:
    """``zip_a, zip_b, shared_types, dot, similarity`` for postal codes with a complaint type in common.

    The cosine of their rows in the table of ``counts`` (see ``zip_type_counts``), by a product of that table with itself.
    The postal codes of the boroughs are a fixed set of under a thousand, so no type meets more than that many.
    """
    norms = counts.groupBy("zip").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    a, b = (counts.select(TYPE, F.col("zip").alias(f"zip_{side}"), F.col("n").alias(f"n_{side}")) for side in "ab")
    pairs = a.join(b, TYPE).where("zip_a < zip_b").groupBy("zip_a", "zip_b").agg(
        F.count(F.lit(1)).alias("shared_types"), F.sum(F.col("n_a") * F.col("n_b")).alias("dot"))
    for side in "ab":
        pairs = pairs.join(norms.select(F.col("zip").alias(f"zip_{side}"), F.col("norm").alias(f"norm_{side}")), f"zip_{side}")
    return pairs.select(
        "zip_a", "zip_b", "shared_types", "dot", (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("similarity"))
