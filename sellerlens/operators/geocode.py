"""Geocode cleaning: one city spelling per zip prefix, and zip centroids.

Raw geolocation holds many points per zip prefix, typed with several city
spellings. Cleaning keeps, for each zip, only the points of one chosen city.
The choice is made on per-(zip, city) aggregates, so no step ever gathers the
raw points of a zip in one place: one hot zip costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.geo import haversine_km

ZIP = "geolocation_zip_code_prefix"
CITY = "geolocation_city"
LAT = "geolocation_lat"
LNG = "geolocation_lng"

RULES = ("most_frequent", "first_name")


def _named(geo: DataFrame) -> DataFrame:
    return geo.filter(F.col(ZIP).isNotNull() & F.col(CITY).isNotNull())


def city_counts(geo: DataFrame) -> DataFrame:
    """Raw points per (zip, city), both non-null; repeated rows each count."""
    return _named(geo).groupBy(ZIP, CITY).agg(F.count(F.lit(1)).alias("n"))


def city_stats(geo: DataFrame) -> DataFrame:
    """Per (zip, city): point count and coordinate sums, in one aggregate."""
    return (
        _named(geo)
        .groupBy(ZIP, CITY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(LAT).alias("sum_lat"),
            F.sum(LNG).alias("sum_lng"),
        )
    )


def choose_city(stats: DataFrame, rule: str = "most_frequent") -> DataFrame:
    """One row per zip: the chosen city and that pair's aggregate columns.

    ``most_frequent``: the city with the most points, ties to the smallest
    name in code-point order. ``first_name``: the smallest name, whatever its
    count. Picked with a min over a struct, an ordinary aggregate with a
    map-side partial step, rather than a ranking window.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, got {rule!r}")
    extra = [c for c in stats.columns if c not in (ZIP, CITY)]
    order = [F.col(CITY)] if rule == "first_name" else [(-F.col("n")).alias("_rank"), F.col(CITY)]
    best = F.min(F.struct(*order, *[F.col(c) for c in extra])).alias("best")
    picked = stats.groupBy(ZIP).agg(best)
    return picked.select(ZIP, *[F.col(f"best.{c}").alias(c) for c in [CITY, *extra]])


def clean_geolocation(geo: DataFrame, rule: str = "most_frequent") -> DataFrame:
    """Every raw point whose (zip, city) is its zip's chosen pair, repeats kept."""
    chosen = choose_city(city_counts(geo), rule).select(ZIP, CITY)
    return _named(geo).join(chosen, [ZIP, CITY], "left_semi").select(*geo.columns)


def zip_centroids(clean_geo: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip over cleaned points (repeats weigh)."""
    return clean_geo.groupBy(ZIP, CITY).agg(
        F.avg(LAT).alias(LAT), F.avg(LNG).alias(LNG)
    )


def chosen_centroids(geo: DataFrame, rule: str = "most_frequent") -> DataFrame:
    """Zip centroids straight from raw points, equal to ``zip_centroids(clean_geolocation(geo))``.

    The counts that choose the city and the coordinate sums of each pair come
    from the same aggregate, so the raw table is scanned once and no join back
    to the points is needed.
    """
    picked = choose_city(city_stats(geo), rule)
    return picked.select(
        ZIP,
        CITY,
        (F.col("sum_lat") / F.col("n")).alias(LAT),
        (F.col("sum_lng") / F.col("n")).alias(LNG),
    )


def zip_city_variants(geo: DataFrame) -> DataFrame:
    """Zips with two or more city spellings, their chosen city and its share."""
    stats = city_counts(geo)
    per_zip = stats.groupBy(ZIP).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("total"),
        F.min(F.struct((-F.col("n")).alias("_rank"), F.col(CITY))).alias("best"),
    )
    return per_zip.filter(F.col("variants") >= 2).select(
        ZIP,
        "variants",
        F.col(f"best.{CITY}").alias("chosen_city"),
        (-F.col("best._rank") / F.col("total")).cast("double").alias("chosen_share"),
    )


def outliers(clean_geo: DataFrame, centroids: DataFrame, max_km: float) -> DataFrame:
    """Cleaned points farther than ``max_km`` from their zip's centroid."""
    c = centroids.select(
        ZIP, F.col(LAT).alias("_c_lat"), F.col(LNG).alias("_c_lng")
    )
    km = haversine_km(LAT, LNG, "_c_lat", "_c_lng")
    return (
        clean_geo.join(c, ZIP, "inner")
        .withColumn("km", km)
        .filter(F.col("km") > max_km)
        .select(ZIP, LAT, LNG, CITY, "km")
    )


def robust_centroids(clean_geo: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Zip centroids that drop far-off points round by round until stable.

    Each round measures every kept point against its zip's current mean and
    drops those farther than ``max_km``; a zip stops when a round drops
    nothing, or keeps its previous points when a round would drop them all.
    Identical points are carried once with a weight, and only zips still
    changing take part in the next round. Each round is checkpointed to the
    shared folder, so lineage stays short however many rounds it takes; the
    loop ends because every continuing round drops at least one point.
    """
    points = clean_geo.groupBy(ZIP, CITY, LAT, LNG).agg(F.count(F.lit(1)).alias("w"))
    active = points.withColumn("kept", F.lit(True)).checkpoint(eager=True)
    finished = []
    while True:
        kept = F.col("kept")
        means = active.filter(kept).groupBy(ZIP).agg(
            (F.sum(F.col(LAT) * F.col("w")) / F.sum("w")).alias("_lat"),
            (F.sum(F.col(LNG) * F.col("w")) / F.sum("w")).alias("_lng"),
        )
        measured = active.join(means, ZIP).withColumn(
            "_far", kept & (haversine_km(LAT, LNG, "_lat", "_lng") > max_km)
        )
        decision = measured.groupBy(ZIP).agg(
            F.sum(F.when(F.col("_far"), F.col("w")).otherwise(0)).alias("_dropping"),
            F.sum(F.when(kept, F.col("w")).otherwise(0)).alias("_keeping"),
        ).withColumn("_go_on", (F.col("_dropping") > 0) & (F.col("_dropping") < F.col("_keeping")))
        step = measured.join(decision.select(ZIP, "_go_on"), ZIP).select(
            ZIP, CITY, LAT, LNG, "w",
            (kept & ~(F.col("_far") & F.col("_go_on"))).alias("kept"),
            "_go_on",
        ).checkpoint(eager=True)
        finished.append(step.filter(~F.col("_go_on")).drop("_go_on"))
        active = step.filter(F.col("_go_on")).drop("_go_on")
        if active.isEmpty():
            break
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    kept = F.col("kept")
    return done.groupBy(ZIP, CITY).agg(
        (F.sum(F.when(kept, F.col(LAT) * F.col("w"))) / F.sum(F.when(kept, F.col("w")))).alias(LAT),
        (F.sum(F.when(kept, F.col(LNG) * F.col("w"))) / F.sum(F.when(kept, F.col("w")))).alias(LNG),
        F.sum(F.when(kept, F.col("w")).otherwise(0)).alias("kept"),
        F.sum(F.when(~kept, F.col("w")).otherwise(0)).alias("dropped"),
    )


def centroid_drift(plain: DataFrame, robust: DataFrame) -> DataFrame:
    """Per zip: how far outlier removal moved its centroid, in km.

    A large drift flags a zip whose raw points are unreliable: distances to
    and from it depend on how its outliers are treated.
    """
    r = robust.select(
        ZIP,
        F.col(LAT).alias("robust_lat"),
        F.col(LNG).alias("robust_lng"),
        "kept",
        "dropped",
    )
    return plain.join(r, ZIP).select(
        ZIP,
        CITY,
        F.col(LAT).alias("plain_lat"),
        F.col(LNG).alias("plain_lng"),
        "robust_lat",
        "robust_lng",
        haversine_km(LAT, LNG, "robust_lat", "robust_lng").alias("drift_km"),
        "kept",
        "dropped",
    )


def _starts(text: str) -> Column:
    """One row for each start of a text, of one character or more."""
    return F.explode(F.transform(F.sequence(F.lit(1), F.length(text)), lambda n: F.left(text, n)))


def fill_locations(zips: DataFrame, centroids: DataFrame) -> DataFrame:
    """A location for each value of column ``zip``, borrowed from its neighbours if it has none of its own.

    Zip prefixes that start alike lie near each other. A zip without a
    centroid gets the mean of all centroids that share its longest start with
    any; ``matched`` is the length of that start, or of the whole zip where it
    has its own centroid. Values that lost their leading zeros are looked up
    with them. Where not even the first character is known, the location is
    null and ``matched`` 0.

    Starts are matched by an equality join, one row for each length, so the
    work grows with the number of distinct zips.
    """
    known = centroids.select(F.col(ZIP).alias("sought"), F.col(LAT).alias("own_lat"), F.col(LNG).alias("own_lng"))
    shared = known.withColumn("start", _starts("sought")).groupBy("start").agg(
        F.avg("own_lat").alias("lat"), F.avg("own_lng").alias("lng")
    )
    padded = F.when(F.length("zip") < 5, F.lpad("zip", 5, "0")).otherwise(F.col("zip"))
    wanted = zips.where("zip IS NOT NULL").select("zip").distinct().withColumn("sought", padded)
    longest = (
        wanted.withColumn("start", _starts("sought"))
        .join(shared, "start")
        .groupBy("zip")
        .agg(F.max(F.struct(F.length("start").alias("matched"), "lat", "lng")).alias("best"))
    )
    own = F.col("own_lat").isNotNull()
    return (
        wanted.join(known, "sought", "left")
        .join(longest, "zip", "left")
        .select(
            "zip",
            F.when(own, F.col("own_lat")).otherwise(F.col("best.lat")).alias("lat"),
            F.when(own, F.col("own_lng")).otherwise(F.col("best.lng")).alias("lng"),
            F.when(own, F.length("sought")).otherwise(F.coalesce("best.matched", F.lit(0))).alias("matched"),
        )
    )
