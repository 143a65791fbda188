"""Groups of meters with similar typical days."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.columns import clean
from meterlytics.session import new_work_dir


def hourly_profiles(readings: DataFrame, measure: str = "PSYS") -> DataFrame:
    """``meter_id`` and ``profile``: the mean of ``measure`` in each hour of the day, over all days.

    An hour without values takes the mean of the others. Meters without any value are left out.
    """
    hours = readings.select("meter_id", F.hour("ts").alias("hour"), clean(measure).alias("v")).groupBy("meter_id", "hour").agg(F.avg("v").alias("mean")).filter("mean is not null")
    known = hours.groupBy("meter_id").agg(F.avg("mean").alias("all"), F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias("by_hour"))
    return known.select("meter_id", F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.try_element_at("by_hour", h), "all")).alias("profile"))


def load_profile_groups(readings: DataFrame, k: int = 4, starts: int = 10) -> DataFrame:
    """Each meter's group (``group_no`` from 1), its ``distance`` from the group's mean profile, and its ``peak_hour``.

    Groups are found by k-means over the meters' hourly profiles, the best of several ``starts``. The readings are
    read once, for the profiles.
    """
    folder = new_work_dir(readings.sparkSession, "profiles")
    hourly_profiles(readings).write.parquet(folder)
    profiles = readings.sparkSession.read.parquet(folder).withColumn("features", array_to_vector("profile"))
    peak = (F.array_position("profile", F.array_max("profile")) - 1).cast("int").alias("peak_hour")
    # Fewer different profiles than groups: one group for each.
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.select("meter_id", F.lit(1).alias("group_no"), F.lit(0.0).alias("distance"), peak)
    fits = [KMeans(k=k, seed=seed, maxIter=200, tol=0.0).fit(profiles) for seed in range(starts)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in best.clusterCenters()])
    squares = F.zip_with("profile", centres[F.col("prediction")], lambda x, c: (x - c) * (x - c))
    return best.transform(profiles).select(
        "meter_id",
        (F.col("prediction") + 1).alias("group_no"),
        F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance"),
        peak,
    )
