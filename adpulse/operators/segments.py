"""Audience segments: users grouped by what their profiles have in common."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer, StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import fresh_path, stored

MOST_ROUNDS = 200


def _scaled_profiles(profiles: DataFrame) -> DataFrame:
    """``user_id`` and its tags as ``dims`` and ``values``, equal for profiles that differ in scale only.

    Dividing by a user's largest weight gives the same numbers for
    proportional profiles, so these stay equal after any further scaling.
    """
    tags = StringIndexer(inputCol="tag", outputCol="dim", stringOrderType="alphabetAsc").fit(profiles)
    pairs = F.array_sort(F.collect_list(F.struct(F.col("dim").cast("int").alias("dim"), F.col("weight").cast("double").alias("weight"))))
    users = tags.transform(profiles).groupBy("user_id").agg(pairs.alias("pairs"), F.max("weight").alias("largest"))
    values = F.transform("pairs", lambda p: p["weight"] / F.col("largest"))
    return users.select("user_id", F.col("pairs.dim").alias("dims"), values.alias("values"))


def segment_users(profiles: DataFrame, k: int = 10, starts: int = 6, seed: int = 1) -> DataFrame:
    """``user_id`` and ``segment`` (0 to k-1) of every user of ``(user_id, tag, weight)`` rows with positive weights.

    Profiles are scaled to length one and divided by k-means.  Equal profiles
    are one point that weighs as much as its users, so they share a segment
    and every round works on the different profiles alone.  Of several random
    starts, each run until nothing changes, the one with the smallest spread
    counts.  With fewer than ``k`` different profiles, each is a segment.

    Every task holds ``k`` centres with one number per distinct tag.
    """
    spark = profiles.sparkSession
    path = fresh_path(spark, "segments")
    profiles = stored(profiles, f"{path}/profiles")
    if profiles.isEmpty():
        return spark.createDataFrame([], "user_id string, segment int")
    users = stored(_scaled_profiles(profiles), f"{path}/users")
    size = 1 + users.agg(F.max(F.array_max("dims"))).first()[0]
    vector = F.udf(lambda dims, values: Vectors.sparse(size, dims, values), VectorUDT())
    points = users.groupBy("dims", "values").agg(F.count("*").cast("double").alias("users"))
    points = points.withColumn("raw", vector("dims", "values"))
    points = stored(Normalizer(inputCol="raw", outputCol="features").transform(points).drop("raw"), f"{path}/points")
    if points.count() <= k:
        numbers = {tuple(map(tuple, p)): n for n, p in enumerate(points.select("dims", "values").collect())}
        segments = spark.createDataFrame([(*map(list, p), n) for p, n in numbers.items()], "dims array<int>, values array<double>, segment int")
    else:
        segments = _best_model(points, k, starts, seed).transform(points).select("dims", "values", F.col("prediction").alias("segment"))
    return users.join(segments, ["dims", "values"]).select("user_id", "segment")


def _best_model(points: DataFrame, k: int, starts: int, seed: int) -> KMeansModel:
    """The model with the fewest empty segments and, of these, the smallest spread."""
    # Spark keeps the vectors of points that are not cached themselves as objects, which makes every round faster.
    found = []
    for n in range(starts):
        # Starts from k different profiles alternate with spread-out ones, which may find fewer than k.
        mode = "random" if n % 2 == 0 else "k-means||"
        means = KMeans(k=k, initMode=mode, seed=seed + n, maxIter=MOST_ROUNDS, tol=0.0, weightCol="users")
        model = means.fit(points)
        used = sum(size > 0 for size in model.summary.clusterSizes)
        found.append((k - used, model.summary.trainingCost, n, model))
    return min(found)[3]
