"""User profiles: summed tag weights per user and their stored text form."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.times import real_date
from adpulse.operators.joins import settled

# A tag, which may hold commas, and its weight in a stored profile.
STORED_PAIR = r"(?s)(.+?),([0-9]{1,15})(?:,|\z)"


def merge_tag_weights(tags: DataFrame, key: str) -> DataFrame:
    """Sum weights per ``(key, tag)``; zero weights are kept."""
    return tags.groupBy(key, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def gathered_tag_weights(tags: DataFrame, key: str, busy: list[str]) -> DataFrame:
    """:func:`merge_tag_weights` with all tags of a key in one partition, so that later steps per key need no shuffle.

    Few tags repeat before those of a key meet, so they are summed afterwards.
    The ``busy`` keys hold too many for one task: theirs are summed where they
    are, and only their sums are moved.
    """
    if busy:
        is_busy = F.coalesce(F.col(key).isin(busy), F.lit(False))
        sums = settled(merge_tag_weights(tags.where(is_busy), key))
        tags = tags.where(~is_busy).unionByName(sums)
    return merge_tag_weights(tags.repartition(key), key)


def encode_profiles(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """One ``tag,weight,tag,weight,...`` string per user, tags ascending by code point.

    Tags are written as they are; a comma inside a tag is not escaped, so the
    long ``(user_id, tag, weight)`` table stays the lossless form.
    """
    pairs = F.array_sort(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(F.transform(pairs, lambda p: F.concat(p["tag"], F.lit(","), p["weight"].cast("string"))), ",")
    return profiles.groupBy(key).agg(text.alias("tags"))


def top_tags(profiles: DataFrame, k: int = 5, key: str = "user_id") -> DataFrame:
    """Each user's ``k`` heaviest tags, ties by tag; ranked 1..k.

    A row-number filter over a window lets Spark keep only the top ``k`` rows
    per user in each task before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col("weight").desc(), F.col("tag").asc())
    ranked = profiles.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(key, F.col("rank").cast("int").alias("rank"), "tag", "weight")


def tag_reach(profiles: DataFrame) -> DataFrame:
    """Users and total weight per tag (each user has a tag at most once)."""
    return profiles.groupBy("tag").agg(F.count("*").alias("users"), F.sum("weight").cast("long").alias("weight"))


def latest_profiles(store: DataFrame) -> DataFrame:
    """Each user's stored profile of the greatest day."""
    latest = store.groupBy("user_id").agg(F.max(F.struct("day", "tags")).alias("s"))
    return latest.select("user_id", F.col("s.day").alias("day"), F.col("s.tags").alias("tags"))


def long_term_profiles(store: DataFrame, half_life: float = 7.0) -> DataFrame:
    """Each user's tags over all stored days; a weight halves every ``half_life`` days.

    Age is counted from the latest stored day.  Rows whose day is not a date
    or whose text is not tag and weight pairs to its end are left out.
    """
    pattern = F.lit(STORED_PAIR)
    date = real_date(F.regexp_replace("day", r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"))
    rows = store.select("user_id", "day", "tags", F.when(F.length("day") == 8, date).alias("date"))
    rows = rows.where(F.col("date").isNotNull() & (F.col("tags") != "") & (F.regexp_replace("tags", pattern, F.lit("")) == ""))
    tags, weights = (F.regexp_extract_all("tags", pattern, F.lit(group)) for group in (1, 2))
    pairs = rows.select("user_id", "day", "date", F.inline(F.arrays_zip(tags.alias("tag"), weights.alias("weight"))))
    daily = pairs.groupBy("user_id", "tag", "day", "date").agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    age = F.date_diff(rows.agg(F.max("date")).scalar(), F.col("date"))
    return daily.groupBy("user_id", "tag").agg(
        F.sum(F.col("weight") * F.pow(F.lit(0.5), age / half_life)).alias("weight"),
        F.count("*").alias("days"),
        F.max("day").alias("last_day"),
    )


def lookalike_scores(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """Cosine of every other user's profile with the summed profile of the ``seeds``.

    ``seeds`` holds distinct ``user_id``.  Each seed user counts with length
    one.  The profiles and the seed profile are stored before they are joined
    by tag, so that Spark can split tags that most users carry.
    """
    length = F.sqrt(F.sum(F.pow("weight", F.lit(2))).over(Window.partitionBy("user_id")))
    measured = profiles.where("user_id is not null").withColumn("length", length)
    rows = settled(measured.join(seeds.withColumn("seed", F.lit(True)), "user_id", "left"))
    seed_profile = settled(rows.where("seed").groupBy("tag").agg(F.sum(F.col("weight") / F.col("length")).alias("pull")))
    seed_length = seed_profile.agg(F.sqrt(F.sum(F.pow("pull", F.lit(2))))).scalar()
    others = rows.where("seed is null").join(seed_profile, "tag", "left")
    dots = others.groupBy("user_id", "length").agg(F.coalesce(F.sum(F.col("weight") * F.col("pull")), F.lit(0.0)).alias("dot"))
    return dots.select("user_id", (F.col("dot") / F.col("length") / seed_length).alias("score"))


def common_tag_sets(profiles: DataFrame, one_in: int = 10) -> DataFrame:
    """Every set of two or more tags that at least one user ``one_in`` so many has, with its users and lift.

    ``profiles`` holds a user's tag once.  Only tags that are common alone can
    be part of a common set, so each user is reduced to those: on average a
    user has at most as many tags as profiles are long, and there are at most
    ``one_in`` times as many common tags.
    """
    rows = settled(profiles.select("user_id", "tag"))
    users = rows.select("user_id").distinct().count()
    least = -(-users // one_in)
    # At most ``one_in`` times the mean number of tags of a user.
    common = {r["tag"]: r["n"] for r in rows.groupBy("tag").agg(F.count("*").alias("n")).where(F.col("n") >= least).collect()}
    schema = "tags array<string>, users long, lift double"
    if len(common) < 2:
        return profiles.sparkSession.createDataFrame([], schema)
    baskets = settled(rows.where(F.col("tag").isin(list(common))).groupBy("user_id").agg(F.collect_list("tag").alias("items")).select("items"))
    # Half a user less, as the share is turned into a number of users again and rounded up.
    found = FPGrowth(minSupport=max(least - 0.5, 0.5) / baskets.count(), minConfidence=1.0).fit(baskets).freqItemsets
    shares = F.create_map(*[F.lit(x) for tag, n in common.items() for x in (tag, n / users)])
    tags = F.array_sort("items")
    expected = F.aggregate(tags, F.lit(1.0), lambda product, tag: product * shares[tag])
    return found.where(F.size("items") > 1).select(tags.alias("tags"), F.col("freq").alias("users"), (F.col("freq") / users / expected).alias("lift"))
