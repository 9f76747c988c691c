"""Recommend artists to listeners, learned from what all listeners play.

Plays say what a listener likes, but not what they dislike, so the model is a matrix factorisation
for implicit feedback: it gives every listener and every artist a short vector of tastes. Scoring each
listener with each artist would grow with both. Instead, listeners are put into groups of similar taste;
the artists that most of a group's listeners play are its candidates, and each listener is scored with
the candidates of their group only. The factorisation, the groups and the candidates are all fitted by Spark
over all plays.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.keys import gap_free_number
from martkit.functions.text import non_blank
from martkit.plans.listening import EVENT_KEY, read_log, song_plays
from martkit.session import cut_lineage


def listener_artists(log: DataFrame) -> DataFrame:
    """The number of distinct plays per identified listener and artist, as ``user_id, artist, plays``."""
    plays = song_plays(log).where((F.col("userId") != "") & non_blank("artist"))
    return plays.groupBy(F.col("userId").alias("user_id"), "artist").agg(F.count_distinct(*EVENT_KEY).alias("plays"))


def build_recommendations(
    plays: DataFrame,
    top: int = 10,
    rank: int = 16,
    groups: int = 20,
    candidates: int = 200,
    regularisation: float = 0.3,
    weight: float = 1.0,
    seed: int = 7,
) -> DataFrame:
    """Up to ``top`` artists per listener whom they haven't played, best first.

    ``plays`` is as ``listener_artists`` returns it. ``rank`` is the length of the taste vectors; a higher
    ``regularisation`` or a lower ``weight`` of repeated plays brings them closer to what everybody likes. Each of
    the ``groups`` of listeners has its ``candidates`` most played artists to choose from, so a listener who has
    played nearly all of those gets fewer than ``top``. Without plays there are no recommendations.
    """
    spark = plays.sparkSession
    result = "user_id string, rank int, artist string, score double"
    plays = cut_lineage(plays)
    if plays.isEmpty():
        return spark.createDataFrame([], result)
    # The factorisation takes whole numbers as names.
    users = gap_free_number(plays.select("user_id").distinct(), ["user_id"], "user").withColumn("user", F.col("user").cast("int"))
    artists = gap_free_number(plays.select("artist").distinct(), ["artist"], "item").withColumn("item", F.col("item").cast("int"))
    ratings = cut_lineage(plays.join(users, "user_id").join(artists, "artist").select("user", "item", F.log1p("plays").alias("liking")))

    model = ALS(
        rank=rank, maxIter=10, regParam=regularisation, alpha=weight, implicitPrefs=True, seed=seed, userCol="user", itemCol="item", ratingCol="liking"
    ).fit(ratings)
    tastes = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("taste"))
    vectors = Normalizer(inputCol="vector", outputCol="direction").transform(tastes.withColumn("vector", array_to_vector("taste")))
    if vectors.select("taste").distinct().limit(2).count() > 1:
        grouped = KMeans(k=groups, seed=seed, featuresCol="direction", predictionCol="taste_group").fit(vectors).transform(vectors)
    else:  # one taste can't be divided
        grouped = vectors.withColumn("taste_group", F.lit(0))
    grouped = cut_lineage(grouped.select("user", "taste", "taste_group"))

    liked = ratings.join(grouped.select("user", "taste_group"), "user").groupBy("taste_group", "item").agg(F.count(F.lit(1)).alias("listeners"))
    most_liked = Window.partitionBy("taste_group").orderBy(F.desc("listeners"), "item")
    choice = liked.withColumn("place", F.row_number().over(most_liked)).where(F.col("place") <= candidates)
    # At most groups * candidates rows, so they are sent to all tasks.
    choice = choice.join(model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("style")), "item")
    offers = grouped.join(F.broadcast(choice.select("taste_group", "item", "style")), "taste_group")
    score = F.aggregate(F.zip_with("taste", "style", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, part: total + part)
    unheard = offers.select("user", "item", score.alias("score")).join(ratings, ["user", "item"], "left_anti")

    best = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    ranked = unheard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(users, "user").join(artists, "item").select("user_id", "rank", "artist", "score")


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten artists for each listener in the log that they haven't played yet."""
    return build_recommendations(listener_artists(read_log(spark, data_dir)))
