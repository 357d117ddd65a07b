"""Which features will a user start to use next?

Every user is paired with the features they have not used yet.  A logistic regression learns
from the last completed period which such pairs turned into use, from three kinds of signals: how
active the user is, how widely the feature is used, and how often users of the user's features
also use it (collaborative filtering on features used together).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import logistic_score

#: Pairs to learn from; of larger sets, users are drawn by a hash of their id.
TRAINING_ROWS = 2_000_000
SIGNALS = ["reach", "activity", "breadth", "idle_days", "together", "expected"]


def features_used_together(used: DataFrame) -> DataFrame:
    """For two features a and b, the share of a's users who also use b.

    Each user adds one row per pair of their features, summed before the shuffle; their number is
    bounded by the vocabulary of features.
    """
    lists = used.groupBy("user_id").agg(F.collect_list("feature").alias("features"))
    pairs = lists.select(F.explode("features").alias("a"), "features").select("a", F.explode("features").alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    users = counts.where("a = b").select("a", F.col("n").alias("users"))
    return counts.where("a != b").join(users, "a").select("a", "b", (F.col("n") / F.col("users")).alias("share"))


def candidates(staged: DataFrame, users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every active user of ``users`` with every known feature they have not used, and the pair's signals.

    Only usage before ``as_of`` counts.  The list of features, a product's vocabulary, is joined
    to each user as one array.
    """
    history = staged.where(F.col("window_start") < F.lit(as_of))
    used = history.groupBy("user_id", "feature").agg(F.count(F.lit(1)).alias("hours"), F.max("window_start").alias("last"), F.min("window_start").alias("first"))
    per_feature = used.groupBy("feature").agg(F.count(F.lit(1)).alias("users"), F.sum("hours").alias("hours"))
    whole = used.agg(F.countDistinct("user_id").alias("all_users"), F.sum("hours").alias("all_hours"), F.min("first").alias("begin"))
    known = per_feature.crossJoin(F.broadcast(whole)).select(
        F.struct("feature", F.log(F.col("users") / F.col("all_users")).alias("reach"), (F.col("hours") / F.col("all_hours")).alias("part")).alias("f"), "begin"
    )
    vocabulary = known.agg(F.collect_list("f").alias("known"), F.min("begin").alias("begin"))  # one row
    active = used.groupBy("user_id").agg(F.sum("hours").alias("hours"), F.collect_list("feature").alias("used"), F.max("last").alias("last"))
    active = active.join(users.select("user_id").distinct(), "user_id", "left_semi")
    pairs = active.crossJoin(F.broadcast(vocabulary)).select("*", F.explode("known").alias("f")).where(~F.array_contains("used", F.col("f.feature")))

    together = features_used_together(used)
    shares = used.select("user_id", F.col("feature").alias("a")).join(together, "a").groupBy("user_id", F.col("b").alias("feature")).agg(F.sum("share").alias("together"))
    days = F.greatest((F.lit(as_of).cast("double") - F.col("begin").cast("double")) / 86400, F.lit(1.0))
    return pairs.select(
        "user_id",
        F.col("f.feature").alias("feature"),
        F.col("f.reach").alias("reach"),
        F.log1p("hours").alias("activity"),
        F.size("used").cast("double").alias("breadth"),
        ((F.lit(as_of).cast("double") - F.col("last").cast("double")) / 86400).alias("idle_days"),
        F.log(F.col("hours") / days * F.col("f.part")).alias("expected"),
    ).join(shares, ["user_id", "feature"], "left").withColumn("together", F.coalesce("together", F.lit(0.0)) / F.col("breadth"))


def with_outcome(pairs: DataFrame, staged: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``adopted``: 1 if the user used the feature from ``start`` on and before ``end``, else 0."""
    later = staged.where((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end)))
    later = later.select("user_id", "feature").distinct().withColumn("adopted", F.lit(1.0))
    return pairs.join(later, ["user_id", "feature"], "left").fillna(0.0, ["adopted"])


def predict_adoption(staged: DataFrame, users: DataFrame, as_of: dt.datetime, horizon_days: int = 30) -> DataFrame:
    """The likelihood (0 to 1) that each user starts to use each new feature within the horizon.

    The model learns from the period of the same length that ends at ``as_of``.  Where that holds
    no adoptions to learn from, the score is the chance of at least one use at the user's own
    pace, if they chose features like everyone else.
    """
    start = as_of - dt.timedelta(days=horizon_days)
    past = with_outcome(candidates(staged, users, start), staged, start, as_of)
    size, adopted = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("adopted"), F.lit(0.0))).first()
    now = candidates(staged, users, as_of)
    if not 0 < adopted < size:
        return now.select("user_id", "feature", (1 - F.exp(-F.exp("expected") * horizon_days)).alias("score"))
    share = min(1.0, TRAINING_ROWS / size)
    sample = past.where(F.pmod(F.xxhash64("user_id"), F.lit(10_000)) < int(share * 10_000))
    vectors = VectorAssembler(inputCols=SIGNALS, outputCol="signals")
    model = LogisticRegression(featuresCol="signals", labelCol="adopted", regParam=1e-3).fit(vectors.transform(sample))
    weights = dict(zip(SIGNALS, model.coefficients.toArray(), strict=True))
    return now.select("user_id", "feature", logistic_score(weights, model.intercept).alias("score"))


def ranking_quality(scored: DataFrame, staged: DataFrame, as_of: dt.datetime, horizon_days: int = 30) -> DataFrame:
    """How well scores rank later adoption, next to ranking by the feature's number of users.

    ``model`` and ``popularity`` are the shares of (adopted, other) pairs in which the adopted one
    scores higher; ties count half.
    """
    reach = staged.where(F.col("window_start") < F.lit(as_of)).groupBy("feature").agg(F.countDistinct("user_id").cast("double").alias("popularity"))
    judged = with_outcome(scored, staged, as_of, as_of + dt.timedelta(days=horizon_days)).join(reach, "feature")

    def share(column: str) -> float:
        return BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="adopted", numBins=0).evaluate(judged)

    adopted = int(judged.agg(F.coalesce(F.sum("adopted"), F.lit(0.0))).first()[0])
    return scored.sparkSession.createDataFrame([(adopted, share("score"), share("popularity"))], "adopted long, model double, popularity double")
