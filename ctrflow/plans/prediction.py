"""How likely an impression is to be clicked, learned from the day so far.

A user's and an ad's past say most about their next impression. Both are kept
as smoothed click shares, which fall back to the overall share where there is
little or no past, and a logistic regression weighs them. It is trained on
impressions that come after the ones the shares are taken from, because shares
that contain the outcome to predict would look better than they are.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.operators.matching import clicked_impressions
from ctrflow.plans.common import events
from ctrflow.plans.matching import MATCH_EVENT_COLUMNS, MAX_DELAY_S
from ctrflow.session import work_path
from ctrflow.sources.topics import IDENTITY

CUT = "2026-11-02 18:00:00"
# How many impressions at the overall share each user and ad starts with.
PRIOR = 20.0
FEATURES = ["user_odds", "ad_odds", "user_past"]
LEAST_CHANCE = 1e-6


def log_odds(clicked: Column, shown: Column, overall: Column) -> Column:
    """Log odds of the smoothed click share; of the overall share without a past."""
    share = (F.coalesce(clicked, F.lit(0)) + PRIOR * overall) / (F.coalesce(shown, F.lit(0)) + PRIOR)
    return F.log(share / (1 - share))


def save_past(shown: DataFrame, path: str) -> None:
    """Writes each user's and each ad's impressions and clicked ones, and the overall share."""
    for key in ("user_id", "ad_id"):
        shown.groupBy(key).agg(F.count("*").alias("shown"), F.count_if("clicked").alias("clicked")) \
            .write.mode("overwrite").parquet(f"{path}/{key}")
    # One click and one other more, so that the share is never 0 or 1.
    shown.agg(((F.count_if("clicked") + 1) / (F.count("*") + 2)).alias("overall")).write.mode("overwrite").parquet(f"{path}/overall")


def with_features(shown: DataFrame, path: str) -> DataFrame:
    """``shown`` with what the past at ``path`` says of its users and ads."""
    spark = shown.sparkSession
    overall = spark.read.parquet(f"{path}/overall").scalar()
    for key, name in (("user_id", "user"), ("ad_id", "ad")):
        past = spark.read.parquet(f"{path}/{key}").select(
            key, F.col("shown").alias(f"_{name}_shown"), F.col("clicked").alias(f"_{name}_clicked"))
        shown = shown.join(past, key, "left") \
            .withColumn(f"{name}_odds", log_odds(F.col(f"_{name}_clicked"), F.col(f"_{name}_shown"), overall))
    known = shown.withColumn("user_past", F.log1p(F.coalesce("_user_shown", F.lit(0))))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def train_click_model(ev: DataFrame, model: str, max_delay_s: int = MAX_DELAY_S) -> None:
    """Learns from events with a time, and saves what scoring needs to the folder ``model``.

    Impressions of the last ``max_delay_s`` are left out, since their clicks
    may still come. The regression learns from the later half of the time,
    with the past before it; the saved past covers all of it.
    """
    shown = clicked_impressions(ev, max_delay_s).select("user_id", "ad_id", F.unix_micros("ts").alias("at"), "clicked")
    shown.write.mode("overwrite").parquet(f"{model}/shown")
    shown = ev.sparkSession.read.parquet(f"{model}/shown")
    first, last = shown.agg(F.min("at"), F.max("at")).first()
    if first is None:
        raise ValueError("there are no impressions to learn from")
    shown = shown.where(F.col("at") < max(last - max_delay_s * 1_000_000, first + 1))
    middle = (first + last) // 2
    save_past(shown.where(F.col("at") < middle), f"{model}/earlier")
    later = with_features(shown.where(F.col("at") >= middle), f"{model}/earlier").withColumn("label", F.col("clicked").cast("double"))
    both = later.select("label").distinct().count() == 2
    if both:
        LogisticRegression(maxIter=50, regParam=1e-4).fit(later).write().overwrite().save(f"{model}/weights")
    ev.sparkSession.createDataFrame([(both,)], "weighted boolean").write.mode("overwrite").parquet(f"{model}/kind")
    save_past(shown, f"{model}/past")


def score_impressions(impressions: DataFrame, model: str) -> DataFrame:
    """``impressions`` (user_id, ad_id) with ``probability``, strictly between 0 and 1.

    If the regression had only one kind of outcome to learn from, the user's share is taken.
    """
    found = with_features(impressions, f"{model}/past")
    if impressions.sparkSession.read.parquet(f"{model}/kind").first().weighted:
        scored = LogisticRegressionModel.load(f"{model}/weights").setProbabilityCol("_chances").transform(found)
        chance = vector_to_array("_chances")[1]
    else:
        scored, chance = found, 1 / (1 + F.exp(-F.col("user_odds")))
    return scored.select(*impressions.columns, F.least(F.greatest(chance, F.lit(LEAST_CHANCE)), F.lit(1 - LEAST_CHANCE)).alias("probability"))


def click_prediction(spark: SparkSession, folder: str, cut: str = CUT, model: str | None = None) -> DataFrame:
    """Every impression from ``cut`` (UTC) on, with its predicted chance of a click and what happened.

    The model is saved to ``model``, by default a new folder under the checkpoint folder.
    """
    model = model or work_path(spark, "click-model")
    cut_us = round(datetime.datetime.fromisoformat(cut).replace(tzinfo=datetime.UTC).timestamp() * 1e6)
    ev = events(spark, folder, MATCH_EVENT_COLUMNS).where(F.col("ts").isNotNull())
    train_click_model(ev.where(F.unix_micros("ts") < cut_us), model)
    new = clicked_impressions(ev, MAX_DELAY_S).where(F.unix_micros("ts") >= cut_us)
    return score_impressions(new.select(*IDENTITY, "ts", "user_id", "ad_id", "clicked"), model) \
        .select(*IDENTITY, "ts", "ad_id", "probability", "clicked")
