"""Churn scoring: learn each user's chance of cancelling from activity in the log.

Features are per-user aggregates of the event log, computed in one grouped pass (page
counts for a fixed page list, sessions, active days, listening time, paid share, account
age). The two cancellation pages define the label and are kept out of the features. A
Spark ML pipeline (assembler, scaler, logistic regression) is fitted on the users; fitting
aggregates gradients across partitions, so no user data is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.time import epoch_to_date
from martkit.plans import listening
from martkit.session import cut_lineage

# Pages counted as features, and the pages that mark a cancellation (the label).
FEATURE_PAGES = [
    "NextSong",
    "Thumbs Up",
    "Thumbs Down",
    "Add to Playlist",
    "Add Friend",
    "Roll Advert",
    "Home",
    "Help",
    "Error",
    "Settings",
    "Save Settings",
    "Upgrade",
    "Submit Upgrade",
    "Downgrade",
    "Submit Downgrade",
    "Logout",
    "About",
]
CHURN_PAGES = ["Cancel", "Cancellation Confirmation"]


def _slug(page: str) -> str:
    return "pages_" + page.lower().replace(" ", "_")


def user_features(log: DataFrame) -> DataFrame:
    """One row per identified user with activity features and the churn label.

    The cancellation pages set the label only; every feature skips them, so the model
    cannot read the answer from the events that record it.
    """
    events = log.where(F.col("userId") != F.lit(""))
    churn_event = F.col("page").isin(CHURN_PAGES)

    def kept(c):
        return F.when(~churn_event, c)

    per_user = events.groupBy(F.col("userId").alias("user_id")).agg(
        *[F.count_if(F.col("page") == F.lit(p)).cast("double").alias(_slug(p)) for p in FEATURE_PAGES],
        F.count(kept(F.lit(1))).cast("double").alias("events"),
        F.count_distinct(kept(F.col("sessionId"))).cast("double").alias("sessions"),
        F.count_distinct(kept(epoch_to_date("ts"))).cast("double").alias("active_days"),
        F.coalesce(F.sum(F.when(F.col("page") == "NextSong", F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.avg(kept((F.col("level") == "paid").cast("double"))).alias("paid_share"),
        ((F.max(kept(F.col("ts"))) - F.min("registration")) / F.lit(86_400_000.0)).alias("account_days"),
        F.max(churn_event.cast("int")).alias("churned"),
    )
    return per_user.fillna({"account_days": 0.0, "paid_share": 0.0})


FEATURE_COLUMNS = [_slug(p) for p in FEATURE_PAGES] + [
    "events",
    "sessions",
    "active_days",
    "listen_seconds",
    "paid_share",
    "account_days",
]


def churn_pipeline(max_iter: int = 50, reg: float = 0.05) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="churned", maxIter=max_iter, regParam=reg),
        ]
    )


def fit_churn_model(features: DataFrame) -> PipelineModel:
    return churn_pipeline().fit(features)


def score_users(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "user_id",
        "churned",
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def user_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on every identified user of the log and score them: ``(user_id, churned,
    churn_probability)``."""
    # One row per user, read in every step of the fit: stored once, so the log is read once.
    features = cut_lineage(user_features(listening.read_log(spark, data_dir)))
    return score_users(fit_churn_model(features), features)


def evaluate_churn_model(features: DataFrame, test_fraction: float = 0.3, seed: int = 7) -> dict[str, float]:
    """Fit on a random share of the users and report accuracy and area under the ROC
    curve on the held-out rest."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    train, test = features.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    scored = fit_churn_model(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(scored)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("churned")).cast("double"))).first()[0]
    return {"auc": float(auc), "accuracy": float(accuracy or 0.0), "test_users": float(test.count())}
