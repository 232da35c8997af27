"""Click propensity: a logistic model of whether an impression's session ends in a click.

A session holds a request, an impression and a click at most. The label of an impression is
whether its session has a click; features are the impression's placement, app, device,
network, carrier, region and hour, hashed into a sparse vector (no dictionary to collect).
The model is trained on impressions before a time cutoff and scores every impression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["appid", "adspacetype", "client", "devicetype", "networkmannername", "ispname", "provincename", "hour"]
HASH_FEATURES = 1 << 18


def impressions_with_labels(log: DataFrame) -> DataFrame:
    """One row per impression: its features and whether its session has a click."""
    hour = F.regexp_extract(F.col("requestdate"), "^[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2}):", 1)
    shown = log.where("requestmode = 2").select("sessionid", "requestdate", *[F.col(c).cast("string") for c in FEATURES[:-1]],
                                                hour.alias("hour"))
    clicks = log.where("requestmode = 3").select("sessionid").distinct().withColumn("clicked", F.lit(1))
    return shown.join(clicks, "sessionid", "left").withColumn("clicked", F.coalesce("clicked", F.lit(0)))


def _pipeline(reg: float) -> Pipeline:
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=HASH_FEATURES,
                           categoricalCols=FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg,
                            elasticNetParam=0.0, standardization=False)
    return Pipeline(stages=[hasher, lr])


def fill_features(df: DataFrame) -> DataFrame:
    return df.fillna("", subset=FEATURES)


def train(labelled: DataFrame, reg: float = 0.01) -> PipelineModel:
    data = fill_features(labelled).withColumn("label", F.col("clicked").cast("double"))
    return _pipeline(reg).fit(data)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(fill_features(rows))
    return out.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                                         "probability", "prediction")


def auc(scored: DataFrame, label: str = "clicked") -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn(label, F.col(label).cast("double")))


def time_cutoff(rows: DataFrame, train_fraction: float = 0.8) -> str:
    """The event-time text below which ``train_fraction`` of the rows fall (one scalar to the driver)."""
    ts = F.unix_timestamp(F.try_to_timestamp(F.col("requestdate"), F.lit("yyyy-MM-dd HH:mm:ss")))
    q = F.percentile_approx(ts, train_fraction, 10_000)
    return rows.select(F.from_unixtime(q, "yyyy-MM-dd HH:mm:ss").alias("t")).first()["t"]


def click_propensity(log: DataFrame, cutoff: str | None = None, reg: float = 0.01) -> DataFrame:
    """Train on impressions before ``cutoff`` (default: the 80% time quantile) and score all of them.

    Columns: sessionid, requestdate, clicked, split ('train' or 'holdout'), score.
    """
    rows = impressions_with_labels(log)
    cutoff = cutoff or time_cutoff(rows)
    rows = rows.withColumn("split", F.when(F.col("requestdate") < F.lit(cutoff), F.lit("train")).otherwise(
        F.lit("holdout")))
    model = train(rows.where(F.col("split") == "train"), reg)
    return score(model, rows).select("sessionid", "requestdate", "clicked", "split", "score")
