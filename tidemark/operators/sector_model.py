"""Predicting a missing company sector from its business summary.

A Spark ML pipeline (tokenize, drop stop words, hashed term frequencies,
IDF, multinomial naive Bayes) is trained on companies whose sector
is known and applied to those whose latest profile has a summary but no
sector.  Sector labels are normalised (trimmed, case-folded) before
training, so ``"TECHNOLOGY "`` and ``"Technology"`` are one class; the
prediction is reported in the label's most common original spelling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

LABEL_KEY = "_label_key"


def label_key(sector) -> "F.Column":
    return F.lower(F.trim(sector))


def training_rows(profiles: DataFrame) -> DataFrame:
    """One row per company with a known sector and a summary: its latest such profile."""
    known = profiles.where(F.col("sector").isNotNull() & F.col("longBusinessSummary").isNotNull())
    w = Window.partitionBy("symbol").orderBy(F.col("snapshot_date").desc(), F.col("ingested_at").desc())
    latest = known.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return latest.select("symbol", F.col("longBusinessSummary").alias("text"), label_key(F.col("sector")).alias(LABEL_KEY))


def spellings(profiles: DataFrame) -> DataFrame:
    """The most common original spelling of each normalised sector."""
    s = profiles.where(F.col("sector").isNotNull()).groupBy(label_key(F.col("sector")).alias(LABEL_KEY), "sector").count()
    w = Window.partitionBy(LABEL_KEY).orderBy(F.col("count").desc(), F.col("sector"))
    return s.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(LABEL_KEY, F.col("sector").alias("spelling"))


def pipeline(num_features: int = 1 << 16, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def train(train_rows: DataFrame, **params) -> tuple[PipelineModel, list[str]]:
    """Fits the pipeline; returns the model and its class labels (normalised sectors)."""
    indexer = StringIndexer(inputCol=LABEL_KEY, outputCol="label", handleInvalid="skip").fit(train_rows)
    model = pipeline(**params).fit(indexer.transform(train_rows))
    return model, list(indexer.labelsArray[0])


def predict(trained: tuple[PipelineModel, list[str]], rows: DataFrame) -> DataFrame:
    """Adds ``predicted_key`` and ``confidence`` (the winning class probability)."""
    model, labels = trained
    scored = model.transform(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted_key", labels=labels)
    return back.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array(F.col("probability")))
    )


def holdout_accuracy(profiles: DataFrame, test_share: float = 0.2, seed: int = 7, **params) -> DataFrame:
    """Accuracy on companies held out by a hash of their symbol (stable across runs); NULL with none to learn from."""
    rows = training_rows(profiles)
    bucket = F.pmod(F.xxhash64(F.col("symbol"), F.lit(seed)), F.lit(1000))
    held = bucket < int(test_share * 1000)
    if rows.where(~held).isEmpty():
        return rows.where(held).agg(F.count(F.lit(1)).alias("held_out"), F.avg(F.lit(None).cast("double")).alias("accuracy"))
    model = train(rows.where(~held), **params)
    scored = predict(model, rows.where(held))
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("predicted_key") == F.col(LABEL_KEY)).cast("double")).alias("accuracy"),
    )


def predict_missing(profiles: DataFrame, **params) -> DataFrame:
    """Sector predictions for companies whose latest profile has a summary but no sector; NULL with none to learn from."""
    w = Window.partitionBy("symbol").orderBy(F.col("snapshot_date").desc(), F.col("ingested_at").desc())
    latest = profiles.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    todo = latest.where(F.col("sector").isNull() & F.col("longBusinessSummary").isNotNull()).select(
        "symbol", "snapshot_date", F.col("longBusinessSummary").alias("text")
    )
    known = training_rows(profiles)
    if known.isEmpty():
        return todo.select("symbol", "snapshot_date", F.lit(None).cast("string").alias("predicted_sector"), F.lit(None).cast("double").alias("confidence"))
    scored = predict(train(known, **params), todo)
    named = scored.join(spellings(profiles), scored["predicted_key"] == F.col(LABEL_KEY), "left")
    return named.select(
        "symbol", "snapshot_date", F.col("spelling").alias("predicted_sector"), "confidence",
    )
