"""Archetype prediction from a video's first-seen metadata.

The inputs are the 13 content features (duration, title, tags, description,
category, channel size, language), which exist from a video's first chart
appearance, so a prediction is available long before its lifecycle is
known. Training uses hand labels, each video's latest, outside a fixed
hold-out chosen by a hash of ``video_id``.

The model is an MLlib pipeline: categorical columns are indexed and one-hot
encoded, heavy-tailed counts are signed-log transformed, missing numbers are
imputed by medians with a missing-flag, everything is standardised, and a
multinomial logistic regression is fitted. A second hash split inside the
training rows compares the regression with always predicting the most common
training label; if the regression is not better there, the constant model is
kept. The held-out rows are never used for fitting or for that choice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (Imputer, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspan.functions.columns import signed_log
from trendspan.operators.labels import ARCHETYPES

CATEGORICAL = ["category_id", "channel_size_bucket", "language"]
LOG_NUMERIC = ["duration_seconds", "title_length", "description_length", "channel_subs"]
NUMERIC = ["is_short", "title_caps_ratio", "title_has_emoji", "title_has_question",
           "tag_count", "mean_tag_length"]
HOLDOUT_PERCENT = 20
VALIDATION_PERCENT = 20


def hash_percent(col: str, salt: int) -> Column:
    """A stable 0..99 bucket of ``col``: the same rows fall in it on every run."""
    return F.pmod(F.xxhash64(F.col(col), F.lit(salt)), F.lit(100))


def held_out(col: str = "video_id") -> Column:
    """True for the fixed hold-out share of videos."""
    return hash_percent(col, 7) < HOLDOUT_PERCENT


def canonical_archetype(label: Column) -> Column:
    """One of the six archetype names, matched after trimming and case folding."""
    folded = F.lower(F.trim(label))
    out = F.lit(None).cast("string")
    for name in reversed(ARCHETYPES):
        out = F.when(folded == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def model_inputs(features: DataFrame) -> DataFrame:
    """Content features as model inputs: text categories, signed-log counts, doubles."""
    return features.select(
        "video_id",
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        *[signed_log(F.col(c).cast("double")).alias(c) for c in LOG_NUMERIC],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC])


def _pipeline(reg: float) -> Pipeline:
    nums = LOG_NUMERIC + NUMERIC
    imputed = [f"{c}_i" for c in nums]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                      outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"),
        Imputer(inputCols=nums, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed + [f"{c}_oh" for c in CATEGORICAL], outputCol="raw",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        StringIndexer(inputCol="archetype", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=reg, elasticNetParam=0.0, maxIter=200),
    ])


@dataclass
class ArchetypeModel:
    """A fitted pipeline, or a constant label when the pipeline did not beat it."""
    pipeline: PipelineModel | None
    constant: str
    validation_accuracy: float
    baseline_accuracy: float

    def predict(self, inputs: DataFrame) -> DataFrame:
        """``(video_id, predicted)`` for every input row."""
        if self.pipeline is None:
            return inputs.select("video_id", F.lit(self.constant).alias("predicted"))
        labels = self.pipeline.stages[5].labels
        scored = self.pipeline.transform(inputs.withColumn("archetype", F.lit(labels[0])))
        names = F.array(*[F.lit(x) for x in labels])
        return scored.select("video_id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"))


def _accuracy(pred: DataFrame, truth: DataFrame) -> float:
    row = pred.join(truth.select("video_id", "archetype"), "video_id").agg(
        F.avg((F.col("predicted") == F.col("archetype")).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)


def fit_archetype_model(inputs: DataFrame, labels: DataFrame, reg: float = 0.01) -> ArchetypeModel:
    """Fit on labelled, not-held-out rows; keep the regression only if it beats the constant.

    ``labels``: ``(video_id, archetype)`` with canonical names.
    """
    train = inputs.join(labels.select("video_id", "archetype"), "video_id").where(~held_out())
    inner_val = hash_percent("video_id", 11) < VALIDATION_PERCENT
    fit_rows, val_rows = train.where(~inner_val), train.where(inner_val)
    counts = train.groupBy("archetype").count().orderBy(F.col("count").desc(), "archetype").first()
    constant = counts["archetype"] if counts else ARCHETYPES[-1]
    n_classes = fit_rows.select("archetype").distinct().count()
    base_val = _accuracy(val_rows.select("video_id", F.lit(constant).alias("predicted")), val_rows)
    if n_classes < 2:
        return ArchetypeModel(None, constant, base_val, base_val)
    trial = ArchetypeModel(_pipeline(reg).fit(fit_rows), constant, 0.0, base_val)
    trial.validation_accuracy = _accuracy(trial.predict(val_rows), val_rows)
    if trial.validation_accuracy <= base_val:
        return ArchetypeModel(None, constant, trial.validation_accuracy, base_val)
    return ArchetypeModel(_pipeline(reg).fit(train), constant, trial.validation_accuracy, base_val)
