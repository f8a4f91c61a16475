"""Predictions corrected to what users really gave at each predicted level."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.plans.modelling import final_model_predictions, predict_ratings
from rateflow.plans.output import publish
from rateflow.session import write_table


def calibrate(scored: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with calibrated, the rating to expect at their pred.

    Learns from ``scored`` (rating, pred) the never-decreasing function of pred
    with the least squared error; between learned levels it runs straight, and
    beyond them it is constant.  Equal preds (to six decimals) are summed up
    first, each range of preds is pooled in its own task, and only the ranges'
    levels meet.  Null where pred is null or there is nothing to learn from.
    """
    levels = scored.where("pred is not null and rating is not null").groupBy(F.round("pred", 6).alias("_x"))
    levels = write_table(levels.agg(F.avg("rating").alias("_y"), F.count(F.lit(1)).cast("double").alias("_n")), rows.sparkSession, "levels")
    if levels.isEmpty():
        return rows.withColumn("calibrated", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="_x", labelCol="_y", weightCol="_n", predictionCol="calibrated").fit(levels)
    # The model can't take nulls; they get any level and lose it again.
    told = model.transform(rows.withColumn("_x", F.coalesce("pred", F.lit(0.0))))
    return told.withColumn("calibrated", F.when(F.col("pred").isNotNull(), F.col("calibrated"))).drop("_x")


def calibrated_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final model's predictions beside what users really give at that level; written as a table.

    Learned from the test predictions of the tuning split, so the validation
    ratings it is applied to stay untouched.
    """
    found = calibrate(predict_ratings(spark, base_dir), final_model_predictions(spark, base_dir))
    return publish(write_table(found, spark, "calibrated_predictions"))
