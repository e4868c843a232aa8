"""Name the variety of reviews that land without one, with a saved classifier.

The classifier is fitted once and saved with all its feature stages.  Landed
reviews are read as a stream and scored with the model as loaded back.  Spark's
file sink records which files each batch wrote, and the stream's checkpoint which
input it had read, so a restarted job neither loses nor repeats a review.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepage.operators import classes, models
from cepage.plans.models import fit_review_classifier, reviews_by_role
from cepage.plans.reviews import LABEL, REVIEWS
from cepage.session import checkpoint_dir, path_exists
from cepage.streaming.counts import table_stream


def save_classifier(spark: SparkSession, source_dir: str, path: str,
                    threshold: float = classes.CLASS_THRESHOLD) -> None:
    """Fit the variety classifier and save it under ``path``; its list of labels is written last."""
    fitted = fit_review_classifier(spark, source_dir, threshold)
    fitted.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(fitted.labels,)], "labels array<string>").coalesce(1).write.parquet(f"{path}/labels")


def label_stream(spark: SparkSession, reviews: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score what has landed since the last run, add it to ``output``, and return all of ``output``."""
    model = PipelineModel.load(f"{model_path}/model")
    labels = spark.read.parquet(f"{model_path}/labels").first().labels
    waiting = reviews_by_role(reviews.where(F.col(LABEL).isNull()), labelled=False)
    scored = models.score(model, waiting, labels).select(
        "review_id", "loaded_at", F.col("predicted_label").alias("predicted_variety"), "probability")
    (scored.writeStream.format("parquet").option("path", f"{output}/reviews")
     .option("checkpointLocation", f"{output}/progress").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(scored.schema).parquet(f"{output}/reviews")


def label_incoming_reviews(spark: SparkSession, source_dir: str, path: str | None = None,
                           threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """One row per landed review without a variety, with the predicted one.

    ``path`` holds the model and the results.  Pass the same one each time to keep
    the model and to score only what is new.
    """
    path = path or f"{checkpoint_dir(spark)}/labels/{uuid.uuid4().hex}"
    if not path_exists(spark, f"{path}/labels/_SUCCESS"):
        save_classifier(spark, source_dir, path, threshold)
    return label_stream(spark, table_stream(spark, source_dir, REVIEWS), path, path)
