"""Classification metrics as DataFrames: accuracy, confusion, weighted scores.

Every figure derives from one confusion aggregate per group (``groupBy``
with map-side combining), so a metrics report costs one pass over the scored
rows however many figures it holds.  The confusion table is small: groups x
classes x classes rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correct(label: str = "label", prediction: str = "prediction"):
    return (F.col(prediction) == F.col(label)).cast("double")


def accuracy(pred: DataFrame, group: list[str], label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """Per group: n, accuracy and error = 1 - accuracy."""
    return (pred.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(correct(label, prediction)).alias("accuracy"))
            .withColumn("error", F.lit(1.0) - F.col("accuracy")))


def overfit_report(pred: DataFrame, group: list[str], split: str = "split", label: str = "label",
                   prediction: str = "prediction", train: str = "train", test: str = "test") -> DataFrame:
    """Per group: train error, test error and their gap (null when a side has no row)."""
    ok = correct(label, prediction)
    return (pred.groupBy(*group)
            .agg((F.lit(1.0) - F.avg(F.when(F.col(split) == train, ok))).alias("train_error"),
                 (F.lit(1.0) - F.avg(F.when(F.col(split) == test, ok))).alias("test_error"))
            .withColumn("gap", F.col("test_error") - F.col("train_error")))


def confusion_matrix(pred: DataFrame, group: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (group, true_index, predicted_index) that occurs, with their count."""
    return (pred.groupBy(*group, F.col(label).cast("int").alias("true_index"),
                         F.col(prediction).cast("int").alias("predicted_index"))
            .agg(F.count(F.lit(1)).alias("count")))


def class_table(confusion: DataFrame, group: list[str]) -> DataFrame:
    """Per (group, class): support, predicted and tp, from the confusion table."""
    truth = (confusion.groupBy(*group, F.col("true_index").alias("class_index"))
             .agg(F.sum("count").alias("support"),
                  F.sum(F.when(F.col("true_index") == F.col("predicted_index"), F.col("count"))
                        .otherwise(F.lit(0))).alias("tp")))
    predicted = (confusion.groupBy(*group, F.col("predicted_index").alias("class_index"))
                 .agg(F.sum("count").alias("predicted")))
    return (truth.join(predicted, [*group, "class_index"], "full")
            .select(*group, "class_index",
                    F.coalesce("support", F.lit(0)).cast("long").alias("support"),
                    F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
                    F.coalesce("tp", F.lit(0)).cast("long").alias("tp")))


def per_class_metrics(confusion: DataFrame, group: list[str]) -> DataFrame:
    """Per class: support, predicted, tp, precision, recall and F1."""
    t = class_table(confusion, group)
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    f1 = (F.when(F.col("recall").isNull(), F.lit(None))
          .when(F.col("precision") + F.col("recall") == 0, F.lit(0.0))
          .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    return (t.withColumn("precision", precision.cast("double"))
            .withColumn("recall", recall.cast("double"))
            .withColumn("f1", f1.cast("double")))


def weighted_metrics(confusion: DataFrame, group: list[str]) -> DataFrame:
    """Per group: class-weighted precision, recall and F1 over the true classes.

    A class's weight is its share of true rows; weighted recall equals accuracy.
    """
    pc = per_class_metrics(confusion, group).where(F.col("support") > 0)
    n = F.sum("support").over(_group_window(group))
    weighted = pc.withColumn("_w", F.col("support") / n)
    return (weighted.groupBy(*group)
            .agg(F.sum(F.col("_w") * F.col("precision")).alias("weighted_precision"),
                 F.sum(F.col("_w") * F.col("recall")).alias("weighted_recall"),
                 F.sum(F.col("_w") * F.col("f1")).alias("weighted_f1")))


def _group_window(group: list[str]):
    from pyspark.sql import Window
    return Window.partitionBy(*group)


def classification_report(pred: DataFrame, group: list[str], label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """n, accuracy and weighted precision, recall and F1 per group, from one confusion pass."""
    conf = confusion_matrix(pred, group, label, prediction)
    totals = (conf.groupBy(*group)
              .agg(F.sum("count").cast("long").alias("n"),
                   (F.sum(F.when(F.col("true_index") == F.col("predicted_index"), F.col("count"))
                          .otherwise(F.lit(0))) / F.sum("count")).alias("accuracy")))
    return totals.join(weighted_metrics(conf, group), group)
