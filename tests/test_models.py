"""Laws of the variety classifiers, the ensemble and the streaming counts at sf0.01."""

import time

import pytest
from pyspark.sql import functions as F

from cepage.operators import features
from cepage.operators.models import cross_validate, grid, pipeline
from cepage.plans import features as feature_plans
from cepage.plans import models, scores
from cepage.plans.features import review_features
from cepage.sources.tables import WINE_REVIEWS


def _majority_share(df, label="variety"):
    n = df.count()
    return df.groupBy(label).count().agg(F.max("count")).collect()[0][0] / n


def _check_scores(df, k):
    rows = df.collect()
    assert rows
    for r in rows:
        p = r["probability"]
        assert len(p) == k
        assert min(p) >= 0 and abs(sum(p) - 1) < 1e-9
    acc = sum(r["variety"] == r["predicted_variety"] for r in rows) / len(rows)
    return acc


@pytest.mark.parametrize("job", [models.logistic_regression_model, models.random_forest_model,
                                 models.decision_tree_model])
def test_classifier_laws(spark, sf001, job):
    out = job(spark, sf001)
    acc = _check_scores(out, 10)
    assert acc > _majority_share(out)


def test_naive_bayes_predict_laws(spark, sf001):
    out = models.naive_bayes_predict(spark, sf001)
    rows = out.collect()
    for r in rows[:200]:
        p = r["probability"]
        assert abs(sum(p) - 1) < 1e-9
        assert r["prediction"] == float(p.index(max(p)))
    assert sum(r["variety"] == r["predicted_variety"] for r in rows) / len(rows) > _majority_share(out)


def test_ensemble_laws(spark, sf001):
    out = models.ensemble_variety_classifier(spark, sf001).collect()
    assert out
    assert {r["chosen_model"] for r in out} <= {"logistic_regression", "decision_tree", "random_forest"}
    assert all(1 / 10 - 1e-12 <= r["confidence"] <= 1 + 1e-12 for r in out)


def test_settings_that_act_alike_are_fitted_once(spark):
    rows = [(float(i % 2), i % 3, [float(i % 2) + i % 5 / 10, float(i % 7)], "train") for i in range(60)]
    frame = features.to_vector(spark.createDataFrame(
        rows, "label_index double, fold int, values array<double>, split string"), "values", "pca")
    tuned = models._tune(models.ModelInput(frame, ["a", "b"]), "logistic_regression",
                         {"regParam": [0.0, 0.1], "elasticNetParam": [0.0, 0.3], "maxIter": [5]})
    assert len({models.effective(values) for values in tuned.settings}) == 3
    assert len(tuned.settings) == 4 and tuned.accuracies[0] == tuned.accuracies[1] == 1.0
    assert tuned.best == 0 and tuned.model.stages[-1].getRegParam() == 0.0


def test_model_comparison_agrees_with_the_single_figures(spark, sf0001):
    found = {row["model"]: row for row in scores.compare_models(spark, sf0001).where("split = 'test'").collect()}
    for row in scores.micro_auc(spark, sf0001).collect():
        assert found[row["model"]]["micro_auc"] == pytest.approx(row["micro_auc"], abs=1e-12)
    for row in scores.macro_auc(spark, sf0001).collect():
        assert found[row["model"]]["macro_auc"] == pytest.approx(row["macro_auc"], abs=1e-9)


def write_reviews(spark, tmp_path):
    rows = [(i, "US", f"oak cherry word{i % 7}", str(80 + i % 9), "Red" if i % 2 else "White", "Ohio", 9.0) for i in range(40)]
    made_up = spark.createDataFrame(rows, "review_id long, country string, description string, points string, variety string, "
                                          "province string, price double")
    columns = [F.col(f.name) if f.name in made_up.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in WINE_REVIEWS]
    made_up.select(columns).withColumn("loaded_at", F.timestamp_seconds("review_id")).withColumn(
        "reviewed_at", F.col("loaded_at")).write.parquet(str(tmp_path / "wine_reviews.parquet"))


def test_review_features_are_stored_sparse(spark, tmp_path):
    write_reviews(spark, tmp_path)
    found = review_features(spark, str(tmp_path), threshold=3)
    assert found.count() == 40
    assert spark.read.parquet(*found.inputFiles()).columns == ["review_id", "loaded_at", "variety", "features"]


def test_review_features_are_stored_in_small_files(spark, tmp_path, monkeypatch):
    write_reviews(spark, tmp_path)
    monkeypatch.setattr(feature_plans, "FILE_ROWS", 10)
    assert len(review_features(spark, str(tmp_path), threshold=3).inputFiles()) >= 4


def test_components_of_one_task_stay_small():
    files = (128 << 20) // (4 << 20)  # Spark's usual limit of a task's files, each counted with 4 MB at least
    assert files * feature_plans.FILE_ROWS * feature_plans.PCA_COMPONENTS * 8 < 500e6


def test_cross_validation_caches_no_fold(spark):
    rows = [(float(i % 2), i % 3, [float(i % 2), float(i % 7)]) for i in range(60)]
    frame = features.to_vector(spark.createDataFrame(rows, "label_index double, fold int, values array<double>"), "values", "v")
    pipe, cached = pipeline("decision_tree", "v"), []

    class Watched:
        def fit(self, table, point):
            cached.append(table.storageLevel.useMemory or table.storageLevel.useDisk)
            return pipe.fit(table, point)

    found = cross_validate(Watched(), grid(pipe.getStages()[-1], {"maxDepth": [0, 2]}), frame)
    assert cached == [False] * 7
    assert found.avgMetrics[1] == 1.0 > found.avgMetrics[0] and found.bestModel.stages[-1].getMaxDepth() == 2


def test_cross_validation_leaves_no_shuffle_files_of_earlier_fits(spark):
    rows = [(float(i % 2), i % 3, [float(i % 2), float(i % 7)]) for i in range(60)]
    frame = features.to_vector(spark.createDataFrame(rows, "label_index double, fold int, values array<double>"), "values", "v")
    pipe, disk = pipeline("random_forest", "v", numTrees=3), spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in (disk.getAllFiles().apply(i).getName() for i in range(disk.getAllFiles().size()))
                if name.startswith("shuffle_")}

    before = shuffle_files()
    cross_validate(pipe, grid(pipe.getStages()[-1], {"maxDepth": [1, 2, 3, 4]}), frame)
    time.sleep(3)  # Spark deletes them in the background
    added = shuffle_files() - before
    pipe.fit(frame)
    one_fit = shuffle_files() - before - added
    assert len(added) <= 4 * len(one_fit)
