"""Jobs over stored classifier scores: metrics, ROC curves, ensemble, checks.

``variety_scores`` holds one row per (review, classifier) with the class
probabilities, the predicted index and the true index.  Records re-written
after a restart are exact copies and count once.  Rows with an unknown true
index are left out of the metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepage.functions.text import clean_tokens
from cepage.operators import ensemble, metrics, roc
from cepage.session import store
from cepage.sources import read_table

GROUP = ["model", "split"]
ENSEMBLE_MEMBERS = ["logistic_regression", "decision_tree", "random_forest"]


def distinct_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each score record once (copies share a score_id and are identical)."""
    return read_table(spark, source_dir, "variety_scores").dropDuplicates(["score_id"])


def labelled_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_scores(spark, source_dir).where(F.col("variety_index").isNotNull())


SQL_SCORES = "(SELECT DISTINCT ON (score_id) * FROM variety_scores)"
SQL_LABELLED = f"(SELECT * FROM {SQL_SCORES} WHERE variety_index IS NOT NULL)"


def decode_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted and true class indices as variety names."""
    classes = read_table(spark, source_dir, "score_classes")
    pred_names = classes.select(F.col("class_index").cast("double").alias("prediction"),
                                F.col("variety").alias("predicted_variety"))
    true_names = classes.select(F.col("class_index").cast("double").alias("variety_index"), "variety")
    s = distinct_scores(spark, source_dir)
    return (s.join(pred_names, "prediction", "left").join(true_names, "variety_index", "left")
            .select("score_id", "model", "predicted_variety", "variety"))


DECODE_LABEL_SQL = f"""
SELECT s.score_id, s.model, p.variety AS predicted_variety, t.variety AS variety
FROM {SQL_SCORES} s LEFT JOIN score_classes p ON s.prediction = p.class_index
LEFT JOIN score_classes t ON s.variety_index = t.class_index"""


def probability_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class probabilities as a plain array with its length and top value."""
    return distinct_scores(spark, source_dir).select(
        "score_id", "probability", F.size("probability").cast("int").alias("n_classes"),
        F.array_max("probability").alias("top_probability"))


PROBABILITY_ARRAY_SQL = f"""
SELECT score_id, probability, len(probability)::INTEGER AS n_classes, list_max(probability) AS top_probability
FROM {SQL_SCORES}"""


def accuracy_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """n, accuracy and error per (model, split)."""
    return metrics.accuracy(labelled_scores(spark, source_dir), GROUP, "variety_index")


ACCURACY_BY_MODEL_SQL = f"""
SELECT model, split, count(*)::BIGINT AS n, avg((prediction = variety_index)::DOUBLE) AS accuracy,
       1 - avg((prediction = variety_index)::DOUBLE) AS error
FROM {SQL_LABELLED} GROUP BY model, split"""


def overfit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train error, test error and gap per model."""
    return metrics.overfit_report(labelled_scores(spark, source_dir), ["model"], label="variety_index")


OVERFIT_REPORT_SQL = f"""
SELECT model, train_error, test_error, test_error - train_error AS gap FROM (
  SELECT model,
         1 - avg(CASE WHEN split = 'train' THEN (prediction = variety_index)::DOUBLE END) AS train_error,
         1 - avg(CASE WHEN split = 'test' THEN (prediction = variety_index)::DOUBLE END) AS test_error
  FROM {SQL_LABELLED} GROUP BY model)"""


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per (model, split, true index, predicted index)."""
    return metrics.confusion_matrix(labelled_scores(spark, source_dir), GROUP, "variety_index")


CONFUSION_MATRIX_SQL = f"""
SELECT model, split, variety_index::INTEGER AS true_index, prediction::INTEGER AS predicted_index,
       count(*)::BIGINT AS count
FROM {SQL_LABELLED} GROUP BY ALL"""


def weighted_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-weighted precision, recall and F1 per (model, split)."""
    return metrics.weighted_metrics(confusion_matrix(spark, source_dir), GROUP)


SQL_CLASS_STATS = f"""
  conf AS ({CONFUSION_MATRIX_SQL}),
  truth AS (SELECT model, split, true_index AS class_index, sum(count) AS support,
                   sum(CASE WHEN true_index = predicted_index THEN count ELSE 0 END) AS tp
            FROM conf GROUP BY ALL),
  predicted AS (SELECT model, split, predicted_index AS class_index, sum(count) AS predicted
                FROM conf GROUP BY ALL),
  stats AS (
    SELECT model, split, class_index, coalesce(support, 0)::BIGINT AS support,
           coalesce(predicted, 0)::BIGINT AS predicted, coalesce(tp, 0)::BIGINT AS tp
    FROM truth FULL JOIN predicted USING (model, split, class_index)),
  pc AS (
    SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
              CASE WHEN support > 0 THEN tp / support END AS recall
    FROM stats),
  pcf AS (
    SELECT *, CASE WHEN recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
                   ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM pc)"""

WEIGHTED_METRICS_SQL = f"""
WITH {SQL_CLASS_STATS}
SELECT model, split,
       sum(support * precision) / sum(support) AS weighted_precision,
       sum(support * recall) / sum(support) AS weighted_recall,
       sum(support * f1) / sum(support) AS weighted_f1
FROM pcf WHERE support > 0 GROUP BY model, split"""


def per_class_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support, predicted, tp, precision, recall and F1 per (model, split, class)."""
    pc = metrics.per_class_metrics(confusion_matrix(spark, source_dir), GROUP)
    names = read_table(spark, source_dir, "score_classes")
    return (pc.join(names, "class_index", "left")
            .select(*GROUP, "class_index", "variety", "support", "predicted", "tp", "precision", "recall", "f1"))


PER_CLASS_METRICS_SQL = f"""
WITH {SQL_CLASS_STATS}
SELECT model, split, class_index::INTEGER AS class_index, c.variety, support, predicted, tp,
       precision, recall, f1
FROM pcf LEFT JOIN score_classes c USING (class_index)"""


def _pairs(spark: SparkSession, source_dir: str, split: str | None = "test") -> DataFrame:
    s = labelled_scores(spark, source_dir)
    if split is not None:
        s = s.where(F.col("split") == split)
    return roc.one_vs_rest(s, "probability", "variety_index", keep=["score_id", "model", "split"])


def one_vs_rest_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """(score, class) pairs with the class score and a one-hot true label."""
    return _pairs(spark, source_dir, None).select("score_id", "model", "split", "class_index", "score",
                                                   "is_positive")


SQL_PAIRS_ALL = f"""(
  SELECT score_id, model, split, (i - 1)::INTEGER AS class_index, probability[i] AS score,
         coalesce((i - 1) = variety_index, false) AS is_positive
  FROM (SELECT *, generate_subscripts(probability, 1) AS i FROM {SQL_LABELLED}))"""
SQL_PAIRS_TEST = f"(SELECT * FROM {SQL_PAIRS_ALL} WHERE split = 'test')"

ONE_VS_REST_SCORES_SQL = f"SELECT * FROM {SQL_PAIRS_ALL}"


def roc_curve(spark: SparkSession, source_dir: str, split: str = "test") -> DataFrame:
    """Per (model, class): ROC points on the chosen split."""
    return roc.roc_points(_pairs(spark, source_dir, split), ["model", "class_index"]).select(
        "model", "class_index", "point", "threshold", "fpr", "tpr")


def _sql_curve(keys: str) -> str:
    return f"""
WITH counts AS (
  SELECT {keys}, score, sum(is_positive::BIGINT) AS pos, sum((NOT is_positive)::BIGINT) AS neg
  FROM {SQL_PAIRS_TEST} GROUP BY ALL),
scan AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER k AS p, sum(neg) OVER k AS n,
         lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg,
         row_number() OVER w AS rn
  FROM counts
  WINDOW w AS (PARTITION BY {keys} ORDER BY score DESC ROWS UNBOUNDED PRECEDING),
         k AS (PARTITION BY {keys})),
kept AS (
  SELECT * FROM scan WHERE p > 0 AND n > 0
    AND (rn = 1 OR next_pos IS NULL OR pos <> next_pos OR neg <> next_neg))
SELECT {keys}, (row_number() OVER (PARTITION BY {keys} ORDER BY score DESC))::INTEGER AS point,
       score AS threshold, cum_neg / n AS fpr, cum_pos / p AS tpr FROM kept
UNION ALL
SELECT DISTINCT {keys}, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM kept"""


ROC_CURVE_SQL = _sql_curve("model, class_index")


def roc_auc(spark: SparkSession, source_dir: str, split: str = "test") -> DataFrame:
    """Per (model, class): positives, negatives and exact ROC area on the split."""
    pairs = _pairs(spark, source_dir, split)
    all_keys = pairs.select("model", "class_index").distinct()
    return roc.roc_auc(pairs, ["model", "class_index"], all_keys)


def _sql_auc(keys: str, extra: str = "") -> str:
    return f"""
WITH counts AS (
  SELECT {keys}, score, sum(is_positive::BIGINT) AS pos, sum((NOT is_positive)::BIGINT) AS neg
  FROM {SQL_PAIRS_TEST} GROUP BY ALL),
scan AS (
  SELECT *, sum(pos) OVER (PARTITION BY {keys} ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos
  FROM counts)
SELECT {keys}, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS {extra or 'auc'}
FROM scan GROUP BY {keys}"""


ROC_AUC_SQL = _sql_auc("model, class_index")


def micro_roc_curve(spark: SparkSession, source_dir: str, split: str = "test") -> DataFrame:
    """Per model: the ROC curve of all (row, class) pairs pooled."""
    return roc.roc_points(_pairs(spark, source_dir, split), ["model"]).select(
        "model", "point", "threshold", "fpr", "tpr")


MICRO_ROC_CURVE_SQL = _sql_curve("model")


def micro_auc(spark: SparkSession, source_dir: str, split: str = "test") -> DataFrame:
    """Per model: area under the pooled ROC curve."""
    return roc.roc_auc(_pairs(spark, source_dir, split), ["model"]).select(
        "model", F.col("auc").alias("micro_auc"))


MICRO_AUC_SQL = f"SELECT model, micro_auc FROM ({_sql_auc('model', 'micro_auc')})"


def _macro_curve(pairs: DataFrame, group: list[str]) -> DataFrame:
    return roc.macro_points(roc.class_curves(pairs, [*group, "class_index"]), group)


def macro_roc_curve(spark: SparkSession, source_dir: str, split: str = "test") -> DataFrame:
    """Per model: class curves interpolated on the union of their FPRs and averaged."""
    return _macro_curve(_pairs(spark, source_dir, split), ["model"]).select("model", "point", "fpr", "mean_tpr")


def macro_auc(spark: SparkSession, source_dir: str, split: str = "test") -> DataFrame:
    """Per model: trapezoid area under the macro-averaged curve."""
    pairs = _pairs(spark, source_dir, split)
    curve = _macro_curve(pairs, ["model"])
    area = roc.trapezoid_area(curve, ["model"], "fpr", "mean_tpr", "macro_auc")
    models = pairs.select("model").distinct()
    return models.join(area, "model", "left")


def roc_chart_data(spark: SparkSession, source_dir: str, split: str = "test") -> DataFrame:
    """Every class curve, the micro and the macro curve with their areas, as one table."""
    keys = ["model", "class_index"]
    pairs = store(roc.score_counts(_pairs(spark, source_dir, split), keys))
    class_curves = store(roc.roc_points(pairs, keys))
    class_auc = roc.roc_auc(pairs, keys)
    classes = (class_curves.join(class_auc.select(*keys, "auc"), keys)
               .select("model", F.col("class_index").cast("string").alias("curve"), "point", "fpr", "tpr", "auc"))
    micro = (roc.roc_points(pairs, ["model"]).join(roc.roc_auc(pairs, ["model"]).select("model", "auc"), "model")
             .select("model", F.lit("micro").alias("curve"), "point", "fpr", "tpr", "auc"))
    macro_curve = roc.macro_points(class_curves, ["model"])
    macro_area = roc.trapezoid_area(macro_curve, ["model"], "fpr", "mean_tpr", "auc")
    macro = (macro_curve.join(macro_area, "model")
             .select("model", F.lit("macro").alias("curve"), "point", "fpr", F.col("mean_tpr").alias("tpr"), "auc"))
    return classes.unionByName(micro).unionByName(macro)


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of all figures per (model, split)."""
    s = labelled_scores(spark, source_dir)
    report = metrics.classification_report(s, GROUP, "variety_index")
    pairs = store(roc.score_counts(_pairs(spark, source_dir, None), [*GROUP, "class_index"]))
    micro = roc.roc_auc(pairs, GROUP).select(*GROUP, F.col("auc").alias("micro_auc"))
    curve = _macro_curve(pairs, GROUP)
    macro = roc.trapezoid_area(curve, GROUP, "fpr", "mean_tpr", "macro_auc")
    return (report.join(micro, GROUP, "left").join(macro, GROUP, "left")
            .select(*GROUP, "n", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
                    "micro_auc", "macro_auc"))


def binned_roc_auc(spark: SparkSession, source_dir: str, split: str = "test") -> DataFrame:
    """Per (model, class): ROC area from a histogram of scores; see ``roc.score_bin``.

    The number of bins is bounded whatever the row count.
    """
    binned = _pairs(spark, source_dir, split).withColumn("score", roc.score_bin(F.col("score")))
    out = roc.roc_auc(binned, ["model", "class_index"])
    return out.where((F.col("positives") > 0) & (F.col("negatives") > 0))


def roc_curve_by_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC points and area per model, split and class, to set train beside test."""
    keys = [*GROUP, "class_index"]
    counts = store(roc.score_counts(_pairs(spark, source_dir, None), keys))
    areas = roc.roc_auc(counts, keys).select(*keys, "auc")
    return roc.roc_points(counts, keys).join(areas, keys).select(*keys, "point", "threshold", "fpr", "tpr", "auc")


def confidence_calibration(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """Per model, split and bin of confidence: how confident the model is, and how often it is right."""
    confidence = F.array_max("probability")
    place = sum((confidence >= F.lit(i / bins)).cast("int") for i in range(1, bins))
    return (labelled_scores(spark, source_dir).groupBy(*GROUP, place.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(confidence).alias("mean_confidence"),
                 F.avg(metrics.correct("variety_index")).alias("accuracy")))


CONFIDENCE_CALIBRATION_SQL = f"""
SELECT model, split, len(list_filter(range(1, 10), lambda i: list_max(probability) >= i / 10.0::DOUBLE))::INTEGER AS bin,
       count(*)::BIGINT AS n, avg(list_max(probability)) AS mean_confidence,
       avg((prediction = variety_index)::DOUBLE) AS accuracy
FROM {SQL_LABELLED} GROUP BY ALL"""


def latest_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review's description as it landed last, even if null."""
    reviews = read_table(spark, source_dir, "wine_reviews")
    last = F.max_by(F.struct("description"), "loaded_at")
    return reviews.groupBy("review_id").agg(last.alias("last")).select("review_id", "last.description")


def review_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored prediction beside its review's text and the names of both classes."""
    names = read_table(spark, source_dir, "score_classes")
    true_names = names.select(F.col("class_index").cast("double").alias("variety_index"), "variety")
    predicted = names.select(F.col("class_index").cast("double").alias("prediction"),
                             F.col("variety").alias("predicted_variety"))
    return (distinct_scores(spark, source_dir).join(latest_descriptions(spark, source_dir), "review_id", "left")
            .join(true_names, "variety_index", "left").join(predicted, "prediction", "left")
            .select("score_id", "review_id", "model", "split", "description", "variety", "variety_index", "probability",
                    "prediction", "predicted_variety"))


REVIEW_PREDICTIONS_SQL = f"""
SELECT score_id, s.review_id, model, split, r.description, t.variety, variety_index, probability, prediction,
       p.variety AS predicted_variety
FROM {SQL_SCORES} s
LEFT JOIN (SELECT DISTINCT ON (review_id) review_id, description FROM wine_reviews ORDER BY review_id, loaded_at DESC) r
  ON s.review_id = r.review_id
LEFT JOIN score_classes t ON s.variety_index = t.class_index
LEFT JOIN score_classes p ON s.prediction = p.class_index"""


def accuracy_on_copied_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test accuracy per model on reviews whose words it had seen in training, and on the others."""
    tokens = clean_tokens(F.col("description"))
    words = latest_descriptions(spark, source_dir).select(
        "review_id", F.when(F.size(tokens) > 0, F.sha2(F.array_join(tokens, " "), 256)).alias("words"))
    scored = store(labelled_scores(spark, source_dir).select("model", "split", "review_id", metrics.correct("variety_index").alias("right"))
                   .join(words, "review_id", "left"))
    seen = scored.where("split = 'train' and words is not null").select("model", "words", F.lit(True).alias("copied")).distinct()
    return (scored.where("split = 'test'").join(seen, ["model", "words"], "left")
            .groupBy("model", F.coalesce("copied", F.lit(False)).alias("copied"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("right").alias("accuracy")))


def compare_model_pairs(spark: SparkSession, source_dir: str, split: str = "test") -> DataFrame:
    """For every two models: on how many reviews both, one or neither is right."""
    last = F.max_by(F.struct("prediction", metrics.correct("variety_index").alias("right")),
                    F.struct("scored_at", -F.col("score_id")))
    answers = (labelled_scores(spark, source_dir).where(F.col("split") == split)
               .groupBy("review_id", "model").agg(last.alias("last")).select("review_id", "model", "last.*"))
    a, b = answers.alias("a"), answers.alias("b")
    right_a, right_b = F.col("a.right") == 1, F.col("b.right") == 1

    def count(condition, name: str):
        return F.count_if(condition).alias(name)

    counts = (a.join(b, (F.col("a.review_id") == F.col("b.review_id")) & (F.col("a.model") < F.col("b.model")))
              .groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"))
              .agg(F.count(F.lit(1)).alias("n"), count(right_a & right_b, "both_right"), count(right_a & ~right_b, "only_a"),
                   count(~right_a & right_b, "only_b"), count(~right_a & ~right_b, "both_wrong"),
                   count(~right_a & ~right_b & (F.col("a.prediction") == F.col("b.prediction")), "same_wrong")))
    apart = F.col("only_a") + F.col("only_b")
    return counts.withColumn("chi_square", F.when(apart > 0, F.pow(F.col("only_a") - F.col("only_b"), 2) / apart))


COMPARE_MODEL_PAIRS_SQL = f"""
WITH answers AS (
  SELECT DISTINCT ON (review_id, model) review_id, model, prediction, prediction = variety_index AS correct
  FROM {SQL_LABELLED} WHERE split = 'test' ORDER BY review_id, model, scored_at DESC, score_id),
counts AS (
  SELECT a.model AS model_a, b.model AS model_b, count(*)::BIGINT AS n,
         count_if(a.correct AND b.correct)::BIGINT AS both_right, count_if(a.correct AND NOT b.correct)::BIGINT AS only_a,
         count_if(NOT a.correct AND b.correct)::BIGINT AS only_b,
         count_if(NOT a.correct AND NOT b.correct)::BIGINT AS both_wrong,
         count_if(NOT a.correct AND NOT b.correct AND a.prediction = b.prediction)::BIGINT AS same_wrong
  FROM answers a JOIN answers b ON a.review_id = b.review_id AND a.model < b.model GROUP BY ALL)
SELECT *, CASE WHEN only_a + only_b > 0 THEN pow(only_a - only_b, 2) / (only_a + only_b) END AS chi_square FROM counts"""


def max_confidence_ensemble(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review: the answer of the most confident of the three ensemble members."""
    s = distinct_scores(spark, source_dir)
    best = ensemble.max_confidence(s, "review_id", "model", ENSEMBLE_MEMBERS, tie_key="score_id",
                                   carry=["split", "prediction", "variety_index"])
    return best.select("review_id", "split", "model", "confidence", "prediction", "variety_index")


SQL_ENSEMBLE = f"""
SELECT review_id, split, model, list_max(probability) AS confidence, prediction, variety_index
FROM {SQL_SCORES}
WHERE model IN ('logistic_regression', 'decision_tree', 'random_forest')
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY list_max(probability) DESC,
  CASE model WHEN 'logistic_regression' THEN 0 WHEN 'decision_tree' THEN 1 ELSE 2 END, score_id) = 1"""
MAX_CONFIDENCE_ENSEMBLE_SQL = SQL_ENSEMBLE


def ensemble_vs_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test accuracy of the ensemble beside each member."""
    ens = (max_confidence_ensemble(spark, source_dir)
           .where((F.col("split") == "test") & F.col("variety_index").isNotNull())
           .agg(F.count(F.lit(1)).alias("n"), F.avg(metrics.correct("variety_index")).alias("accuracy"))
           .select(F.lit("ensemble").alias("model"), "n", "accuracy"))
    members = (labelled_scores(spark, source_dir)
               .where((F.col("split") == "test") & F.col("model").isin(ENSEMBLE_MEMBERS))
               .groupBy("model")
               .agg(F.count(F.lit(1)).alias("n"), F.avg(metrics.correct("variety_index")).alias("accuracy")))
    return ens.unionByName(members)


ENSEMBLE_VS_MEMBERS_SQL = f"""
SELECT 'ensemble' AS model, count(*)::BIGINT AS n, avg((prediction = variety_index)::DOUBLE) AS accuracy
FROM ({SQL_ENSEMBLE}) WHERE split = 'test' AND variety_index IS NOT NULL
UNION ALL
SELECT model, count(*)::BIGINT, avg((prediction = variety_index)::DOUBLE)
FROM {SQL_LABELLED} WHERE split = 'test'
  AND model IN ('logistic_regression', 'decision_tree', 'random_forest') GROUP BY model"""


VALIDATION_CHECKS = ("length", "range", "sum", "argmax", "label", "conflict")


def validate_scores(spark: SparkSession, source_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Score records that break a rule, with the first rule broken."""
    raw = read_table(spark, source_dir, "variety_scores")
    classes = read_table(spark, source_dir, "score_classes")
    n_classes = classes.count()  # a scalar: the size of the fixed class list
    known = classes.select(F.col("class_index").cast("double").alias("variety_index"), F.lit(True).alias("_known"))
    p = F.col("probability")
    versions = raw.dropDuplicates().join(known, "variety_index", "left")
    first_fail = (
        F.when((F.size(p) != n_classes) | F.exists(p, lambda x: x.isNull()), F.lit(0))
        .when(F.exists(p, lambda x: (x < 0) | (x > 1)), F.lit(1))
        .when(F.abs(F.aggregate(p, F.lit(0.0), lambda a, x: a + x) - 1) > tolerance, F.lit(2))
        .when(F.col("prediction") != (F.array_position(p, F.array_max(p)) - 1).cast("double"), F.lit(3))
        .when(F.col("variety_index").isNotNull() & F.col("_known").isNull(), F.lit(4)))
    per_id = (versions.groupBy("score_id")
              .agg(F.min("model").alias("model"), F.min(first_fail).alias("_fail"),
                   F.count(F.lit(1)).alias("_versions")))
    code = F.when(F.col("_fail").isNotNull(), F.col("_fail")).when(F.col("_versions") > 1, F.lit(5))
    names = F.element_at(F.array(*[F.lit(c) for c in VALIDATION_CHECKS]), code + 1)
    return per_id.where(code.isNotNull()).select("score_id", "model", names.alias("reason"))


VALIDATE_SCORES_SQL = """
WITH versions AS (SELECT DISTINCT * FROM variety_scores),
n AS (SELECT count(*) AS k FROM score_classes),
checked AS (
  SELECT v.score_id, v.model,
    CASE WHEN len(v.probability) <> (SELECT k FROM n) OR list_count(v.probability) <> len(v.probability) THEN 0
         WHEN len(list_filter(v.probability, lambda x: x < 0 OR x > 1)) > 0 THEN 1
         WHEN abs(list_sum(v.probability) - 1) > 1e-6 THEN 2
         WHEN v.prediction <> list_position(v.probability, list_max(v.probability)) - 1 THEN 3
         WHEN v.variety_index IS NOT NULL AND c.class_index IS NULL THEN 4 END AS fail
  FROM versions v LEFT JOIN score_classes c ON v.variety_index = c.class_index),
per_id AS (SELECT score_id, min(model) AS model, min(fail) AS fail, count(*) AS versions
           FROM checked GROUP BY score_id)
SELECT score_id, model,
       ['length', 'range', 'sum', 'argmax', 'label', 'conflict'][coalesce(fail, CASE WHEN versions > 1 THEN 5 END) + 1]
         AS reason
FROM per_id WHERE fail IS NOT NULL OR versions > 1"""
