"""Score-evaluation jobs against their DuckDB statements."""

import pytest

from cepage.plans import scores
from tests.oracle import assert_matches_sql

CASES = [
    (scores.decode_label, scores.DECODE_LABEL_SQL),
    (scores.probability_array, scores.PROBABILITY_ARRAY_SQL),
    (scores.accuracy_by_model, scores.ACCURACY_BY_MODEL_SQL),
    (scores.overfit_report, scores.OVERFIT_REPORT_SQL),
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.weighted_metrics, scores.WEIGHTED_METRICS_SQL),
    (scores.per_class_metrics, scores.PER_CLASS_METRICS_SQL),
    (scores.one_vs_rest_scores, scores.ONE_VS_REST_SCORES_SQL),
    (scores.roc_curve, scores.ROC_CURVE_SQL),
    (scores.roc_auc, scores.ROC_AUC_SQL),
    (scores.micro_roc_curve, scores.MICRO_ROC_CURVE_SQL),
    (scores.micro_auc, scores.MICRO_AUC_SQL),
    (scores.max_confidence_ensemble, scores.MAX_CONFIDENCE_ENSEMBLE_SQL),
    (scores.ensemble_vs_members, scores.ENSEMBLE_VS_MEMBERS_SQL),
    (scores.validate_scores, scores.VALIDATE_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    source_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source_dir), sql, source_dir)
