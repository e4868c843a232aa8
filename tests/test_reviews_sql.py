"""Review-table jobs against their DuckDB statements, on the sf0.01 and odd tables."""

import pytest

from cepage.plans import reviews
from tests.oracle import assert_matches_sql

CASES = [
    (reviews.scan_reviews, reviews.SCAN_REVIEWS_SQL),
    (reviews.load_review_table, reviews.LOAD_REVIEW_TABLE_SQL),
    (reviews.cast_numeric_columns, reviews.CAST_NUMERIC_COLUMNS_SQL),
    (reviews.class_frequency, reviews.CLASS_FREQUENCY_SQL),
    (reviews.keep_frequent_classes, reviews.KEEP_FREQUENT_CLASSES_SQL),
    (reviews.sort_by_frequency, reviews.SORT_BY_FREQUENCY_SQL),
    (reviews.distinct_classes, reviews.DISTINCT_CLASSES_SQL),
    (reviews.count_classes, reviews.COUNT_CLASSES_SQL),
    (reviews.preview_top_classes, reviews.PREVIEW_TOP_CLASSES_SQL),
    (reviews.drop_unused_columns, reviews.DROP_UNUSED_COLUMNS_SQL),
    (reviews.drop_incomplete_rows, reviews.DROP_INCOMPLETE_ROWS_SQL),
    (reviews.train_test_split, reviews.TRAIN_TEST_SPLIT_SQL),
    (reviews.select_model_input, reviews.SELECT_MODEL_INPUT_SQL),
    (reviews.publish_view, reviews.PUBLISH_VIEW_SQL),
    (reviews.strip_special_chars, reviews.STRIP_SPECIAL_CHARS_SQL),
    (reviews.concat_review_text, reviews.CONCAT_REVIEW_TEXT_SQL),
    (reviews.tokenize_descriptions, reviews.TOKENIZE_DESCRIPTIONS_SQL),
    (reviews.remove_stopwords, reviews.REMOVE_STOPWORDS_SQL),
    (reviews.remove_custom_stopwords, reviews.REMOVE_CUSTOM_STOPWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    source_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source_dir), sql, source_dir)
