"""Naive Bayes on the shared documents table."""

from pyspark.sql import functions as F

from cepage.plans import documents
from tests.oracle import assert_matches_sql


def test_language_matches_sql(spark, sf001):
    assert_matches_sql(documents.classify_document_language(spark, sf001),
                       documents.CLASSIFY_DOCUMENT_LANGUAGE_SQL, sf001)


def test_language_beats_majority(spark, sf001):
    out = documents.classify_document_language(spark, sf001)
    acc = out.agg(F.avg((F.col("lang") == F.col("predicted_lang")).cast("double"))).collect()[0][0]
    majority = out.groupBy("lang").count().agg(F.max("count")).collect()[0][0] / out.count()
    assert acc > majority


def test_quality_rows_are_labelled_test_documents(spark, sf001):
    out = documents.classify_document_quality(spark, sf001)
    assert out.where(F.col("quality").isNull()).count() == 0
    assert set(r[0] for r in out.select("predicted_quality").distinct().collect()) <= {0, 1}


def test_language_matches_sql_on_odd_rows(spark, odd_dir):
    # The odd tables hold documents without text or language.
    assert_matches_sql(documents.classify_document_language(spark, odd_dir),
                       documents.CLASSIFY_DOCUMENT_LANGUAGE_SQL, odd_dir)
