"""Row ids and category indexes of the review jobs."""

from collections import Counter

import pytest

from cepage.plans import features, reviews
from tests.oracle import assert_matches_sql


def test_row_ids_are_unique_and_keep_all_rows(spark, odd_dir):
    found = reviews.add_row_id(spark, odd_dir).collect()
    assert len({row.id for row in found}) == len(found)
    assert all(row.id >= 0 for row in found)
    landed = reviews.scan_reviews(spark, odd_dir).select("review_id", "loaded_at", "variety").collect()
    assert Counter(tuple(row)[:3] for row in found) == Counter(tuple(row) for row in landed)


@pytest.mark.parametrize("job,sql", [(features.index_country, features.INDEX_COUNTRY_SQL),
                                     (features.index_label, features.INDEX_LABEL_SQL)])
def test_indexes_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)
