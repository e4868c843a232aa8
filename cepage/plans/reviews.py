"""Jobs over the landed review table: loading, class filters, cleaning, text.

Each job is a function of ``(spark, source_dir)`` returning a DataFrame.
Where a job's result can be stated in SQL, a DuckDB statement over the same
tables (registered as views under their table names) sits beside it as a
``*_SQL`` constant; the tests compare the two.

Class filters keep varieties with more rows than a fixed threshold; pass
``threshold=3000`` for the classic setup on a full review table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepage.functions import text as textfn
from cepage.functions.stopwords import DEFAULT_ENGLISH_STOP_WORDS, sql_string_list
from cepage.operators import classes, rows, text
from cepage.sources import read_table

REVIEWS = "wine_reviews"
LABEL = "variety"
TEXT = "description"

# SQL fragments shared by the statements below (DuckDB dialect).
SQL_STRIPPED = "regexp_replace({c}, '[^A-Za-z0-9 \\t\\n\\v\\f\\r]+', '', 'g')"
SQL_TOKENS = ("list_filter(regexp_split_to_array(lower(" + SQL_STRIPPED + "), '[ \\t\\n\\v\\f\\r]'), "
              "lambda x: x <> '')")
SQL_STOP_LIST = "[" + sql_string_list(DEFAULT_ENGLISH_STOP_WORDS) + "]"
SQL_FILTERED = "list_filter(" + SQL_TOKENS + ", lambda x: NOT list_contains(" + SQL_STOP_LIST + ", lower(x)))"
SQL_KEPT_CLASSES = f"""
    SELECT variety, count(*) AS frequency FROM wine_reviews
    WHERE variety IS NOT NULL GROUP BY variety
    HAVING count(*) > {classes.CLASS_THRESHOLD}"""


def _reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, REVIEWS)


def scan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row and column of the review table as landed."""
    return _reviews(spark, source_dir)


SCAN_REVIEWS_SQL = "SELECT * FROM wine_reviews"


def load_review_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review table with points and price typed as int and a flag for unreadable points."""
    df = _reviews(spark, source_dir)
    typed = rows.cast_columns(df.withColumn("_raw_points", F.col("points")))
    return (typed.withColumn("bad_points", F.col("_raw_points").isNotNull() & F.col("points").isNull())
            .drop("_raw_points"))


SQL_POINTS = ("TRY_CAST(regexp_extract(points, '^[ \\t\\n\\v\\f\\r]*([+-]?[0-9]+)[ \\t\\n\\v\\f\\r]*$', 1) "
              "AS INTEGER)")
SQL_PRICE = ("CASE WHEN NOT isnan(price) AND price > -2147483649.0 AND price < 2147483648.0 "
             "THEN CAST(trunc(price) AS INTEGER) END")
LOAD_REVIEW_TABLE_SQL = f"""
SELECT review_id, country, description, designation, {SQL_POINTS} AS points, {SQL_PRICE} AS price,
       province, region_1, region_2, taster_name, taster_twitter_handle, title, variety, winery,
       reviewed_at, loaded_at, (points IS NOT NULL AND {SQL_POINTS} IS NULL) AS bad_points
FROM wine_reviews"""


def cast_numeric_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """points and price as int, null where a value cannot be read."""
    df = _reviews(spark, source_dir).select("review_id", "loaded_at", "points", "price")
    return rows.cast_columns(df)


CAST_NUMERIC_COLUMNS_SQL = f"""
SELECT review_id, loaded_at, {SQL_POINTS} AS points, {SQL_PRICE} AS price FROM wine_reviews"""


def class_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review with the row count of its exact variety (null variety: 0)."""
    df = _reviews(spark, source_dir).select("review_id", "loaded_at", LABEL)
    return classes.class_frequency(df, LABEL)


CLASS_FREQUENCY_SQL = """
SELECT r.review_id, r.loaded_at, r.variety, coalesce(c.n, 0)::BIGINT AS frequency
FROM wine_reviews r LEFT JOIN (SELECT variety, count(*) AS n FROM wine_reviews
                               WHERE variety IS NOT NULL GROUP BY variety) c USING (variety)"""


def keep_frequent_classes(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Reviews of varieties with more rows than the threshold, all columns plus frequency."""
    df = _reviews(spark, source_dir)
    kept = classes.keep_frequent_classes(df, LABEL, threshold)
    return kept.select(*df.columns, "frequency")


KEEP_FREQUENT_CLASSES_SQL = f"""
SELECT r.*, k.frequency FROM wine_reviews r JOIN ({SQL_KEPT_CLASSES}) k USING (variety)"""


def sort_by_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """All reviews numbered by variety size descending, then variety, review_id, loaded_at."""
    df = _reviews(spark, source_dir).select("review_id", "loaded_at", LABEL)
    ranked = classes.sort_by_frequency(df, LABEL, ["review_id", "loaded_at"])
    return ranked.select("position", "review_id", "loaded_at", LABEL, "frequency")


SORT_BY_FREQUENCY_SQL = f"""
SELECT row_number() OVER (ORDER BY frequency DESC, variety ASC NULLS LAST, review_id, loaded_at)::BIGINT
         AS position, review_id, loaded_at, variety, frequency
FROM ({CLASS_FREQUENCY_SQL})"""


def distinct_classes(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """The varieties that pass the class threshold."""
    return classes.distinct_classes(_reviews(spark, source_dir), LABEL, threshold)


DISTINCT_CLASSES_SQL = f"SELECT variety FROM ({SQL_KEPT_CLASSES})"


def count_classes(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """How many varieties pass the class threshold."""
    return classes.count_classes(_reviews(spark, source_dir), LABEL, threshold)


COUNT_CLASSES_SQL = f"SELECT count(*)::BIGINT AS n_classes FROM ({SQL_KEPT_CLASSES})"


def preview_top_classes(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD,
                        n: int = 20) -> DataFrame:
    """The first n kept varieties by row count, with their position."""
    return classes.preview_classes(_reviews(spark, source_dir), LABEL, threshold, n=n)


PREVIEW_TOP_CLASSES_SQL = f"""
SELECT row_number() OVER (ORDER BY frequency DESC, variety)::INTEGER AS position, variety, frequency
FROM ({SQL_KEPT_CLASSES}) ORDER BY frequency DESC, variety LIMIT 20"""


def drop_unused_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review table without the columns the classifier never uses."""
    return rows.drop_columns(_reviews(spark, source_dir))


DROP_UNUSED_COLUMNS_SQL = """
SELECT review_id, country, description, points, price, province, variety, reviewed_at, loaded_at
FROM wine_reviews"""


def drop_incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with no null (and no NaN price) in the columns the classifier keeps."""
    return rows.drop_nulls(rows.drop_columns(_reviews(spark, source_dir)))


DROP_INCOMPLETE_ROWS_SQL = """
SELECT review_id, country, description, points, price, province, variety, reviewed_at, loaded_at
FROM wine_reviews
WHERE review_id IS NOT NULL AND country IS NOT NULL AND description IS NOT NULL AND points IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND province IS NOT NULL AND variety IS NOT NULL
  AND reviewed_at IS NOT NULL AND loaded_at IS NOT NULL"""


def add_row_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review with a fresh unique 64-bit id."""
    df = _reviews(spark, source_dir).select("review_id", "loaded_at", LABEL)
    return rows.add_row_id(df)


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review with its hash bucket and its 70/30 side."""
    df = _reviews(spark, source_dir).select("review_id", "loaded_at")
    return rows.train_test_split(df, "review_id")


TRAIN_TEST_SPLIT_SQL = """
SELECT review_id, loaded_at,
       (('0x' || substr(md5('12345:' || CAST(review_id AS VARCHAR)), 1, 8))::BIGINT % 100)::INTEGER AS bucket,
       CASE WHEN ('0x' || substr(md5('12345:' || CAST(review_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM wine_reviews"""


def select_model_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """The columns a classifier needs, under role names."""
    return rows.select_columns(_reviews(spark, source_dir), {
        "id": "review_id", "text": TEXT, "label": LABEL, "category": "country", "number": "points"})


SELECT_MODEL_INPUT_SQL = """
SELECT review_id AS id, description AS text, variety AS label, country AS category, points AS number
FROM wine_reviews"""


def publish_view(spark: SparkSession, source_dir: str, name: str = "review_descriptions") -> DataFrame:
    """Publish the described reviews under ``name`` (replacing any earlier view) and read them back."""
    stage = _reviews(spark, source_dir).where(F.col(TEXT).isNotNull()).select("review_id", LABEL, TEXT)
    rows.publish_view(stage.limit(0), name)  # an earlier stage under the same name
    return rows.publish_view(stage, name)


PUBLISH_VIEW_SQL = "SELECT review_id, variety, description FROM wine_reviews WHERE description IS NOT NULL"


def strip_special_chars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptions with everything but ASCII letters, digits and white space deleted."""
    df = _reviews(spark, source_dir).select("review_id", "loaded_at", TEXT)
    return text.strip_special_chars(df, [TEXT])


STRIP_SPECIAL_CHARS_SQL = ("SELECT review_id, loaded_at, " + SQL_STRIPPED.format(c="description")
                           + " AS description FROM wine_reviews")


def concat_review_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Description, a space and the taster's name; null when either is null."""
    df = _reviews(spark, source_dir)
    return df.select("review_id", "loaded_at",
                     textfn.concat_text(F.col(TEXT), F.col("taster_name")).alias("text"))


CONCAT_REVIEW_TEXT_SQL = "SELECT review_id, loaded_at, description || ' ' || taster_name AS text FROM wine_reviews"


def tokenize_descriptions(spark: SparkSession, source_dir: str, keep_empty: bool = False) -> DataFrame:
    """Lower-case word tokens of each cleaned description."""
    df = _reviews(spark, source_dir).select("review_id", "loaded_at", TEXT)
    return df.select("review_id", "loaded_at",
                     textfn.tokenize(textfn.strip_special_chars(F.col(TEXT)), keep_empty).alias("tokens"))


TOKENIZE_DESCRIPTIONS_SQL = ("SELECT review_id, loaded_at, " + SQL_TOKENS.format(c="description")
                             + " AS tokens FROM wine_reviews")


def remove_stopwords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each description without the default English stop words."""
    df = _reviews(spark, source_dir).select("review_id", "loaded_at", TEXT)
    return df.select("review_id", "loaded_at",
                     text.stop_word_filter(textfn.clean_tokens(F.col(TEXT)), DEFAULT_ENGLISH_STOP_WORDS)
                     .alias("filtered"))


REMOVE_STOPWORDS_SQL = ("SELECT review_id, loaded_at, " + SQL_FILTERED.format(c="description")
                        + " AS filtered FROM wine_reviews")


def remove_custom_stopwords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens without the default English list and the curated wine list."""
    df = _reviews(spark, source_dir).select("review_id", "loaded_at", textfn.clean_tokens(F.col(TEXT)).alias("tokens"))
    plain = text.remove_stopwords(df, "tokens").drop("tokens")
    return text.remove_listed_words(plain, "filtered", text.curated_stop_words(read_table(spark, source_dir, "stop_words")))


REMOVE_CUSTOM_STOPWORDS_SQL = (
    "WITH custom AS (SELECT coalesce(list(DISTINCT w), []) AS ws FROM (SELECT lower(regexp_replace(word, "
    "'^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g')) AS w FROM stop_words) WHERE w <> '') "
    "SELECT review_id, loaded_at, list_filter(" + SQL_FILTERED.format(c="description")
    + ", lambda x: NOT list_contains(custom.ws, lower(x))) AS filtered FROM wine_reviews, custom")


def _prepared_text(spark: SparkSession, source_dir: str, stem: bool = True) -> DataFrame:
    df = _reviews(spark, source_dir).select("review_id", "loaded_at", TEXT)
    return text.prepare_text(df, TEXT, stem=stem)


def stem_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Porter2 stems of each description's filtered tokens."""
    return _prepared_text(spark, source_dir).select("review_id", "loaded_at", "stemmed")


def prepare_text(spark: SparkSession, source_dir: str, stem: bool = True) -> DataFrame:
    """tokens, filtered and stemmed lists of every description in one job."""
    return _prepared_text(spark, source_dir, stem).select("review_id", "loaded_at", "tokens", "filtered",
                                                          "stemmed")


def corpus_stem_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct filtered token with its stem, occurrences and documents."""
    df = _reviews(spark, source_dir).where(F.col(TEXT).isNotNull()).select(TEXT)
    filtered = text.remove_stopwords(df.withColumn("tokens", textfn.clean_tokens(F.col(TEXT))), "tokens")
    return text.corpus_stem_dictionary(filtered, "filtered")


def class_threshold_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every size a variety has: the varieties of that size or more, and their reviews."""
    return classes.threshold_report(_reviews(spark, source_dir), LABEL, rows.UNUSED_REVIEW_COLUMNS)


CLASS_THRESHOLD_REPORT_SQL = f"""
WITH complete AS ({DROP_INCOMPLETE_ROWS_SQL}),
sizes AS (
  SELECT variety, count(*) AS size, (SELECT count(*) FROM complete c WHERE c.variety = r.variety) AS complete_reviews
  FROM wine_reviews r WHERE variety IS NOT NULL GROUP BY variety)
SELECT s.size::BIGINT AS class_size, count(*)::BIGINT AS varieties, sum(o.size)::BIGINT AS reviews,
       sum(o.size) / (SELECT count(*) FROM wine_reviews) AS review_share, sum(o.complete_reviews)::BIGINT AS complete_reviews
FROM (SELECT DISTINCT size FROM sizes) s JOIN sizes o ON o.size >= s.size GROUP BY s.size"""


def missing_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column: its missing and blank values, and the rows left complete once the worse columns are gone."""
    return rows.missing_value_report(_reviews(spark, source_dir))


def prepared_reviews(df: DataFrame, threshold: float = classes.CLASS_THRESHOLD, stem: bool = True) -> DataFrame:
    """The whole preparation path on a review DataFrame.

    Keeps frequent varieties (counted on the whole input), drops unused
    columns and incomplete rows, drops rows whose points are unreadable,
    types points and price, cleans the description and adds tokens,
    filtered and stemmed lists.
    """
    kept = classes.keep_frequent_classes(df, LABEL, threshold)
    complete = rows.drop_nulls(rows.drop_columns(kept))
    typed = rows.cast_columns(complete).where(F.col("points").isNotNull())
    cleaned = typed.withColumn(TEXT, textfn.strip_special_chars(F.col(TEXT)))
    prepared = text.prepare_text(cleaned, TEXT, stem=stem)
    return prepared.select("review_id", "country", TEXT, "points", "price", "province", LABEL,
                           "reviewed_at", "loaded_at", "tokens", "filtered", "stemmed")


def prepare_review_corpus(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD,
                          token_view: str = "review_tokens", stem_view: str = "review_stems") -> DataFrame:
    """Prepared reviews; the token and stem stages are published as views."""
    prepared = prepared_reviews(_reviews(spark, source_dir), threshold)
    rows.publish_view(prepared.drop("stemmed"), token_view)
    return rows.publish_view(prepared, stem_view)
