"""Classifiers over the shared ``documents`` table: language and quality.

The smallest end-to-end path of the library: clean and tokenize text, split
on a hash of ``doc_id``, fit a vocabulary, a class index and multinomial
naive Bayes on the training side, and predict the test side.  Everything
fitted comes from training rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepage.functions import text as textfn
from cepage.functions.keys import split_side
from cepage.operators import bayes, classes, text_classifier
from cepage.session import checkpoint_dir
from cepage.sources import read_table

# Languages need more than this many documents to be a class.  Small tables
# hold only hundreds of documents, so the threshold is a parameter.
LANGUAGE_THRESHOLD = 10
VOCABULARY_SIZE = 4000


def _tokenized(docs: DataFrame) -> DataFrame:
    """Tokens and side of each document, checkpointed: the vocabulary, the fit
    and the scoring each read them, and texts can be long."""
    checkpoint_dir(docs.sparkSession)
    return (docs.withColumn("tokens", textfn.clean_tokens(F.col("text")))
            .withColumn("split", split_side(F.col("doc_id")))
            .drop("text")
            .checkpoint(eager=True))


def classify_document_language(spark: SparkSession, source_dir: str,
                               threshold: float = LANGUAGE_THRESHOLD) -> DataFrame:
    """Each test document's language and the predicted language."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    kept = classes.keep_frequent_classes(docs, "lang", threshold)
    rows = _tokenized(kept)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    scored = bayes.fit_and_score(train, test, "tokens", "lang", VOCABULARY_SIZE)
    return scored.select("doc_id", "lang", F.col("predicted_label").alias("predicted_lang"))


CLASSIFY_DOCUMENT_LANGUAGE_SQL = """
WITH kept AS (
  SELECT d.doc_id, d.lang,
         list_filter(regexp_split_to_array(lower(regexp_replace(d.text, '[^A-Za-z0-9 \\t\\n\\v\\f\\r]+', '', 'g')),
                                           '[ \\t\\n\\v\\f\\r]'), lambda x: x <> '') AS tokens,
         CASE WHEN ('0x' || substr(md5('12345:' || CAST(d.doc_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
              THEN 'train' ELSE 'test' END AS split
  FROM documents d
  WHERE d.lang IN (SELECT lang FROM documents WHERE lang IS NOT NULL GROUP BY lang HAVING count(*) > 10)),
train AS (SELECT * FROM kept WHERE split = 'train'),
test AS (SELECT * FROM kept WHERE split = 'test'),
vocab AS (SELECT t AS term FROM (SELECT unnest(tokens) AS t FROM train) GROUP BY t
          ORDER BY count(*) DESC, t LIMIT 4000),
v AS (SELECT count(*) AS v FROM vocab),
cls AS (SELECT lang, count(*) AS n_c,
               row_number() OVER (ORDER BY count(*) DESC, lang) - 1 AS class_index FROM train GROUP BY lang),
tot AS (SELECT sum(n_c) AS n, count(*) AS k FROM cls),
occ AS (SELECT lang, t AS term, count(*) AS s_ct FROM (SELECT lang, unnest(tokens) AS t FROM train)
        WHERE t IN (SELECT term FROM vocab) GROUP BY ALL),
sc AS (SELECT cls.lang, coalesce(sum(occ.s_ct), 0) AS s_c FROM cls LEFT JOIN occ USING (lang) GROUP BY cls.lang),
loglik AS (SELECT cls.lang, vocab.term,
                  ln((coalesce(occ.s_ct, 0) + 1) / (sc.s_c + (SELECT v FROM v))) AS ll
           FROM cls CROSS JOIN vocab LEFT JOIN occ ON occ.lang = cls.lang AND occ.term = vocab.term
           JOIN sc ON sc.lang = cls.lang),
test_terms AS (SELECT doc_id, t AS term, count(*) AS cnt FROM (SELECT doc_id, unnest(tokens) AS t FROM test)
               GROUP BY ALL),
scores AS (
  SELECT test.doc_id, cls.lang AS cand, cls.class_index,
         ln((cls.n_c + 1) / ((SELECT n FROM tot) + (SELECT k FROM tot)))
           + coalesce((SELECT sum(tt.cnt * l.ll) FROM test_terms tt JOIN loglik l ON l.term = tt.term
                       WHERE tt.doc_id = test.doc_id AND l.lang = cls.lang), 0) AS score
  FROM test CROSS JOIN cls)
SELECT t.doc_id, t.lang, s.cand AS predicted_lang
FROM test t JOIN (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY doc_id
                  ORDER BY score DESC, class_index) = 1) s USING (doc_id)"""


def classify_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each labelled test document's quality and the predicted quality."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "quality")
    labelled = docs.join(labels, "doc_id", "left").where(F.col("quality").isNotNull())
    rows = _tokenized(labelled)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    scored = bayes.fit_and_score(train, test, "tokens", "quality", VOCABULARY_SIZE)
    return scored.select("doc_id", "quality", F.col("predicted_label").cast("int").alias("predicted_quality"))


def classify_text(spark: SparkSession, source_dir: str, threshold: float = LANGUAGE_THRESHOLD) -> DataFrame:
    """Predict each test document's language from its text, source and length."""
    docs = read_table(spark, source_dir, "documents")
    return text_classifier.classify_text(docs, "doc_id", "text", "lang", ["source"], ["n_chars"], threshold=threshold).select(
        "doc_id", F.col("lang").alias("label"), "predicted_label", "probability")
