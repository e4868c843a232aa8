"""Feature jobs: vocabulary, count / hashed / TF-IDF vectors, indexers, PCA.

Two corpora are used:

* the *review corpus* -- stemmed filtered tokens of every review with a
  description (repeats included), for the stand-alone text-feature jobs;
* the *prepared rows* -- the output of ``prepared_reviews`` (frequent
  varieties, complete rows, readable points), for the model-input jobs.

Stemming is the expensive step and each corpus feeds several passes (fit
vocabulary, fit IDF, transform), so it is checkpointed to the shared
checkpoint folder once per job.
"""

from __future__ import annotations

from pyspark.ml.feature import PCAModel, Word2Vec
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepage.operators import classes, features, text
from cepage.plans.reviews import LABEL, REVIEWS, TEXT, prepared_reviews
from cepage.session import checkpoint_dir, store
from cepage.sources import read_table

VOCABULARY_SIZE = 4000
PCA_COMPONENTS = 500
HASH_BUCKETS = 4000
WORD2VEC_SIZE = 100
# Rows of a stored file.  Spark reads some 30 small files in a task, whose components then take up to 320 MB.
FILE_ROWS = 2_500
WORD2VEC_SEED = 12345


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def review_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """review_id, loaded_at, stemmed for every review with a description."""
    df = read_table(spark, source_dir, REVIEWS).where(F.col(TEXT).isNotNull()).select("review_id", "loaded_at", TEXT)
    prepared = text.prepare_text(df, TEXT).select("review_id", "loaded_at", "stemmed")
    return _checkpointed(prepared)


def prepared_rows(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Prepared reviews (see ``prepared_reviews``), checkpointed."""
    return _checkpointed(prepared_reviews(read_table(spark, source_dir, REVIEWS), threshold))


def index_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country with its row count and frequency-ordered index."""
    return classes.index_by_frequency(read_table(spark, source_dir, REVIEWS), "country", "country_index")


INDEX_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS frequency,
       (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::DOUBLE AS country_index
FROM wine_reviews WHERE country IS NOT NULL GROUP BY country"""


def index_label(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Each kept variety with its row count and frequency-ordered index."""
    kept = classes.keep_frequent_classes(read_table(spark, source_dir, REVIEWS), LABEL, threshold)
    return classes.index_by_frequency(kept, LABEL, "variety_index")


INDEX_LABEL_SQL = f"""
SELECT variety, count(*)::BIGINT AS frequency,
       (row_number() OVER (ORDER BY count(*) DESC, variety) - 1)::DOUBLE AS variety_index
FROM wine_reviews WHERE variety IS NOT NULL GROUP BY variety
HAVING count(*) > {classes.CLASS_THRESHOLD}"""


def build_vocabulary(spark: SparkSession, source_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` stemmed terms of largest total count over the review corpus."""
    vocab = features.build_vocabulary(review_corpus(spark, source_dir), "stemmed", size)
    return vocab.select("term_index", "term", "total_count")


def _vectorised(corpus: DataFrame, vocab: DataFrame, min_tf: float = 1.0) -> DataFrame:
    model = features.count_vectorizer(vocab, "stemmed", "counts_vec", min_tf)
    return model.transform(corpus)


def count_vectorize(spark: SparkSession, source_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Each review as raw counts of vocabulary terms (indices ascending)."""
    corpus = review_corpus(spark, source_dir)
    vocab = features.build_vocabulary(corpus, "stemmed", size)
    parts = features.sparse_parts(F.col("counts_vec"))
    return _vectorised(corpus, vocab).select("review_id", "loaded_at", parts["size"].alias("size"),
                                             parts["indices"].alias("indices"), parts["values"].alias("counts"))


def count_vectorize_pruned(spark: SparkSession, source_dir: str, size: int = VOCABULARY_SIZE,
                           min_df: int = 5, min_tf: float = 5.0) -> DataFrame:
    """Count vectors over terms in at least ``min_df`` reviews, counts of at least ``min_tf``."""
    corpus = review_corpus(spark, source_dir)
    vocab = features.build_vocabulary(corpus, "stemmed", size, min_df=min_df)
    parts = features.sparse_parts(F.col("counts_vec"))
    return _vectorised(corpus, vocab, min_tf).select("review_id", "loaded_at", parts["indices"].alias("indices"),
                                                     parts["values"].alias("counts"))


def hashing_tf(spark: SparkSession, source_dir: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Each review's stemmed terms counted into hash buckets."""
    corpus = review_corpus(spark, source_dir)
    hashed = features.hashing_tf("stemmed", "hashed", buckets).transform(corpus)
    parts = features.sparse_parts(F.col("hashed"))
    return hashed.select("review_id", "loaded_at", parts["indices"].alias("indices"),
                         parts["values"].alias("counts"))


def term_idf(spark: SparkSession, source_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Document count and IDF of every vocabulary term over the review corpus."""
    corpus = review_corpus(spark, source_dir)
    vocab = features.build_vocabulary(corpus, "stemmed", size)
    return features.term_idf(corpus, "stemmed", vocab)


def tf_idf(spark: SparkSession, source_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Each review's vocabulary counts weighted by IDF, unnormalised."""
    corpus = review_corpus(spark, source_dir)
    vocab = features.build_vocabulary(corpus, "stemmed", size)
    counted = _vectorised(corpus, vocab)
    weighted = features.fit_idf(counted, "counts_vec", "tfidf").transform(counted)
    # IDF keeps every counted slot, so terms of idf 0 stay with value 0.
    parts = features.sparse_parts(F.col("tfidf"), keep_stored_zeros=True)
    return weighted.select("review_id", "loaded_at", parts["indices"].alias("indices"),
                           parts["values"].alias("values"))


def word2vec_model(corpus: DataFrame, tokens: str = "stemmed", size: int = WORD2VEC_SIZE,
                   seed: int = WORD2VEC_SEED):
    """Skip-gram word vectors: window 5, words seen at least 5 times, one pass.

    The model adds ``text_vec``, the mean over all tokens of a row; a word without
    a vector counts as zeros.
    """
    parallel = corpus.sparkSession.sparkContext.defaultParallelism
    return Word2Vec(vectorSize=size, windowSize=5, minCount=5, maxIter=1, seed=seed, numPartitions=parallel,
                    inputCol=tokens, outputCol="text_vec").fit(corpus)


def word2vec_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review as the mean of its stemmed words' learned vectors."""
    corpus = review_corpus(spark, source_dir)
    model = word2vec_model(corpus)
    return model.transform(corpus).select("review_id", "loaded_at", features.to_array("text_vec").alias("vector"))


def fit_text_features(prepared: DataFrame, size: int = VOCABULARY_SIZE, text_features: str = "tfidf",
                      fit_rows: DataFrame | None = None) -> DataFrame:
    """Country index and TF-IDF (or hashed TF-IDF) over prepared rows.

    Everything is fitted on ``fit_rows`` (default: the prepared rows
    themselves, the classic setup).  Adds ``country_index``
    and ``text_vec``.
    """
    fit_on = prepared if fit_rows is None else fit_rows
    country_table = classes.index_by_frequency(fit_on, "country", "country_index")
    country = features.category_indexer(country_table, "country", "country_index", "country", "country_index",
                                        handle_invalid="keep" if fit_rows is not None else "error")
    if text_features == "hashed":
        counter = features.hashing_tf("stemmed", "counts_vec", HASH_BUCKETS)
    else:
        vocab = features.build_vocabulary(fit_on, "stemmed", size)
        counter = features.count_vectorizer(vocab, "stemmed", "counts_vec")
    idf = features.fit_idf(counter.transform(fit_on), "counts_vec", "text_vec")
    return idf.transform(counter.transform(country.transform(prepared))).drop("counts_vec")


def extract_features(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Prepared rows with country index and TF-IDF indices and values."""
    prepared = prepared_rows(spark, source_dir, threshold)
    feats = fit_text_features(prepared)
    parts = features.sparse_parts(F.col("text_vec"), keep_stored_zeros=True)
    return feats.select("review_id", "loaded_at", LABEL, "country_index", parts["indices"].alias("indices"),
                        parts["values"].alias("values"))


def assembled_features(prepared: DataFrame, text_features: str = "tfidf") -> DataFrame:
    feats = fit_text_features(prepared, text_features=text_features)
    return features.assemble(feats, ["text_vec", "country_index", "points"], "features")


def assemble_features(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """TF-IDF, country index and points as one sparse feature vector per prepared row."""
    assembled = assembled_features(prepared_rows(spark, source_dir, threshold))
    parts = features.sparse_parts(F.col("features"))
    return assembled.select("review_id", "loaded_at", parts["size"].alias("size"),
                            parts["indices"].alias("indices"), parts["values"].alias("values"))


def reduced_features(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD,
                     text_features: str = "tfidf", k: int = PCA_COMPONENTS) -> tuple[DataFrame, PCAModel]:
    """Prepared rows with ``features`` and their components ``pca``, the classifiers' input; and the fitted reduction.

    ``text_features`` is ``tfidf`` (vocabulary counts), ``hashed`` (hash
    buckets) or ``word2vec`` (mean word vectors); each is followed by the
    country index and points, then PCA to at most ``k`` components.  The sparse
    features are stored; the components, ten times larger, are computed as they are read.
    """
    prepared = prepared_rows(spark, source_dir, threshold)
    if text_features == "word2vec":
        feats = word2vec_model(prepared).transform(prepared)
        country_table = classes.index_by_frequency(prepared, "country", "country_index")
        country = features.category_indexer(country_table, "country", "country_index", "country",
                                            "country_index")
        assembled = features.assemble(country.transform(feats), ["text_vec", "country_index", "points"],
                                      "features")
    else:
        assembled = assembled_features(prepared, text_features)
    assembled = store(assembled.select("review_id", "loaded_at", LABEL, "features"), {"maxRecordsPerFile": str(FILE_ROWS)})
    components = features.pca(assembled, "features", "pca", k)
    return components.transform(assembled), components


def review_features(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD,
                    text_features: str = "tfidf", k: int = PCA_COMPONENTS) -> DataFrame:
    """Prepared rows with the classifiers' input ``pca`` (a vector)."""
    return reduced_features(spark, source_dir, threshold, text_features, k)[0].drop("features")


def build_review_features(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Prepared rows reduced to 500 principal components of TF-IDF, country index and points."""
    feats = review_features(spark, source_dir, threshold)
    return feats.select("review_id", "loaded_at", LABEL, features.to_array("pca").alias("pca"))


def choose_pca_width(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """For each number of components, the share of the features' variance that they keep."""
    assembled = _checkpointed(assembled_features(prepared_rows(spark, source_dir, threshold)).select("features"))
    values, _ = features.principal_axes(assembled, "features")  # at most the vectors' width
    total = values.sum()
    kept = (values.cumsum() / total).tolist() if total > 0 else [None] * len(values)
    return spark.createDataFrame(list(enumerate(kept, 1)), "k int, variance_kept double")


def variety_term_lift(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """How much more often each variety's reviews use a term than all reviews do."""
    return features.term_lift(prepared_rows(spark, source_dir, threshold), LABEL, "stemmed")


def _embedding_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    emb = read_table(spark, source_dir, "embeddings")
    clean = emb.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull()))
    return features.to_vector(clean, "embedding", "vec")


def pca_reduce(spark: SparkSession, source_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Embeddings projected on their top principal components (no centring)."""
    vecs = _embedding_vectors(spark, source_dir)
    model = features.pca(vecs, "vec", "pca_vec", k)
    return model.transform(vecs).select("vec_id", features.to_array("pca_vec").alias("pca"))


def index_vector_slots(spark: SparkSession, source_dir: str, max_categories: int = 20) -> DataFrame:
    """Embeddings with slots of few distinct values re-coded as categories."""
    vecs = _embedding_vectors(spark, source_dir)
    model = features.vector_indexer(vecs, "vec", "indexed_vec", max_categories)
    slots = sorted(model.categoryMaps.keys())
    return model.transform(vecs).select(
        "vec_id", features.to_array("indexed_vec").alias("indexed"),
        F.array(*[F.lit(s) for s in slots]).cast("array<int>").alias("categorical_slots"))


def min_max_scale(spark: SparkSession, source_dir: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Embeddings rescaled per slot to [lo, hi] by the slot's min and max."""
    vecs = _embedding_vectors(spark, source_dir)
    model = features.min_max_scaler(vecs, "vec", "scaled_vec", lo, hi)
    return model.transform(vecs).select("vec_id", features.to_array("scaled_vec").alias("scaled"))


def approx_distinct_terms(spark: SparkSession, source_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Per variety: a HyperLogLog++ estimate of its distinct stemmed terms.

    Sketches merge map-side, so a variety with a large share of rows is
    combined in parallel rather than in one task.  With ``relative_sd`` 1%
    the estimate lies within 5% of the exact count with overwhelming odds.
    """
    df = read_table(spark, source_dir, REVIEWS).where(F.col(TEXT).isNotNull() & F.col(LABEL).isNotNull())
    stemmed = text.prepare_text(df.select(LABEL, TEXT), TEXT)
    terms = stemmed.select(LABEL, F.explode("stemmed").alias("term"))
    counted = terms.groupBy(LABEL).agg(F.approx_count_distinct("term", relative_sd).cast("double")
                                       .alias("distinct_terms"))
    varieties = df.select(LABEL).distinct()
    return varieties.join(counted, LABEL, "left").select(
        LABEL, F.coalesce("distinct_terms", F.lit(0.0)).alias("distinct_terms"))


def approx_top_terms(spark: SparkSession, source_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent stemmed terms with their counts, in one aggregate pass.

    Per-term counts are combined map-side (each task keeps one partial count
    per distinct term it sees, spilling when memory runs short) and the top
    ``size`` are kept per partition before a final merge, so memory stays
    bounded.  The counts are exact, which meets any error bound asked of an
    estimate.
    """
    reviews = read_table(spark, source_dir, REVIEWS).where(F.col(TEXT).isNotNull()).select(TEXT)
    terms = text.prepare_text(reviews, TEXT).select(F.explode("stemmed").alias("term"))
    counts = terms.groupBy("term").agg(
        F.count(F.lit(1)).cast("double").alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("term").asc()).limit(size)
