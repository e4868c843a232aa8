"""Feature operators: vocabulary, count and hashed vectors, IDF, indexers, PCA.

Vectorising uses Spark ML's transformers (JVM-side, no shuffle per row).
Fitting steps are DataFrame aggregates:

* the vocabulary is a ``groupBy(term)`` with map-side combining, cut to the
  ``size`` most frequent terms by a per-partition top-k, ties broken by the
  term so the cut is reproducible (Spark's own ``CountVectorizer`` leaves
  ties unordered);
* document frequencies and IDF are one aggregate over distinct terms per row.

Only bounded results reach the driver: a vocabulary (at most ``size``
terms, checked) to build a ``CountVectorizerModel``, and label lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import (
    CountVectorizerModel, HashingTF, IDF, MinMaxScaler, PCAModel, StringIndexerModel,
    VectorAssembler, VectorIndexer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.util import Identifiable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cepage.session import broadcast_if_small, store

# Lines of a matrix that travel together.
STRIP = 128
# Rows, or slots of sparse rows, that are multiplied at a time.
GRAM_ROWS = 1000
# How much faster two slots are multiplied as part of a dense matrix.
DENSE_GAIN = 150


def sparse_parts(vector: Column, keep_stored_zeros: bool = False) -> Column:
    """A vector's (size, indices, values) of its non-zero slots, ascending.

    Dense vectors list their non-zero slots.  Sparse vectors list their
    stored slots, minus explicit zeros unless ``keep_stored_zeros``.
    """
    v = F.unwrap_udt(vector)
    dense_pairs = F.filter(F.transform(v["values"], lambda x, i: F.struct(i.alias("i"), x.alias("x"))),
                           lambda s: s["x"] != 0)
    sparse_pairs = F.arrays_zip(v["indices"].alias("i"), v["values"].alias("x"))
    if not keep_stored_zeros:
        sparse_pairs = F.filter(sparse_pairs, lambda s: s["x"] != 0)
    pairs = F.when(v["type"] == 1, dense_pairs).otherwise(sparse_pairs)
    size = F.when(v["type"] == 1, F.size(v["values"])).otherwise(v["size"])
    return F.struct(size.cast("int").alias("size"),
                    F.transform(pairs, lambda s: s["i"].cast("int")).alias("indices"),
                    F.transform(pairs, lambda s: s["x"].cast("double")).alias("values"))


def term_counts(df: DataFrame, tokens: str) -> DataFrame:
    """Per term: total occurrences and number of rows containing it."""
    occ = df.select(F.explode(F.col(tokens)).alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d"))
    docs = df.select(F.explode(F.array_distinct(F.col(tokens))).alias("term"), F.lit(0).alias("o"),
                     F.lit(1).alias("d"))
    return (occ.unionByName(docs).groupBy("term")
            .agg(F.sum("o").cast("long").alias("total_count"), F.sum("d").cast("long").alias("doc_count")))


def build_vocabulary(df: DataFrame, tokens: str, size: int = 4000, min_df: int | None = None) -> DataFrame:
    """The ``size`` terms of largest total count (ties by term): term_index, term, total_count, doc_count."""
    counts = term_counts(df, tokens)
    if min_df is not None:
        counts = counts.where(F.col("doc_count") >= min_df)
    order = [F.col("total_count").desc(), F.col("term").asc()]
    top = counts.orderBy(*order).limit(size)
    # At most ``size`` rows remain, so a single ordered window is bounded.
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
                      "term", "total_count", "doc_count")


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary's terms in index order."""
    return [r["term"] for r in vocab.orderBy("term_index").select("term").collect()]


def count_vectorizer(vocab: DataFrame, tokens: str, out: str, min_tf: float = 1.0) -> CountVectorizerModel:
    """A ``CountVectorizerModel`` over a fitted vocabulary table."""
    terms = vocabulary_terms(vocab)
    if not terms:
        terms = [""]  # an empty vocabulary still needs one slot; no cleaned token is empty
    return CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol=out, minTF=min_tf)


def hashing_tf(tokens: str, out: str, num_features: int = 4000) -> HashingTF:
    """Term counts in ``num_features`` MurmurHash3 buckets."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features)


def fit_idf(df: DataFrame, counts: str, out: str):
    """IDF ``ln((N + 1) / (df + 1))`` fitted on ``df``'s count vectors."""
    return IDF(inputCol=counts, outputCol=out, minDocFreq=0).fit(df)


def term_idf(df: DataFrame, tokens: str, vocab: DataFrame) -> DataFrame:
    """Per vocabulary term: doc_count over ``df`` and idf = ln((N + 1) / (doc_count + 1))."""
    n_rows = df.count()  # one scalar
    terms = df.select(F.explode(F.array_distinct(F.col(tokens))).alias("term"))
    docs = terms.join(vocab.select("term_index", "term"), "term").groupBy("term_index", "term") \
        .agg(F.count(F.lit(1)).alias("doc_count"))
    full = vocab.select("term_index", "term").join(docs, ["term_index", "term"], "left") \
        .withColumn("doc_count", F.coalesce("doc_count", F.lit(0)).cast("long"))
    return full.select("term_index", "term", "doc_count",
                       F.log(F.lit(n_rows + 1.0) / (F.col("doc_count") + 1)).alias("idf"))


def term_lift(df: DataFrame, label: str, tokens: str) -> DataFrame:
    """Per class and term that it uses: rows, their share of the class, the share of all rows, and lift.

    Rows are counted by class and term once; class and term totals follow from
    that sparse table, so no row is read again.
    """
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    total = df.count()  # one scalar
    used = store(df.select(label, F.explode(F.array_distinct(tokens)).alias("term"))
                 .groupBy(label, "term").agg(F.count(F.lit(1)).alias("reviews")))
    overall = used.groupBy("term").agg((F.sum("reviews") / total).alias("overall_share"))
    return (used.join(broadcast_if_small(store(sizes)), label).join(overall, "term")
            .withColumn("variety_share", F.col("reviews") / F.col("_size"))
            .select(label, "term", "reviews", "variety_share", "overall_share",
                    (F.col("variety_share") / F.col("overall_share")).alias("lift")))


def category_indexer(index_table: DataFrame, value: str, index: str, inp: str, out: str,
                     handle_invalid: str = "error") -> StringIndexerModel:
    """A ``StringIndexerModel`` whose labels follow a fitted index table."""
    labels = [r[value] for r in index_table.orderBy(index).select(value).collect()]
    return StringIndexerModel.from_labels(labels, inputCol=inp, outputCol=out, handleInvalid=handle_invalid)


def assemble(df: DataFrame, inputs: list[str], out: str) -> DataFrame:
    """Concatenate vector and numeric columns; a null fails the job."""
    return VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="error").transform(df)


def to_vector(df: DataFrame, array_col: str, out: str) -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def to_array(vector: str) -> Column:
    return vector_to_array(F.col(vector))


def _gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the products of every two slots over all rows, in strips of the lower triangle.

    Rows get a last slot of 1, so that the last line has the slots' sums and the number of rows.
    """
    total = None
    for batch in batches:
        for start in range(0, len(batch), GRAM_ROWS):
            part = batch.slice(start, GRAM_ROWS)
            counts, width = part.column(0).value_lengths().to_numpy() + 1, part.column(2)[0].as_py() + 1
            ends = np.cumsum(counts)
            slots, values = np.full(ends[-1], width - 1), np.ones(ends[-1])
            given = np.ones(ends[-1], bool)
            given[ends - 1] = False
            slots[given], values[given] = (part.column(i).flatten().to_numpy() for i in (0, 1))
            if total is None:
                total = np.zeros((width, width))
            if np.square(counts).mean() * DENSE_GAIN > width * width:
                dense = np.zeros((len(part), width))
                dense[np.repeat(np.arange(len(part)), counts), slots] = values
                for low in range(0, width, STRIP):
                    total[low:low + STRIP, :low + STRIP] += dense[:, low:low + STRIP].T @ dense[:, :low + STRIP]
                continue
            # Each slot of a row meets itself and those before it.
            begins = np.repeat(ends - counts, counts)
            partners = np.arange(len(slots)) - begins + 1
            for low in range(0, len(slots), GRAM_ROWS):
                own = np.repeat(np.arange(low, min(low + GRAM_ROWS, len(slots))), partners[low:low + GRAM_ROWS])
                firsts = np.cumsum(partners[low:low + GRAM_ROWS]) - partners[low:low + GRAM_ROWS]
                other = np.arange(len(own)) + np.repeat(begins[low:low + GRAM_ROWS] - firsts, partners[low:low + GRAM_ROWS])
                np.add.at(total.reshape(-1), slots[own] * width + slots[other], values[own] * values[other])
    for low in range(0, 0 if total is None else len(total), STRIP):
        yield pa.record_batch([pa.array([low], pa.int32()), pa.array([len(total)], pa.int32()),
                               pa.array([total[low:low + STRIP, :low + STRIP].tobytes()], pa.binary())],
                              names=["low", "width", "sums"])


def _add_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for low, width, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            part = np.frombuffer(sums.as_buffer())
            if (low, width) in found:
                found[low, width] += part
            else:
                found[low, width] = part.copy()
    for (low, width), sums in found.items():
        yield pa.record_batch([pa.array([low], pa.int32()), pa.array([width], pa.int32()),
                               pa.array([sums.tobytes()], pa.binary())], names=["low", "width", "sums"])


def _solve(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Return each eigenvalue, descending, with its eigenvector for the first ``k``."""
    total = None
    for batch in batches:
        for low, width, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if total is None:
                total = np.zeros((width, width))
            high = min(low + STRIP, width)
            total[low:high, :high] = np.frombuffer(sums.as_buffer()).reshape(high - low, high)
    if total is None:
        return
    rows, means = total[-1, -1], total[-1, :-1] / total[-1, -1]
    spread = total[:-1, :-1]
    for low in range(0, len(means), STRIP):
        spread[low:low + STRIP] -= rows * means[low:low + STRIP, None] * means
    spread /= max(rows - 1, 1)
    # Slots that no row has are axes of their own without variance, and need no solving.
    used = np.flatnonzero(np.diagonal(total)[:-1] != 0)
    idle = np.setdiff1d(np.arange(len(means)), used)
    if len(idle):
        spread = spread[np.ix_(used, used)]
    del total
    values, axes = np.linalg.eigh(spread)
    for place in range(len(means)):
        axis = None
        if place < k:
            axis = np.zeros(len(means))
            if place < len(used):
                axis[used] = axes[:, -1 - place]
            else:
                axis[idle[place - len(used)]] = 1.0
        value = max(values[-1 - place], 0.0) if place < len(used) else 0.0
        yield pa.record_batch([pa.array([place], pa.int32()), pa.array([value], pa.float64()),
                               pa.array([None if axis is None else axis.tobytes()], pa.binary())],
                              names=["place", "value", "axis"])


def principal_axes(df: DataFrame, inp: str, k: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, descending, and the first ``k`` eigenvectors (as columns) of a vector column's sample covariance.

    The covariance is summed over the rows' non-zero slots on the cluster, and one
    task solves a symmetric matrix of the vectors' width.  Only the result reaches
    the driver.
    """
    parts = sparse_parts(F.col(inp))
    # Every task holds a matrix, so there are no more tasks than twice the cores.
    tasks = 2 * df.sparkSession.sparkContext.defaultParallelism
    strips = "low int, width int, sums binary"
    solved = (df.select(parts.alias("parts")).select("parts.indices", "parts.values", "parts.size").coalesce(tasks)
              .mapInArrow(_gram, strips).repartition("low").mapInArrow(_add_strips, strips).repartition(1)
              .mapInArrow(lambda batches: _solve(batches, k), "place int, value double, axis binary").toArrow())
    if not len(solved):
        raise ValueError("principal components need at least one row")
    axes = [np.frombuffer(axis.as_buffer()) for axis in solved.column(2).slice(0, k)]
    return solved.column(1).to_numpy(), np.array(axes).T


def pca(df: DataFrame, inp: str, out: str, k: int = 500) -> PCAModel:
    """Fit PCA with ``k`` capped at the vector width (no centring, as Spark's PCA)."""
    values, axes = principal_axes(df, inp, k)
    width = len(values)
    k = min(k, width)
    model = PCAModel._create_from_java_class(
        "org.apache.spark.ml.feature.PCAModel", Identifiable().uid,
        DenseMatrix(width, k, axes.T.reshape(-1)), DenseVector(values[:k] / (values.sum() or 1.0)))
    model._set(k=k)
    return model.setInputCol(inp).setOutputCol(out)


def vector_indexer(df: DataFrame, inp: str, out: str, max_categories: int = 20):
    return VectorIndexer(inputCol=inp, outputCol=out, maxCategories=max_categories).fit(df)


def min_max_scaler(df: DataFrame, inp: str, out: str, lo: float = 0.0, hi: float = 1.0):
    return MinMaxScaler(inputCol=inp, outputCol=out, min=lo, max=hi).fit(df)
