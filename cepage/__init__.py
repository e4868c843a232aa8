"""cepage: a Spark library for classifying labelled text, built around wine reviews.

The library turns a table of labelled reviews into features, fits and tunes
classifiers with Spark ML, and evaluates stored scores with distributed
metrics and ROC curves.  Every function takes and returns Spark DataFrames;
nothing row-sized is collected to the driver.

Packages:

* ``cepage.sources``   -- declared table schemas and readers.
* ``cepage.functions`` -- column expressions and small per-value helpers
  (text cleaning, stop words, the Porter2 stemmer, stable hash buckets).
* ``cepage.operators`` -- DataFrame-to-DataFrame operators: class filters,
  text preparation, features, models, metrics, ROC curves, sketches.
* ``cepage.plans``     -- end-to-end jobs over a folder of Parquet tables,
  each a function of ``(spark, source_dir)``.
* ``cepage.streaming`` -- Structured Streaming versions of the running counts.
"""

__version__ = "0.1.0"
