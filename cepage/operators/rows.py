"""Row-level operators: projection, dropping, casting, ids and the split.

All are narrow transformations (no shuffle); Catalyst prunes the dropped
columns out of the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepage.functions.keys import DEFAULT_SPLIT_SALT, split_bucket

# Columns the review classifier never uses.
UNUSED_REVIEW_COLUMNS = (
    "title", "region_1", "region_2", "taster_name", "taster_twitter_handle",
    "winery", "designation", "frequency", "_c0",
)

_INT_TEXT = "^[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+)[ \\t\\n\\x0B\\f\\r]*$"
_INT_MIN = -2147483648
_INT_MAX = 2147483647


def select_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Project ``{output_name: input_name}`` in the given order."""
    return df.select(*[F.col(src).alias(dst) for dst, src in columns.items()])


def drop_columns(df: DataFrame, columns=UNUSED_REVIEW_COLUMNS) -> DataFrame:
    """Drop the named columns; names that do not exist are ignored."""
    return df.drop(*columns)


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, in ``subset`` (default all)."""
    return df.na.drop(how="any", subset=subset)


def add_row_id(df: DataFrame, out: str = "id") -> DataFrame:
    """Add a unique non-negative 64-bit id (not consecutive, not stable across runs)."""
    return df.withColumn(out, F.monotonically_increasing_id())


def parse_int_text(col: Column) -> Column:
    """Text to int: optional sign and ASCII digits inside white space, in int range, else null."""
    # regexp_extract gives '' when the text does not match; try_cast turns
    # '' and values outside the int range into null.
    return F.regexp_extract(col, _INT_TEXT, 1).try_cast("int")


def double_to_int(col: Column) -> Column:
    """Truncate toward zero; null, NaN and values outside the int range give null."""
    ok = (~F.isnan(col)) & (col > F.lit(_INT_MIN - 1.0)) & (col < F.lit(_INT_MAX + 1.0))
    return F.when(ok, col.cast("int"))


def cast_columns(df: DataFrame, int_text: list[str] = ("points",),
                 int_double: list[str] = ("price",)) -> DataFrame:
    """Cast numeric text and doubles to int, null where a value cannot be read."""
    out = df
    for name in int_text:
        out = out.withColumn(name, parse_int_text(F.col(name)))
    for name in int_double:
        out = out.withColumn(name, double_to_int(F.col(name)))
    return out


def train_test_split(df: DataFrame, key: str, train_percent: int = 70,
                     salt: str = DEFAULT_SPLIT_SALT) -> DataFrame:
    """Add ``bucket`` (0..99, from the key's MD5) and ``split`` ('train' or 'test').

    The side depends only on the key, so it is the same on every run and
    partitioning, and copies of a key fall on the same side.
    """
    return (df.withColumn("bucket", split_bucket(F.col(key), salt))
            .withColumn("split", F.when(F.col("bucket") < F.lit(train_percent), F.lit("train"))
                        .otherwise(F.lit("test"))))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temp view, replacing one of the same name, and read it back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def is_missing(df: DataFrame, name: str) -> Column:
    """Whether a column is null, or NaN where it holds floating numbers."""
    null = F.col(f"`{name}`").isNull()
    return null | F.isnan(f"`{name}`") if df.schema[name].dataType.typeName() in ("float", "double") else null


def missing_value_report(df: DataFrame) -> DataFrame:
    """Per column, most often missing first: missing and blank values, and complete rows without the columns before it.

    One pass counts missing values, a second the last column that each row lacks.
    """
    spark, names = df.sparkSession, df.columns
    texts = {field.name for field in df.schema if field.dataType.typeName() == "string"}
    blank = {name: F.count_if(F.col(f"`{name}`").rlike("^[ \\t\\n\\x0B\\f\\r]*$")) if name in texts else F.lit(0) for name in names}
    total, *counts = df.agg(F.count(F.lit(1)), *[F.count_if(is_missing(df, name)) for name in names],
                            *blank.values()).first()
    missing, blanks = dict(zip(names, counts)), dict(zip(names, counts[len(names):]))
    order = sorted(names, key=lambda name: (-missing[name], name))
    last = F.greatest(F.lit(0), *[F.when(is_missing(df, name), F.lit(i)) for i, name in enumerate(order, 1)])
    lacking = dict(df.groupBy(last.alias("last")).count().collect())  # a row for each column at most
    report, complete = [], lacking.get(0, 0)
    for position, name in enumerate(order, 1):
        report.append((position, name, missing[name], missing[name] / total if total else None, blanks[name], complete))
        complete += lacking.get(position, 0)
    return spark.createDataFrame(report, "position int, column_name string, missing bigint, missing_share double, "
                                 "blank bigint, complete_rows bigint")
