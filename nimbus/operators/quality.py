"""Data-quality checks and load validation.

Each check is one aggregate pass over its layer; results are small tables
(one row per test, or per duplicated key).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(layer: DataFrame, model: str, columns: Iterable[str]) -> DataFrame:
    """Per column: how many rows are NULL, and whether the not-NULL test passes."""
    columns = list(columns)
    counts = layer.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)]
    )
    out = counts.select(F.explode(rows).alias("_r")).select("_r.*")
    return out.withColumn("passed", F.col("null_rows") == 0)


def duplicate_keys(layer: DataFrame, model: str, key: str) -> DataFrame:
    """Non-NULL key values held by more than one row, with their row count."""
    return (
        layer.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where("occurrences > 1")
        .select(F.lit(model).alias("model"), F.col(key), "occurrences")
    )


def data_tests(
    layers: Mapping[str, DataFrame], not_null: Mapping[str, Iterable[str]], unique: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Declared tests as one table: model, column_name, test, failures, passed.

    ``not_null`` failures count NULL rows; ``unique`` failures count distinct
    non-NULL values held by more than one row.
    """
    parts = []
    for model, cols in not_null.items():
        nc = null_counts(layers[model], model, cols)
        parts.append(nc.select("model", "column_name", F.lit("not_null").alias("test"), F.col("null_rows").alias("failures")))
    for model, cols in unique.items():
        for c in cols:
            dup = duplicate_keys(layers[model], model, c).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(dup.select(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.lit("unique").alias("test"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn("passed", F.col("failures") == 0)


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every layer: layer, row_count."""
    out = None
    for name, df in layers.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def profile_columns(df: DataFrame) -> DataFrame:
    """Each column's position, name, Spark SQL type and non-NULL count (NaN is not NULL), plus total rows."""
    dtypes = df.dtypes
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{n}`")).alias(f"_c{i}") for i, (n, _) in enumerate(dtypes)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(n).alias("column_name"),
                F.lit(t).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
                F.col("_rows").alias("rows"),
            )
            for i, (n, t) in enumerate(dtypes)
        ]
    )
    return counts.select(F.explode(rows).alias("_r")).select("_r.*")
