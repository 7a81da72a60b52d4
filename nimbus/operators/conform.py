"""Conform normalised rows to the raw table: types, required values, audit columns.

A batch in which any row lacks a required value is held back whole, like a
failed transaction. The check is one aggregate per batch (partial aggregation
on the map side). The ids of failed batches, at most one per run, are broadcast,
so that rows stay where they are read and a large batch keeps all its tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions import nan_to_null, round_half_away_to_int
from nimbus.schemas import INTEGER_MEASURES, PAYLOAD_COLUMNS, REQUIRED_COLUMNS, SOURCE_NAME


def required_value_violations(
    normalized: DataFrame, batch_column: str = "batch_id", required: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """One row per batch holding a row with a NULL required value.

    Columns: the batch column, ``rows`` (all rows of the batch, repeats included)
    and ``null_<column>`` per required column.
    """
    required = list(required)
    missing = [c for c in required if c not in normalized.columns]
    if missing:
        raise ValueError(f"required columns are missing: {missing}")
    counts = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required]
    per_batch = normalized.groupBy(batch_column).agg(F.count(F.lit(1)).alias("rows"), *counts)
    any_null = None
    for c in required:
        cond = F.col(f"null_{c}") > 0
        any_null = cond if any_null is None else (any_null | cond)
    return per_batch.filter(any_null)


def rejected_batches(normalized: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """Held-back batches with a reason naming the columns that lack a value."""
    v = required_value_violations(normalized, batch_column)
    parts = [F.when(F.col(f"null_{c}") > 0, F.lit(c)) for c in REQUIRED_COLUMNS]
    return v.select(
        batch_column,
        "rows",
        F.concat(F.lit("NULL required value in: "), F.concat_ws(", ", *parts)).alias("reason"),
    )


def valid_batches(normalized: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """The rows of batches in which no row lacks a required value."""
    bad = required_value_violations(normalized, batch_column).select(batch_column)
    return normalized.join(F.broadcast(bad), on=batch_column, how="left_anti")


def conform_types(normalized: DataFrame, passthrough: Iterable[str] = ("landing_id", "batch_id", "landed_at")) -> DataFrame:
    """Cast the 28 payload columns to raw types; NaN -> NULL; integer measures rounded.

    Unknown columns are discarded.
    """
    passthrough = [c for c in passthrough if c in normalized.columns]
    cols = [F.col(c) for c in passthrough]
    for name, dtype in PAYLOAD_COLUMNS:
        c = F.col(name)
        if name in INTEGER_MEASURES:
            c = round_half_away_to_int(c)
        elif dtype == "double":
            c = nan_to_null(c.cast("double"))
        else:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return normalized.select(cols)


def conform_raw(normalized: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """Valid batches only, typed as the raw table (landing columns kept in front).

    Rows of a batch where any row has NULL ``city_id``, ``city_name`` or
    ``datetime`` never appear.
    """
    return conform_types(valid_batches(normalized, batch_column))


def stamp_audit_columns(conformed: DataFrame, runs: DataFrame, source_name: str = SOURCE_NAME) -> DataFrame:
    """Add ``ingested_at`` (the run's load time, one value per batch) and ``source_name``.

    ``runs`` holds one row per batch with ``batch_id`` and ``run_ts``; it is
    broadcast when its checked size allows, so stamping is a map-side step
    and a very large batch never concentrates in one shuffle partition.
    """
    load_times = runs.select("batch_id", F.col("run_ts").alias("ingested_at"))
    stamped = conformed.join(load_times, on="batch_id", how="left")
    cols = [c for c in conformed.columns]
    return stamped.select(*cols, "ingested_at", F.lit(source_name).alias("source_name"))


def stamp_run(conformed: DataFrame, run_ts, source_name: str = SOURCE_NAME) -> DataFrame:
    """Stamp every row with one load time (a single run)."""
    ts = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    return conformed.withColumns({"ingested_at": ts, "source_name": F.lit(source_name)})
