"""Incremental maintenance: high-water marks, schema sync and the batch step.

The incremental models take rows strictly later than the target layer's
high-water mark, one global value (not one per city), and replace target rows
by grain key. Applied batch by batch, that makes every result depend on the
order of all earlier batches. ``apply_batches`` computes the outcome of applying
any number of landing batches in ``batch_id`` order as one set-based plan:

* per batch and key, the latest arrival (an aggregate, not a window);
* per batch, the greatest candidate time, and the mark each batch sees as a
  prefix maximum over batch order (a two-level scan, so no task ever holds
  more than one block of batches);
* rows later than their batch's mark, and per grain key only the rows of the
  last batch that wrote it (delete-then-insert composed over batches).

So a history replay or a streaming trigger of any size equals the batch-by-batch
result. Datetimes are whole seconds (payload times are epoch seconds), so the
untruncated wall clock and the truncated mark compare alike.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions import local_wall_clock
from nimbus.operators.models import intermediate_observations, mart_readings
from nimbus.operators.upsert import latest_per_key, replace_by_key, upsert
from nimbus.schemas import DEFAULT_ZONE, OVERWRITTEN_COLUMNS, RAW_KEY, RAW_NAMES
from nimbus.session import checkpoint_root

EMPTY_MARK = "1900-01-01 00:00:00"


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Batches per block of the two-level prefix scan.
_BLOCK = 4096


def high_water_mark(layer: DataFrame, column: str = "data_observacao") -> DataFrame:
    """One row, one column ``mark``: the layer's greatest ``column``, or 1900-01-01 when it has none."""
    dtype = dict(layer.dtypes)[column]
    return layer.agg(F.coalesce(F.max(column), F.lit(EMPTY_MARK).cast(dtype)).alias("mark"))


def newer_than_mark(rows: DataFrame, time: Column, mark: Column) -> DataFrame:
    """Rows whose ``time`` is strictly later than ``mark`` (a literal or scalar subquery)."""
    return rows.filter(time > mark)


def sync_columns(stored: DataFrame, model_columns: list[tuple[str, str]]) -> DataFrame:
    """The stored layer with exactly the model's columns, in model order and types.

    New columns are NULL in stored rows, removed ones are dropped and changed
    types are cast; no row is added or lost.
    """
    present = set(stored.columns)
    return stored.select(
        [(F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n) for n, t in model_columns]
    )


def _mark_micros(layer: DataFrame, column: str) -> int | None:
    """The layer's greatest ``column`` as microseconds since the epoch (wall clock or instant)."""
    dtype = layer.select(column).dtypes[0][1]
    m = F.max(column)
    micros = F.timestamp_diff("MICROSECOND", _ntz_epoch(), m) if dtype == "timestamp_ntz" else F.unix_micros(m)
    return layer.agg(micros.alias("m")).first()["m"]


def _micros_literal(micros: int, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return F.timestamp_add("MICROSECOND", F.lit(micros), _ntz_epoch())
    return F.timestamp_micros(F.lit(micros))


def mark_value(layer: DataFrame | None, column: str, dtype: str) -> tuple[Column, int]:
    """The high-water mark as a literal column plus its microseconds (1900-01-01 if empty)."""
    micros = _mark_micros(layer, column) if layer is not None else None
    if micros is None:
        empty = _dt.datetime(1900, 1, 1)
        micros = int((empty - _dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    return _micros_literal(micros, dtype), micros


def prefix_marks(batch_max: DataFrame, start_mark: Column, value: str = "bmax") -> DataFrame:
    """Per batch, the mark it sees: ``greatest(start_mark, max value over earlier batches)``.

    Two-level scan: a window over blocks of batches (one row per block) and a
    window inside each block, so no single task sorts every batch.
    """
    blocked = batch_max.withColumn("_block", F.floor(F.col("batch_id") / F.lit(_BLOCK)))
    per_block = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    before_blocks = per_block.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_blocks"),
    )
    within = Window.partitionBy("_block").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marked = blocked.withColumn("_prior_in_block", F.max(value).over(within)).join(before_blocks, "_block")
    return marked.select(
        *[c for c in batch_max.columns],
        F.greatest(start_mark, F.col("_prior_in_block"), F.col("_prior_blocks")).alias("batch_mark"),
    )


def prefix_sum(df: DataFrame, value: str, out: str, order: str = "batch_id") -> DataFrame:
    """Running total of ``value`` in ``order`` (inclusive), as a two-level scan over blocks."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(_BLOCK)))
    per_block = blocked.groupBy("_block").agg(F.sum(value).alias("_block_sum"))
    before_blocks = per_block.select(
        "_block",
        F.coalesce(
            F.sum("_block_sum").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_prior_blocks"),
    )
    within = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = blocked.withColumn("_in_block", F.sum(value).over(within)).join(before_blocks, "_block")
    return summed.select(*df.columns, (F.col("_in_block") + F.col("_prior_blocks")).alias(out))


@dataclass
class StepResult:
    """Layers after a step and what the step inserted."""

    raw: DataFrame
    raw_batch: DataFrame | None = None
    intermediate: DataFrame | None = None
    readings: DataFrame | None = None
    inserted_intermediate: DataFrame | None = None
    inserted_readings: DataFrame | None = None


ARRIVAL_ORDER = ("landed_at", "landing_id")


def batch_winners(stamped: DataFrame, arrival_order: Sequence[str] = ARRIVAL_ORDER, keys: Sequence[str] = (*RAW_KEY, "batch_id")) -> DataFrame:
    """Per (key, batch), or per ``keys``: the latest arrival, by the ``arrival_order`` columns (default (landed_at, landing_id))."""
    arrival_order = list(arrival_order)
    cols = [*RAW_KEY, "batch_id", *[c for c in RAW_NAMES if c not in RAW_KEY and c in stamped.columns]]
    ordered = stamped.select(*cols, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(arrival_order)])
    order = [f"_o{i}" for i in range(len(arrival_order))]
    winners = latest_per_key(ordered, keys, order)
    return winners.drop(*order)


def apply_batches(
    raw: DataFrame,
    stamped: DataFrame,
    intermediate: DataFrame | None = None,
    readings: DataFrame | None = None,
    mode: str = "observed",
    zone: str = DEFAULT_ZONE,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
) -> StepResult:
    """Apply valid, stamped landing batches to the layers as if one by one in batch order.

    ``stamped`` holds conformed rows of valid batches with ``batch_id``, the
    ``arrival_order`` columns (default ``landed_at``, ``landing_id``), the 28
    payload columns, ``ingested_at`` (the
    batch's run time, increasing with ``batch_id``) and ``source_name``.

    Raw: per key the latest arrival of the latest batch overwrites or inserts.
    Intermediate (when given): each batch adds the raw rows later than the
    layer's mark, built as in the intermediate model with the batch's run time
    as load time, replacing layer rows by grain key. ``mode="observed"`` marks
    on the local observation time (the default, which drops late rows);
    ``mode="ingested"`` marks on the ingestion time, so late rows and
    corrections are kept. Readings (when given): rows of the new intermediate
    layer later than the readings' own mark (by ingestion time: the rows new there), replacing by grain key.
    """
    if mode not in ("observed", "ingested"):
        raise ValueError("mode must be 'observed' or 'ingested'")
    if intermediate is None:
        # Raw only: one aggregate finds the latest arrival of the latest batch. Any subset of the raw columns may be carried (column pruning reaches the scans).
        final = batch_winners(stamped, ["batch_id", *arrival_order], RAW_KEY).drop("batch_id")
        carried = [c for c in RAW_NAMES if c in final.columns and c in raw.columns]
        return StepResult(raw=upsert(raw.select(carried), final.select(carried), columns=carried), raw_batch=final)
    per_batch = batch_winners(stamped, arrival_order)
    # The models read the per-batch winners several times: materialise them once
    # (reliable checkpoint in the shared folder, which also cuts the lineage).
    checkpoint_root(per_batch.sparkSession)
    per_batch = per_batch.checkpoint(eager=True)
    final = latest_per_key(per_batch, RAW_KEY, ["batch_id"]).drop("batch_id")
    new_raw = upsert(raw, final)

    built = rows_added_per_batch(raw, per_batch, intermediate, mode, zone)
    if built is None:
        return StepResult(raw=new_raw, raw_batch=final, intermediate=intermediate, readings=readings)
    last = built.groupBy(F.col("chave_grao_clima").alias("_key")).agg(F.max("batch_id").alias("_last"))
    built = built.join(
        last,
        built["chave_grao_clima"].eqNullSafe(last["_key"]) & (built["batch_id"] == last["_last"]),
        "left_semi",
    ).select(*[F.col(c) for c in intermediate.columns])
    if readings is not None:
        # Both layers are derived from these rows.
        built = built.checkpoint(eager=True)
    new_inter = replace_by_key(intermediate, built)

    new_read = None
    inserted_read = None
    if readings is not None:
        later = built
        if mode == "observed":
            r_mark, _ = mark_value(readings, "data_observacao", "timestamp_ntz")
            later = new_inter.filter(F.col("data_observacao") > r_mark)
        inserted_read = mart_readings(later)
        new_read = replace_by_key(readings, inserted_read)
    return StepResult(
        raw=new_raw,
        raw_batch=final,
        intermediate=new_inter,
        readings=new_read,
        inserted_intermediate=built,
        inserted_readings=inserted_read,
    )


def _marked_time(df: DataFrame, mode: str, zone: str) -> Column:
    """The time of raw rows that a mark is compared with."""
    return local_wall_clock(df["datetime"], zone) if mode == "observed" else df["ingested_at"]


# Mode -> column and type of the intermediate layer's mark.
_MARKS = {"observed": ("data_observacao", "timestamp_ntz"), "ingested": ("data_ingestao", "timestamp")}


def stored_and_arrived(raw: DataFrame, stamped: DataFrame) -> DataFrame:
    """Stored raw rows and all arrivals in one table, for ``upsert_side_by_side``."""
    arrived = stamped.select(*RAW_NAMES, "batch_id", *ARRIVAL_ORDER, F.lit(False).alias("_stored"))
    return raw.select(*RAW_NAMES, F.lit(True).alias("_stored")).unionByName(arrived, allowMissingColumns=True)


def upsert_side_by_side(rows: DataFrame, place: Sequence[str]) -> DataFrame:
    """The raw layer after all batches, from ``stored_and_arrived`` rows: per key the latest arrival overwrites or inserts.

    ``place`` names the columns that the rows are already shuffled by, all given by the key, so that they aren't shuffled
    again; the columns stay. A key has at most one arrival per run and repeat, which one task holds.
    """
    unknown = F.greatest(*[F.col(k).isNull() for k in RAW_KEY])
    groups = dict.fromkeys([*place, *RAW_KEY])
    # An unknown key matches nothing: such stored rows and arrivals stay apart.
    ordered = Window.partitionBy(*groups, F.when(unknown, F.col("_stored"))).orderBy(
        "_stored", *[F.desc(c) for c in ("batch_id", *ARRIVAL_ORDER)]
    )
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    overwritten = [*OVERWRITTEN_COLUMNS, "ingested_at"]
    seen = rows.select(
        "*",
        F.first(F.struct("_stored", *overwritten)).over(whole).alias("_latest"),
        F.last("_stored").over(whole).alias("_known"),
        F.row_number().over(ordered).alias("_n"),
    )
    kept = seen.where(F.col("_stored") | (~F.col("_known") & (F.col("_n") == 1)))
    values = {c: F.when(F.col("_latest._stored"), F.col(c)).otherwise(F.col(f"_latest.{c}")).alias(c) for c in overwritten}
    return kept.select([values.get(c, F.col(c)) for c in dict.fromkeys([*RAW_NAMES, *place])])


def first_build_and_added(
    raw: DataFrame, stamped: DataFrame, mode: str = "observed", zone: str = DEFAULT_ZONE, load_ts=None
) -> DataFrame:
    """Rows of the intermediate layer's first build over ``raw`` and, with their ``batch_id``, all that later batches add to it.

    An arrival is compared with its batch's mark where it is read: rows that the mark drops are never shuffled. The marks, one
    per batch, are broadcast.
    """
    built = intermediate_observations(raw, zone, load_ts)
    start_mark, _ = mark_value(built, *_MARKS[mode])
    batch_max = stamped.groupBy("batch_id").agg(F.max("ingested_at").alias("load_ts"), F.max(_marked_time(stamped, mode, zone)).alias("bmax"))
    checkpoint_root(stamped.sparkSession)
    marks = prefix_marks(batch_max, start_mark).select("batch_id", "batch_mark", "load_ts").checkpoint(eager=True)
    later = stamped.join(F.broadcast(marks), "batch_id").where(_marked_time(stamped, mode, zone) > F.col("batch_mark"))
    added = intermediate_observations(later, zone, load_ts_column="load_ts", carry=("batch_id", "datetime", *ARRIVAL_ORDER))
    return built.unionByName(added, allowMissingColumns=True)


def keep_last_batch(rows: DataFrame, place: Sequence[str]) -> DataFrame:
    """The intermediate layer after all batches, from ``first_build_and_added`` rows.

    Per city and local time, which the grain key stands for, the rows of the last batch that wrote it stay: the latest arrival of
    each instant. Rows of the first build stay where no batch wrote. ``place`` is as in ``upsert_side_by_side``.
    """
    groups = dict.fromkeys([*place, "id_cidade", "data_observacao"])
    ordered = Window.partitionBy(*groups).orderBy(F.desc("batch_id"), "datetime", *[F.desc(c) for c in ARRIVAL_ORDER])
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    write = F.struct("batch_id", "datetime")
    seen = rows.select("*", F.first("batch_id").over(whole).alias("_last"), F.lag(write).over(ordered).alias("_before"))
    latest = F.col("batch_id").isNull() | ~F.col("_before").eqNullSafe(write)
    kept = seen.where(F.col("batch_id").eqNullSafe(F.col("_last")) & latest)
    return kept.drop("batch_id", "datetime", *ARRIVAL_ORDER, "_last", "_before")


def rows_added_per_batch(
    raw: DataFrame, per_batch: DataFrame, intermediate: DataFrame, mode: str = "observed", zone: str = DEFAULT_ZONE
) -> DataFrame | None:
    """The rows that each batch's model run adds to the intermediate layer, with their ``batch_id``; None without batches.

    ``per_batch`` holds the winners per key and batch (``batch_winners``). A row may be replaced by a later batch.
    """
    first_batch = per_batch.agg(F.min("batch_id").alias("b")).first()["b"]
    if first_batch is None:
        return None
    start_mark, start_micros = mark_value(intermediate, *_MARKS[mode])

    # Raw rows already later than the mark that this step's first batch does not
    # overwrite: the first model run picks them up.
    prune = F.col("datetime") > F.timestamp_micros(F.lit(start_micros - 86_400_000_000)) if mode == "observed" else F.lit(True)
    straggling = raw.filter(prune)
    straggling = straggling.filter(_marked_time(straggling, mode, zone) > start_mark)
    first_keys = per_batch.filter(F.col("batch_id") == F.lit(first_batch)).select(*RAW_KEY)
    straggling = straggling.join(first_keys, RAW_KEY, "left_anti").withColumn("batch_id", F.lit(first_batch).cast("bigint"))

    candidates = per_batch.unionByName(straggling.select(per_batch.columns))
    candidates = candidates.withColumn("_t", _marked_time(candidates, mode, zone))
    batch_max = per_batch.groupBy("batch_id").agg(F.max("ingested_at").alias("load_ts")).join(
        candidates.groupBy("batch_id").agg(F.max("_t").alias("bmax")), "batch_id"
    )
    marks = prefix_marks(batch_max, start_mark).select("batch_id", "batch_mark", "load_ts").checkpoint(eager=True)
    selected = candidates.join(marks, "batch_id").filter(
        F.col("_t") > F.col("batch_mark")
    )
    return intermediate_observations(selected, zone, load_ts_column="load_ts", carry=("batch_id",))
