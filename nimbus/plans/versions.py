"""Jobs over the layers' history: all versions of raw, and the layers' sizes after every step of a replay."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.conform import required_value_violations
from nimbus.operators.incremental import batch_winners, prefix_sum, rows_added_per_batch
from nimbus.operators.models import intermediate_observations
from nimbus.operators.versions import keyed_versions, raw_versions, rows_changed
from nimbus.plans import inputs
from nimbus.schemas import RAW_NAMES
from nimbus.session import checkpoint_root
from nimbus.sources.tables import Warehouse

log = logging.getLogger("nimbus")


def raw_row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every raw row, stored as a table that gives the raw layer after any batch (``operators.versions.as_of``)."""
    wh = Warehouse.create(spark, "raw-versions")
    failed = wh.overwrite("quarantine", inputs.held_back(spark, data_dir), cut_lineage=False)
    log.info("%d failed batches left out", failed.count())
    return wh.overwrite("raw_versions", raw_versions(inputs.raw_history(spark, data_dir), inputs.stamped(spark, data_dir)), cut_lineage=False)


def batch_replay_steps(spark: SparkSession, data_dir: str, batches_per_step: int = 288) -> DataFrame:
    """Replay the landing history and report both layers' row counts after every step of so many batches (288: one day).

    Every batch is a run with its own mark, whatever the step. Both layers are stored with their versions, so each of them
    can be read as it stood after any step's last batch; their sizes are added up from the rows that each batch wrote and replaced.
    """
    wh = Warehouse.create(spark, "replay-steps")
    checkpoint_root(spark)
    raw = inputs.raw_history(spark, data_dir).select(RAW_NAMES)
    stamped = inputs.stamped(spark, data_dir).checkpoint(eager=True)
    start = intermediate_observations(raw)
    added = rows_added_per_batch(raw, batch_winners(stamped).checkpoint(eager=True), start)
    added = start.limit(0).withColumn("batch_id", F.lit(None).cast("bigint")) if added is None else added
    layers = {
        "raw": wh.overwrite("raw_versions", raw_versions(raw, stamped), cut_lineage=False),
        "intermediate": wh.overwrite("intermediate_versions", keyed_versions(start, added), cut_lineage=False),
    }

    normalized = inputs.normalized(spark, data_dir)
    failed = wh.overwrite("quarantine", required_value_violations(normalized).select("batch_id", F.lit(1).alias("failed")), cut_lineage=False)
    batches = normalized.select("batch_id").distinct().join(failed, "batch_id", "left")
    ranked = prefix_sum(batches.withColumn("one", F.lit(1)), "one", "rank")
    for name, versions in layers.items():
        changes = rows_changed(versions).checkpoint(eager=True)
        before = changes.where("batch_id is null").agg(F.coalesce(F.sum("change"), F.lit(0)).alias("n")).first()["n"]
        ranked = ranked.join(changes.where("batch_id is not null").withColumnRenamed("change", f"{name}_change"), "batch_id", "left")
        ranked = ranked.withColumn(f"{name}_start", F.lit(before))
    steps = ranked.groupBy(F.ceil(F.col("rank") / batches_per_step).alias("step")).agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count("*").alias("batches"),
        F.count("failed").alias("failed"),
        *[F.coalesce(F.sum(f"{n}_change"), F.lit(0)).alias(f"{n}_change") for n in layers],
        *[F.first(f"{n}_start").alias(f"{n}_start") for n in layers],
    )
    for name in layers:
        steps = prefix_sum(steps, f"{name}_change", f"{name}_so_far", "step")
    sizes = [(F.col(f"{n}_start") + F.col(f"{n}_so_far")).cast("bigint").alias(f"{n}_rows") for n in layers]
    return steps.select("step", "first_batch_id", "last_batch_id", "batches", "failed", *sizes)
