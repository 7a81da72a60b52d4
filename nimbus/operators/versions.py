"""Layers with their history: every version of a row, from the batch that wrote it to the one that replaced it.

One table holds what a layer was after each batch, and costs one row per change instead of one layer per batch.
``batch_id`` is NULL for rows that were there before the first batch, ``replaced_by`` is NULL for rows still current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.operators.incremental import batch_winners
from nimbus.schemas import RAW_KEY, RAW_NAMES


def raw_versions(raw: DataFrame, stamped: DataFrame) -> DataFrame:
    """Every version of the raw layer's rows while valid, stamped batches are upserted in order.

    A key keeps the source name that it was first stored with.
    """
    start = raw.select(*RAW_NAMES, F.lit(None).cast("bigint").alias("batch_id"))
    written = start.unionByName(batch_winners(stamped).select(start.columns))
    key = Window.partitionBy(*RAW_KEY).orderBy(F.asc_nulls_first("batch_id"))
    return written.withColumns({"replaced_by": F.lead("batch_id").over(key), "source_name": F.first("source_name").over(key)})


def keyed_versions(layer: DataFrame, added: DataFrame, key: str = "chave_grao_clima") -> DataFrame:
    """Every version of a layer's rows while batches delete and insert by ``key``.

    ``added`` holds the rows that each batch inserts, with ``batch_id``. Rows of one batch that share a key stand side by side.
    A NULL key is never replaced.
    """
    rows = layer.withColumn("batch_id", F.lit(None).cast("bigint")).unionByName(added.select(*layer.columns, "batch_id"))
    # Ids count from 0, so the rows before the first batch come first.
    later = Window.partitionBy(key).orderBy(F.coalesce("batch_id", F.lit(-1).cast("bigint"))).rangeBetween(1, Window.unboundedFollowing)
    return rows.withColumn("replaced_by", F.when(F.col(key).isNotNull(), F.min("batch_id").over(later)))


def as_of(versions: DataFrame, batch_id: int) -> DataFrame:
    """The layer as it stood right after a batch."""
    written = F.col("batch_id").isNull() | (F.col("batch_id") <= batch_id)
    current = F.col("replaced_by").isNull() | (F.col("replaced_by") > batch_id)
    return versions.where(written & current).drop("batch_id", "replaced_by")


def rows_changed(versions: DataFrame) -> DataFrame:
    """By how many rows each batch changed the layer's size: ``batch_id`` (NULL: before the first) and ``change``."""
    both = "if(replaced_by is null, array(struct(batch_id as b, 1L as n)), array(struct(batch_id as b, 1L as n), struct(replaced_by as b, -1L as n)))"
    return versions.selectExpr(f"inline({both})").groupBy(F.col("b").alias("batch_id")).agg(F.sum("n").alias("change"))
