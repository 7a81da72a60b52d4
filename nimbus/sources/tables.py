"""Input tables and the warehouse's stored layers.

Layers are Parquet folders partitioned by a date: raw by the UTC month of the
observation instant, the intermediate and readings layers by local day. Rows
are range-partitioned on (partition, key) before a write, so every task writes
a contiguous slice of days and a large day is split across tasks. Adaptive
execution sets the number of tasks by the size of the rows. A layer derived row
by row from a stored one is written where its rows are read. A keyed write rewrites only the
partitions its rows touch (dynamic partition overwrite); the merged rows are
checkpointed first, which cuts the lineage and lets a layer be rewritten from
a plan that reads it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions import utc_wall_clock
from nimbus.schemas import INTERMEDIATE_COLUMNS, RAW_COLUMNS, READINGS_COLUMNS, ddl
from nimbus.session import job_folder

log = logging.getLogger("nimbus")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_tasks(spark: SparkSession) -> int:
    """Tasks that write one folder per landing batch: one per core of the cluster."""
    return max(int(spark.sparkContext.defaultParallelism), 1)


def _raw_partition() -> Column:
    return F.trunc(F.to_date(utc_wall_clock("datetime")), "month")


def _local_day_partition() -> Column:
    return F.to_date("data_referencia")


def _local_month_partition() -> Column:
    return F.trunc(F.to_date("data_referencia"), "month")


# Layer -> (physical partition column, expression deriving it from the layer's columns).
LAYER_PARTITIONING = {
    "raw": ("obs_month", _raw_partition),
    "raw_base": ("obs_month", _raw_partition),
    "intermediate": ("dia_local", _local_day_partition),
    "readings": ("dia_local", _local_day_partition),
    # One row per city and day: small enough for month folders at any scale.
    "daily": ("mes_local", _local_month_partition),
    # Rows with the batches that wrote and replaced them.
    "raw_versions": ("obs_month", _raw_partition),
    "intermediate_versions": ("dia_local", _local_day_partition),
}
# Stored schemas of the keyed layers (the partition column comes last), so that
# an empty layer reads back with its columns.
LAYER_SCHEMAS = {
    "raw": ddl(RAW_COLUMNS) + ", `obs_month` date",
    "raw_base": ddl(RAW_COLUMNS) + ", `obs_month` date",
    "intermediate": ddl(INTERMEDIATE_COLUMNS) + ", `dia_local` date",
    "readings": ddl(READINGS_COLUMNS) + ", `dia_local` date",
    "raw_versions": ddl(RAW_COLUMNS) + ", `batch_id` bigint, `replaced_by` bigint, `obs_month` date",
    "intermediate_versions": ddl(INTERMEDIATE_COLUMNS) + ", `batch_id` bigint, `replaced_by` bigint, `dia_local` date",
}
# Layer -> key columns that divide a large partition among tasks.
LAYER_ORDER = {
    # By time first: a part of a month then holds whole days.
    "raw": ("datetime", "city_id"),
    "raw_base": ("datetime", "city_id"),
    "raw_versions": ("datetime", "city_id"),
    "intermediate": ("id_cidade", "data_observacao"),
    "intermediate_versions": ("id_cidade", "data_observacao"),
    "readings": ("id_cidade", "data_observacao"),
    "daily": ("id_cidade",),
}


class Warehouse:
    """Stored layers under one root folder (a folder shared by the cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in a fresh folder under ``spark.checkpoint.dir``."""
        return cls(spark, job_folder(spark, name))

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def exists(self, layer: str) -> bool:
        try:
            self._scan(self.path(layer)).schema
            return True
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    def _scan(self, path: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def read(self, layer: str, with_partition: bool = False) -> DataFrame:
        """The stored layer; the physical partition column is dropped unless asked for."""
        try:
            df = self._scan(self.path(layer))
        except AnalysisException as e:
            # A layer written from no rows holds no data files: read it with its schema.
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA" or layer not in LAYER_SCHEMAS:
                raise
            df = self._scan(self.path(layer), LAYER_SCHEMAS[layer])
        part = LAYER_PARTITIONING.get(layer, (None, None))[0]
        if part and part in df.columns and not with_partition:
            df = df.drop(part)
        return df

    def read_since(self, layer: str, first_day) -> DataFrame:
        """Stored rows of the partitions on or after ``first_day`` (a ``datetime.date``).

        The bound is a partition filter, so older partitions are never listed
        into the scan; callers still apply their exact row filter.
        """
        part = LAYER_PARTITIONING[layer][0]
        if part in ("obs_month", "mes_local"):
            first_day = first_day.replace(day=1)
        stored = self.read(layer, with_partition=True)
        return stored.where(F.col(part) >= F.lit(first_day)).drop(part)

    def newest(self, layer: str) -> DataFrame:
        """Stored rows of the last partition that holds one: enough for the layer's latest time.

        Finding it asks for the partition column only, so no data column of the older rows is read.
        """
        last = self.read(layer, with_partition=True).agg(F.max(LAYER_PARTITIONING[layer][0])).first()[0]
        return self.within(layer, [last] if last else [])

    def place(self, layer: str, df: DataFrame) -> DataFrame:
        """``df`` with the layer's partition column, by which a write knows that the rows need no shuffle."""
        part, expr = LAYER_PARTITIONING[layer]
        return df.withColumn(part, expr())

    def arrange(self, layer: str, df: DataFrame) -> DataFrame:
        """``df`` placed and shuffled for the layer: rows with equal ``place_columns`` are in one task."""
        return self.place(layer, df).repartitionByRange(*self.place_columns(layer, df))

    def place_columns(self, layer: str, df: DataFrame) -> list[str]:
        """The partition column and those that divide a large partition among tasks."""
        return [LAYER_PARTITIONING[layer][0], *[c for c in LAYER_ORDER.get(layer, ()) if c in df.columns]]

    def _with_partition(self, layer: str, df: DataFrame, arranged: bool = False) -> tuple[DataFrame, str | None]:
        part = LAYER_PARTITIONING.get(layer, (None, None))[0]
        if part is None or part in df.columns:
            return df, part
        return self.place(layer, df) if arranged else self.arrange(layer, df), part

    @contextmanager
    def _several_days_open(self, days: int = 64) -> Iterator[None]:
        """Within it, a task that writes up to so many partitions keeps their files open instead of sorting its rows, which could spill."""
        name = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(name)
        self.spark.conf.set(name, days)
        try:
            yield
        finally:
            self.spark.conf.set(name, before)

    def overwrite(self, layer: str, df: DataFrame, cut_lineage: bool = True, arranged: bool = False) -> DataFrame:
        """Replace the whole layer with ``df``; returns the stored layer.

        ``arranged`` says that ``df`` is derived row by row from another stored layer, whose files hold few days each: no shuffle is needed.
        """
        if cut_lineage:
            df = df.checkpoint(eager=True)
        out, part = self._with_partition(layer, df, arranged)
        writer = out.write.mode("overwrite")
        if part:
            writer = writer.partitionBy(part)
        with self._several_days_open() if arranged else nullcontext():
            writer.parquet(self.path(layer))
        return self.read(layer)

    def rewrite_partitions(self, layer: str, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df`` with its rows; others stay.

        ``df`` must hold every row those partitions should keep.
        """
        self._replace(layer, df.checkpoint(eager=True))

    def _replace(self, layer: str, df: DataFrame) -> None:
        out, part = self._with_partition(layer, df)
        if part is None:
            raise ValueError(f"layer {layer} is not partitioned")
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(part)
            .parquet(self.path(layer))
        )

    def touched(self, layer: str, rows: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``rows`` fall in.

        The touched partition values are dates, so their number is bounded by
        the calendar (one per day or month of history), not by the data; they
        are collected and applied as a partition filter, which prunes the scan
        to those folders before any file is opened.
        """
        return self.within(layer, self.partitions_of(layer, rows))

    def partitions_of(self, layer: str, rows: DataFrame) -> list[date]:
        """The partitions of a layer that ``rows`` fall in."""
        return [r[0] for r in rows.select(LAYER_PARTITIONING[layer][1]()).distinct().collect()]

    def within(self, layer: str, partitions: list[date]) -> DataFrame:
        """Stored rows of the given partitions."""
        part = LAYER_PARTITIONING[layer][0]
        return self.read(layer, with_partition=True).where(F.col(part).isin(partitions)).drop(part)

    def replace_partitions(self, layer: str, rows: DataFrame, partitions: list[date]) -> None:
        """Make ``rows`` the whole content of the given partitions; one without rows is emptied."""
        self._replace(layer, rows)
        part = LAYER_PARTITIONING[layer][0]
        for partition in set(partitions) - set(self.partitions_of(layer, rows)):
            rows.drop(part).limit(0).write.mode("overwrite").parquet(f"{self.path(layer)}/{part}={partition}")

    def append(self, layer: str, df: DataFrame) -> None:
        out, part = self._with_partition(layer, df)
        writer = out.write.mode("append")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(layer))

    def count(self, layer: str) -> int:
        """Row count of a stored layer (Parquet footers make this cheap)."""
        n = self.read(layer).count()
        log.info("layer %s holds %d rows", layer, n)
        return n

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a temporary view named ``name`` and return the view."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)


class SavedStep:
    """What one step will store, saved whole before any layer changes, so that a stop at any point is harmless.

    ``add`` saves the new content of a layer's partitions, ``close`` marks the step as complete and ``apply`` replaces the
    partitions. A step that was stopped before it was complete has changed nothing and is computed anew; one that was
    stopped later is only applied again.
    """

    def __init__(self, wh: Warehouse, name: str):
        self.wh = wh
        self.folder = f"_steps/{name}"
        self.partitions: list[tuple[str, date]] = []

    def complete(self) -> bool:
        return self.wh.exists(f"{self.folder}/complete")

    def add(self, layer: str, rows: DataFrame, partitions: list[date]) -> DataFrame:
        """Save all rows that the given partitions of a layer will hold; returns them as saved."""
        path = self.wh.path(f"{self.folder}/{layer}")
        rows.write.mode("overwrite").parquet(path)
        self.partitions += [(layer, p) for p in partitions]
        return self.wh.spark.read.parquet(path)

    def close(self) -> None:
        listed = self.wh.spark.createDataFrame(self.partitions, "layer string, partition date")
        listed.coalesce(1).write.mode("overwrite").parquet(self.wh.path(f"{self.folder}/complete"))

    def saved_partitions(self) -> dict[str, list[date]]:
        """The partitions that a complete step replaces, by layer."""
        partitions = {}
        for layer, partition in self.wh.spark.read.parquet(self.wh.path(f"{self.folder}/complete")).collect():
            partitions.setdefault(layer, []).append(partition)
        return partitions

    def apply(self) -> None:
        wh = self.wh
        for layer, own in self.saved_partitions().items():
            wh.replace_partitions(layer, wh.spark.read.parquet(wh.path(f"{self.folder}/{layer}")), own)
