"""How layers and batch checks spread their work over tasks."""

import re

from pyspark.sql import functions as F

from nimbus.operators.conform import conform_raw
from nimbus.operators.models import intermediate_observations, mart_readings
from nimbus.operators.normalize import normalize_observations
from nimbus.plans.history import replay_batches
from nimbus.schemas import RAW_COLUMNS
from nimbus.sources.tables import Warehouse
from tests.builders import observation, observations, runs


def made_up_raw(spark, n):
    """n raw rows of one month, made up for the test."""
    known = {"city_id": F.col("id") % 50, "datetime": F.timestamp_seconds(F.lit(1_551_400_000) + F.col("id") * 10), "weather_description": F.expr("concat(uuid(), uuid())")}
    return spark.range(n).select([known.get(c, F.lit(None)).cast(t).alias(c) for c, t in RAW_COLUMNS])


def test_the_rows_of_one_large_batch_stay_spread(spark):
    rows = observations(spark, [observation(i, 1, 1_700_000_000, i, "A", 1_700_000_000) for i in range(40)]).repartition(4)
    valid = conform_raw(normalize_observations(rows))
    assert valid.select(F.spark_partition_id()).distinct().count() == 4


def test_one_month_of_versions_is_written_by_several_tasks(spark):
    rows = made_up_raw(spark, 100_000).selectExpr("*", "1L batch_id", "null::bigint replaced_by")
    stored = Warehouse.create(spark, "one-month").overwrite("raw_versions", rows, cut_lineage=False)
    assert stored.count() == 100_000 and len(stored.inputFiles()) > 1


def test_a_layer_derived_from_a_stored_one_needs_no_shuffle(spark):
    wh = Warehouse.create(spark, "derived")
    built = intermediate_observations(wh.overwrite("raw", made_up_raw(spark, 2_000), cut_lineage=False))
    out, _ = wh._with_partition("intermediate", built, arranged=True)
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    stored = wh.overwrite("intermediate", built, cut_lineage=False, arranged=True)
    assert stored.drop("data_carga_dw").exceptAll(built.drop("data_carga_dw")).isEmpty() and stored.count() == 2_000


class PlannedWrites(Warehouse):
    """Keeps the number of times that each write shuffles whole rows."""

    def _with_partition(self, layer, df, *more):
        out = super()._with_partition(layer, df, *more)
        plan = out[0]._jdf.queryExecution().executedPlan().toString()
        self.__dict__.setdefault("shuffles", {})[layer] = len(re.findall(r"Exchange (?:hash|range)partitioning\((?!batch_id)", plan))
        return out


def test_a_replay_shuffles_the_rows_of_each_layer_once(spark):
    wh = PlannedWrites.create(spark, "one-shuffle")
    # Made up for the test: stored rows that come twice or lack a time, some of them corrected by later batches.
    stored = made_up_raw(spark, 200).withColumn("datetime", F.when(F.col("city_id") > 2, F.col("datetime")))
    rows = [observation(i, i % 4, 1_700_000_000 + i, i % 50, "A", 1_551_400_000 + 10 * (i % 90), temp=float(i)) for i in range(300)]
    tables = {"stored": stored.union(stored), "seen": observations(spark, rows), "runs": runs(spark, range(4))}
    for name, df in tables.items():
        df.write.parquet(wh.path(name))
    args = [spark, *[spark.read.parquet(wh.path(n)) for n in ("seen", "runs", "stored")]]
    for mode in ("observed", "ingested"):
        got, want = replay_batches(*args, models=True, mode=mode, warehouse=wh), replay_batches(*args, models=True, mode=mode)
        assert (wh.shuffles["raw"], wh.shuffles["intermediate"]) == (1, 1)
        for a, b in ((got.raw, want.raw), (got.intermediate, want.intermediate)):
            a, b = (df.drop("data_carga_dw", "weather_description", "descricao_clima") for df in (a, b))
            assert a.count() == b.count() and a.exceptAll(b).isEmpty()


class OpenFiles(Warehouse):
    """Keeps the largest number of files that a task could hold open."""

    most = 0

    def path(self, layer):
        self.most = max(self.most, int(self.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return super().path(layer)


def test_a_derived_layer_is_written_without_sorting_its_days(spark):
    wh = OpenFiles.create(spark, "open-files")
    # One task meets more days than it may hold open: the others are written too.
    rows = made_up_raw(spark, 2_400).withColumn("datetime", F.expr("datetime + (unix_seconds(datetime) - 1551400000) / 10 * interval 1 hour"))
    built = intermediate_observations(wh.overwrite("raw", rows.coalesce(1), cut_lineage=False)).coalesce(1)
    assert wh.most == 0
    stored = wh.overwrite("intermediate", built, cut_lineage=False, arranged=True)
    assert wh.most > 0 and int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0
    assert stored.count() == 2_400 and stored.select("data_referencia").distinct().count() > 64
