"""Quality checks on made-up frames, and physical-plan properties of the core jobs."""

import contextlib
import datetime as dt
import io

from nimbus.operators.quality import data_tests, duplicate_keys, null_counts, profile_columns
from nimbus.plans import history, layers
from tests.conftest import data_dir


def test_null_counts_and_duplicates(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), ("b", 3)], "k string, v int")
    assert {(r.column_name, r.null_rows, r.passed) for r in null_counts(df, "m", ["k", "v"]).collect()} == {("k", 1, False), ("v", 1, False)}
    assert [(r.k, r.occurrences) for r in duplicate_keys(df, "m", "k").collect()] == [("a", 2)]
    t = {(r.column_name, r.test): (r.failures, r.passed) for r in data_tests({"m": df}, {"m": ["k"]}, {"m": ["k"]}).collect()}
    assert t == {("k", "not_null"): (1, False), ("k", "unique"): (1, False)}


def test_profile_counts_nan_as_present(spark):
    df = spark.createDataFrame([(1, float("nan"), dt.datetime(2020, 1, 1)), (None, None, None)], "a bigint, b double, c timestamp")
    rows = [tuple(r) for r in profile_columns(df).collect()]
    assert rows == [(1, "a", "bigint", 1, 2), (2, "b", "double", 1, 2), (3, "c", "timestamp", 1, 2)]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_core_jobs_run_without_python_and_push_filters(spark):
    where = data_dir("sf0.001")
    for job in (history.daily_city_all_batches, layers.data_tests, history.latest_per_city):
        plan = _plan(job(spark, where))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan
    hour = layers.hour_of_day_query(spark, where)
    assert "ReadSchema: struct<city_id:bigint,datetime:timestamp>" in _plan(hour)
    mark = history.batch_run_summary(spark, where)
    assert "PythonUDF" not in _plan(mark)


def test_incremental_reads_prune_partitions(spark):
    from nimbus.operators.models import intermediate_observations
    from nimbus.plans import inputs
    from nimbus.sources.tables import Warehouse

    wh = Warehouse.create(spark, "t-prune")
    raw = wh.overwrite("raw", inputs.raw_history(spark, data_dir("sf0.001")), cut_lineage=False)
    wh.overwrite("intermediate", intermediate_observations(raw), cut_lineage=False)
    plan = _plan(wh.read_since("raw", dt.date(2018, 11, 20)))
    assert "PartitionFilters: [isnotnull(obs_month#" in plan and "obs_month#" in plan and ">= 2018-11-01" in plan
    assert "PartitionFilters: [isnotnull(dia_local" in _plan(wh.read_since("intermediate", dt.date(2018, 11, 20)))
    assert wh.read_since("raw", dt.date(2018, 11, 20)).count() < raw.count()


def test_mark_loss_report_adds_up_to_both_layers(spark):
    from pyspark.sql import functions as F

    where = data_dir("sf0.001")
    loss = history.daily_mark_loss(spark, where).agg(
        F.sum("full_readings").alias("full"), F.sum("incremental_readings").alias("inc"), F.sum("missing_readings").alias("gap")
    ).first()
    assert loss.full == history.final_raw(spark, where).count()
    assert loss.inc == history.incremental_history(spark, where).count()
    assert loss.gap == loss.full - loss.inc
