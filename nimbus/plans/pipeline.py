"""Fetched responses in, refreshed warehouse layers out: one batch end to end, or the whole response log.

Accepted payloads are landed first (JSON lines in the batch's folder, so the
batch can be replayed), read back from the landing folder, parsed with the
fixed payload schema, then go through the same cycle as landed observations:
validation, raw upsert and the incremental model refresh.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.operators.responses import parse_payload_text, parsed_payloads, payload_objects
from nimbus.plans.cycle import CycleReport, run_cycle
from nimbus.schemas import DEFAULT_ZONE, PAYLOAD_SCHEMA
from nimbus.sources.payloads import land_payloads, read_landed
from nimbus.sources.tables import Warehouse

log = logging.getLogger("nimbus")

# A body is shorter than 2^31 bytes and a payload object takes at least seven of
# them, so a payload's number within its response fits in 29 bits.
ELEMENT_BITS = 29


def landed_observations(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Land the accepted payloads of ``responses`` and read them back as observation rows.

    ``landing_id`` numbers each payload (response id and position), ``landed_at``
    is the response's request time, so later fetches win on the same key.
    """
    path = wh.path("landing_json")
    land_payloads(payload_objects(responses), path)
    landed = read_landed(wh.spark, path).join(responses.select("batch_id").distinct(), "batch_id", "left_semi")
    parsed = parse_payload_text(landed.select("response_id", "element_index", "batch_id", "payload"))
    arrivals = responses.select("response_id", F.col("requested_at").alias("landed_at"))
    rows = parsed.join(arrivals, "response_id")
    return rows.select(
        (F.shiftleft("response_id", ELEMENT_BITS) + F.col("element_index")).alias("landing_id"),
        "batch_id",
        "landed_at",
        *[f.name for f in PAYLOAD_SCHEMA.fields],
    )


def run_pipeline(wh: Warehouse, responses: DataFrame, runs: DataFrame, zone: str = DEFAULT_ZONE, models: bool = True) -> CycleReport:
    """Land, normalise, upsert and refresh for the responses of one fetch batch."""
    rows = landed_observations(wh, responses).checkpoint(eager=True)
    return run_cycle(wh, rows, runs, zone=zone, models=models)


def fetch_batch_pipeline(spark, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The newest fetch batch of the response log run end to end over the stored raw history.

    Raw starts as the stored history with first builds of the models over it;
    the batch's accepted payloads are landed, parsed, upserted and the models
    refreshed. Returns the readings layer after the run.
    """
    from nimbus.plans import inputs
    from nimbus.plans.cycle import refresh_models
    from nimbus.schemas import RAW_NAMES
    from nimbus.session import pin_utc
    from nimbus.sources.tables import read_table

    responses = read_table(pin_utc(spark), data_dir, "responses")
    if batch_id is None:
        batch_id = responses.agg(F.max("batch_id")).first()[0]
    wh = Warehouse.create(spark, f"pipeline-{batch_id}")
    wh.overwrite("raw", inputs.raw_history(spark, data_dir).select(RAW_NAMES), cut_lineage=False)
    refresh_models(wh)
    run_pipeline(wh, responses.where(F.col("batch_id") == F.lit(batch_id)), inputs.runs(spark, data_dir))
    return wh.read("readings")


def load_responses(wh: Warehouse, responses: DataFrame, runs: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Load any number of fetch batches into a warehouse that has a raw layer, then rebuild the models; returns the readings.

    Rejected responses are kept in ``rejected_responses`` and failed batches in ``quarantine``, each with the reason. Within a
    batch the last payload of the last response wins. Loading the same responses again gives the same rows.
    """
    from nimbus.plans.cycle import full_refresh
    from nimbus.plans.history import replay_batches

    rejected = parsed_payloads(responses).where("not accepted").select(*responses.columns, "reason")
    log.info("%d responses rejected", wh.overwrite("rejected_responses", rejected, cut_lineage=False).count())
    # The payload's number alone orders the arrivals of a batch.
    rows = landed_observations(wh, responses).withColumn("landed_at", F.lit(None).cast("timestamp")).checkpoint(eager=True)
    raw = wh.read("raw").checkpoint(eager=True)
    replay_batches(wh.spark, rows, runs, raw, warehouse=wh)
    log.info("%d batches failed", wh.count("quarantine"))
    return full_refresh(wh, zone)


def fetch_log_to_warehouse(spark, data_dir: str) -> DataFrame:
    """The whole response log loaded over the stored raw history in one run; returns the readings layer."""
    from nimbus.plans import inputs
    from nimbus.schemas import RAW_NAMES
    from nimbus.session import pin_utc
    from nimbus.sources.tables import read_table

    wh = Warehouse.create(pin_utc(spark), "fetch-log")
    wh.overwrite("raw", inputs.raw_history(spark, data_dir).select(RAW_NAMES), cut_lineage=False)
    return load_responses(wh, read_table(spark, data_dir, "responses"), inputs.runs(spark, data_dir))
