"""Publish a warehouse's layers in Spark's catalog under the layer namespaces.

``raw``, ``intermediate`` and ``mart`` are created as given (no prefix),
idempotently; stored layers become external Parquet tables over their folders
(partitions recovered from the folders) and the staging and daily models
become views, so readers can query ``mart.mart_weather_readings`` by name.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from nimbus.schemas import DAILY_KEY, INTERMEDIATE_COLUMNS, RAW_COLUMNS, READINGS_COLUMNS, STAGING_NAMES, ddl
from nimbus.sources.tables import Warehouse

NAMESPACES = ("raw", "intermediate", "mart")
TABLES = {
    "raw.weather_observations": ("raw", RAW_COLUMNS, "obs_month"),
    "intermediate.int_weather_observations": ("intermediate", INTERMEDIATE_COLUMNS, "dia_local"),
    "mart.mart_weather_readings": ("readings", READINGS_COLUMNS, "dia_local"),
}


def ensure_layers(spark: SparkSession, wh: Warehouse) -> None:
    """Create the namespaces and the layer tables if they do not exist yet; refresh their partitions.

    A table that names another warehouse's folder is pointed to this one. Tables are external, so no files are touched.
    """
    for ns in NAMESPACES:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}`")
    for name, (layer, columns, part) in TABLES.items():
        if spark.catalog.tableExists(name):
            described = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()
            if urlparse(described["data_type"]).path != urlparse(wh.path(layer)).path:
                spark.sql(f"DROP TABLE {name}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl(columns)}, `{part}` date) "
            f"USING parquet PARTITIONED BY (`{part}`) LOCATION '{wh.path(layer)}'"
        )
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.sql(f"REFRESH TABLE {name}")


def publish_views(spark: SparkSession) -> None:
    """(Re)publish the staging and daily models as views over the catalog tables."""
    renames = ", ".join(f"`{r}` AS `{s}`" for r, s in STAGING_NAMES.items())
    spark.sql(f"CREATE OR REPLACE VIEW raw.stg_weather_observations AS SELECT {renames} FROM raw.weather_observations")
    keys = ", ".join(DAILY_KEY)
    spark.sql(
        f"""CREATE OR REPLACE VIEW mart.mart_weather_daily_city AS
        SELECT {keys},
          avg(temperatura) AS media_temperatura,
          min(temperatura_minima) AS temperatura_minima_dia,
          max(temperatura_maxima) AS temperatura_maxima_dia,
          avg(CAST(umidade AS DOUBLE)) AS media_umidade,
          avg(velocidade_vento) AS media_velocidade_vento,
          count(*) AS quantidade_leituras
        FROM intermediate.int_weather_observations
        GROUP BY {keys}"""
    )


def published_objects(spark: SparkSession) -> DataFrame:
    """What a session that took no part in the load finds by name: each table and view with the rows it gives now."""
    reader = spark.newSession()
    names = [(*name.split("."), "table") for name in TABLES] + [("raw", "stg_weather_observations", "view"), ("mart", "mart_weather_daily_city", "view")]
    rows = [(schema, name, kind, reader.table(f"{schema}.{name}").count()) for schema, name, kind in names]
    return spark.createDataFrame(rows, "schema_name string, object_name string, kind string, row_count bigint")
