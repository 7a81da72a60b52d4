"""DuckDB SQL stating what the deterministic jobs return, as an independent check.

Each constant is named for the result it computes and reads the input tables
as views under their own names (``observations``, ``raw_weather``, ``runs``).
Shared steps are common table expressions composed below. Jobs whose output
holds a load time of the run (an open value) have no SQL here.
"""

from __future__ import annotations

ZONE = "America/Sao_Paulo"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _to_int(c: str) -> str:
    return f"CAST(round({_nan_null(c)}) AS INTEGER)"


# Landed payloads flattened and renamed; instants from epoch seconds.
NORMALIZED = """
normalized AS (
  SELECT landing_id, batch_id, landed_at,
    id AS city_id, name AS city_name, struct_extract(sys, 'country') AS country,
    to_timestamp(dt) AS datetime,
    to_timestamp(struct_extract(sys, 'sunrise')) AS sunrise,
    to_timestamp(struct_extract(sys, 'sunset')) AS sunset,
    struct_extract(weather[1], 'id') AS weather_id,
    struct_extract(weather[1], 'main') AS weather_main,
    struct_extract(weather[1], 'description') AS weather_description,
    struct_extract("main", 'temp') AS temperature,
    struct_extract("main", 'feels_like') AS feels_like,
    struct_extract("main", 'temp_min') AS temp_min,
    struct_extract("main", 'temp_max') AS temp_max,
    struct_extract("main", 'pressure') AS pressure,
    struct_extract("main", 'humidity') AS humidity,
    struct_extract("main", 'sea_level') AS sea_level,
    struct_extract("main", 'grnd_level') AS grnd_level,
    struct_extract(wind, 'speed') AS wind_speed,
    struct_extract(wind, 'deg') AS wind_deg,
    struct_extract(wind, 'gust') AS wind_gust,
    struct_extract(clouds, 'all') AS clouds,
    visibility, timezone, cod AS code, base,
    struct_extract(coord, 'lon') AS longitude,
    struct_extract(coord, 'lat') AS latitude,
    struct_extract(sys, 'id') AS sys_id
  FROM observations
)"""

# Typed as the raw table; batches lacking a required value held back whole.
CONFORMED = f"""
held_back AS (
  SELECT DISTINCT batch_id FROM normalized WHERE city_id IS NULL OR city_name IS NULL OR datetime IS NULL
),
conformed AS (
  SELECT landing_id, batch_id, landed_at, city_id, city_name, country, datetime, sunrise, sunset,
    weather_id, weather_main, weather_description,
    {_nan_null('temperature')} AS temperature, {_nan_null('feels_like')} AS feels_like,
    {_nan_null('temp_min')} AS temp_min, {_nan_null('temp_max')} AS temp_max,
    {_to_int('pressure')} AS pressure, {_to_int('humidity')} AS humidity,
    {_to_int('sea_level')} AS sea_level, {_to_int('grnd_level')} AS grnd_level,
    {_nan_null('wind_speed')} AS wind_speed, {_nan_null('wind_deg')} AS wind_deg, {_nan_null('wind_gust')} AS wind_gust,
    {_to_int('clouds')} AS clouds, {_to_int('visibility')} AS visibility,
    timezone, code, base, {_nan_null('longitude')} AS longitude, {_nan_null('latitude')} AS latitude, sys_id
  FROM normalized
  WHERE batch_id NOT IN (SELECT batch_id FROM held_back)
)"""

STAMPED = """
stamped AS (
  SELECT c.*, r.run_ts AS ingested_at, 'openweather_api' AS source_name
  FROM conformed c LEFT JOIN runs r USING (batch_id)
)"""

RAW_PAYLOAD = """city_id, city_name, country, datetime, sunrise, sunset, weather_id, weather_main, weather_description,
  temperature, feels_like, temp_min, temp_max, pressure, humidity, sea_level, grnd_level, wind_speed, wind_deg, wind_gust,
  clouds, visibility, timezone, code, base, longitude, latitude, sys_id"""

# Per key the latest arrival of the latest valid batch.
WINNERS = """
winners AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY city_id, datetime ORDER BY batch_id DESC, landed_at DESC, landing_id DESC) AS rn
    FROM stamped s
  ) WHERE rn = 1
)"""

RAW_FINAL = f"""
raw_final AS (
  SELECT {', '.join('w.' + c.strip() for c in RAW_PAYLOAD.split(','))}, w.ingested_at,
    coalesce(r.source_name, 'openweather_api') AS source_name
  FROM winners w LEFT JOIN raw_weather r ON r.city_id = w.city_id AND r.datetime = w.datetime
  UNION ALL
  SELECT r.* FROM raw_weather r
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.city_id = r.city_id AND w.datetime = r.datetime)
)"""


def intermediate_of(raw: str, name: str = "inter") -> str:
    """The intermediate layer over relation ``raw`` (load time left out)."""
    return f"""
{name} AS (
  SELECT md5(CAST(city_id AS VARCHAR) || '-' || strftime(loc, '%Y-%m-%d %H:%M:%S')) AS chave_grao_clima,
    city_id AS id_cidade, city_name AS cidade, country AS pais,
    loc AS data_observacao, date_trunc('hour', loc) AS hora_observacao,
    CAST(date_trunc('day', loc) AS TIMESTAMP) AS data_referencia, CAST(hour(loc) AS INTEGER) AS hora_do_dia,
    weather_id AS id_clima, weather_main AS clima_principal, weather_description AS descricao_clima,
    temperature AS temperatura, feels_like AS sensacao_termica, temp_min AS temperatura_minima,
    temp_max AS temperatura_maxima, pressure AS pressao, humidity AS umidade, sea_level AS nivel_mar,
    grnd_level AS nivel_solo, wind_speed AS velocidade_vento, wind_deg AS direcao_vento, wind_gust AS rajada_vento,
    clouds AS nebulosidade, visibility AS visibilidade, longitude, latitude, ingested_at AS data_ingestao,
    city_id, datetime
  FROM (SELECT *, date_trunc('second', timezone('{ZONE}', datetime)) AS loc FROM {raw})
)"""


def _round2(c: str) -> str:
    return f"CAST(round(CAST(printf('%.15g', {c}) AS DECIMAL(38,12)), 2) AS DECIMAL(38,2))"


def readings_of(inter: str, name: str = "readings") -> str:
    return f"""
{name} AS (
  SELECT chave_grao_clima, id_cidade, cidade, pais, data_observacao,
    strftime(data_observacao, '%Y-%m-%d %H:%M:%S') AS data_observacao_formatada,
    hora_observacao, data_referencia, hora_do_dia, clima_principal, descricao_clima,
    {_round2('temperatura')} AS temperatura_celsius, {_round2('sensacao_termica')} AS sensacao_termica_celsius,
    umidade, pressao, {_round2('velocidade_vento')} AS velocidade_vento, nebulosidade, visibilidade, latitude, longitude
  FROM {inter}
)"""


def daily_of(inter: str, name: str = "daily") -> str:
    return f"""
{name} AS (
  SELECT id_cidade, cidade, pais, data_referencia,
    avg(temperatura) AS media_temperatura, min(temperatura_minima) AS temperatura_minima_dia,
    max(temperatura_maxima) AS temperatura_maxima_dia, avg(CAST(umidade AS DOUBLE)) AS media_umidade,
    avg(velocidade_vento) AS media_velocidade_vento, count(*) AS quantidade_leituras
  FROM {inter} GROUP BY id_cidade, cidade, pais, data_referencia
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


ALL_BATCHES = (NORMALIZED, CONFORMED, STAMPED, WINNERS, RAW_FINAL)
DAILY_COLUMNS = "id_cidade, cidade, pais, data_referencia, media_temperatura, temperatura_minima_dia, temperatura_maxima_dia, media_umidade, media_velocidade_vento, quantidade_leituras"

STAGING_OBSERVATIONS_SQL = """
SELECT city_id AS id_cidade, city_name AS cidade, country AS pais, datetime AS data_observacao, sunrise AS nascer_sol,
  sunset AS por_sol, weather_id AS id_clima, weather_main AS clima_principal, weather_description AS descricao_clima,
  temperature AS temperatura, feels_like AS sensacao_termica, temp_min AS temperatura_minima, temp_max AS temperatura_maxima,
  pressure AS pressao, humidity AS umidade, sea_level AS nivel_mar, grnd_level AS nivel_solo, wind_speed AS velocidade_vento,
  wind_deg AS direcao_vento, wind_gust AS rajada_vento, clouds AS nebulosidade, visibility AS visibilidade,
  timezone AS fuso_horario, code AS codigo_resposta, base AS base_origem, longitude, latitude, sys_id AS id_sistema,
  ingested_at AS data_ingestao, source_name AS fonte_dado
FROM raw_weather"""

LOCAL_WALL_CLOCK_SQL = f"SELECT city_id, datetime, timezone('{ZONE}', datetime) AS local_time FROM raw_weather"

TIME_BUCKETS_SQL = f"""
SELECT city_id, datetime, date_trunc('second', l) AS local_second, date_trunc('hour', l) AS local_hour,
  CAST(date_trunc('day', l) AS TIMESTAMP) AS local_day
FROM (SELECT city_id, datetime, timezone('{ZONE}', datetime) AS l FROM raw_weather)"""

HOUR_OF_DAY_SQL = f"SELECT city_id, datetime, CAST(hour(timezone('{ZONE}', datetime)) AS INTEGER) AS hora_do_dia FROM raw_weather"

GRAIN_KEY_SQL = _with(intermediate_of("raw_weather")) + "\nSELECT city_id, datetime, chave_grao_clima FROM inter"

FORMAT_TIMESTAMP_SQL = _with(intermediate_of("raw_weather")) + "\nSELECT city_id, datetime, strftime(data_observacao, '%Y-%m-%d %H:%M:%S') AS data_observacao_formatada FROM inter"

ROUND_MEASURES_SQL = f"""
SELECT city_id, datetime, {_round2('temperature')} AS temperatura_celsius,
  {_round2('feels_like')} AS sensacao_termica_celsius, {_round2('wind_speed')} AS velocidade_vento
FROM raw_weather"""

HIGH_WATER_MARK_SQL = _with(intermediate_of("raw_weather")) + "\nSELECT coalesce(max(data_observacao), TIMESTAMP '1900-01-01 00:00:00') AS mark FROM inter"

MART_DAILY_CITY_SQL = _with(intermediate_of("raw_weather"), daily_of("inter")) + "\nSELECT * FROM daily"

_LAYERS_OVER_RAW = (intermediate_of("raw_weather"), readings_of("inter"))

CHECK_NOT_NULL_SQL = _with(*_LAYERS_OVER_RAW) + """
SELECT model, column_name, null_rows, null_rows = 0 AS passed FROM (
  SELECT 'staging' AS model, 'id_cidade' AS column_name, count(*) FILTER (WHERE city_id IS NULL) AS null_rows FROM raw_weather
  UNION ALL SELECT 'staging', 'data_observacao', count(*) FILTER (WHERE datetime IS NULL) FROM raw_weather
  UNION ALL SELECT 'intermediate', 'chave_grao_clima', count(*) FILTER (WHERE chave_grao_clima IS NULL) FROM inter
  UNION ALL SELECT 'intermediate', 'id_cidade', count(*) FILTER (WHERE id_cidade IS NULL) FROM inter
  UNION ALL SELECT 'intermediate', 'data_observacao', count(*) FILTER (WHERE data_observacao IS NULL) FROM inter
  UNION ALL SELECT 'readings', 'chave_grao_clima', count(*) FILTER (WHERE chave_grao_clima IS NULL) FROM readings
)"""

CHECK_UNIQUE_SQL = _with(*_LAYERS_OVER_RAW) + """
SELECT 'intermediate' AS model, chave_grao_clima, count(*) AS occurrences FROM inter
WHERE chave_grao_clima IS NOT NULL GROUP BY chave_grao_clima HAVING count(*) > 1
UNION ALL
SELECT 'readings', chave_grao_clima, count(*) FROM readings
WHERE chave_grao_clima IS NOT NULL GROUP BY chave_grao_clima HAVING count(*) > 1"""

DATA_TESTS_SQL = _with(*_LAYERS_OVER_RAW) + """
SELECT model, column_name, test, failures, failures = 0 AS passed FROM (
  SELECT 'staging' AS model, 'id_cidade' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE city_id IS NULL) AS failures FROM raw_weather
  UNION ALL SELECT 'staging', 'data_observacao', 'not_null', count(*) FILTER (WHERE datetime IS NULL) FROM raw_weather
  UNION ALL SELECT 'intermediate', 'chave_grao_clima', 'not_null', count(*) FILTER (WHERE chave_grao_clima IS NULL) FROM inter
  UNION ALL SELECT 'intermediate', 'id_cidade', 'not_null', count(*) FILTER (WHERE id_cidade IS NULL) FROM inter
  UNION ALL SELECT 'intermediate', 'data_observacao', 'not_null', count(*) FILTER (WHERE data_observacao IS NULL) FROM inter
  UNION ALL SELECT 'readings', 'chave_grao_clima', 'not_null', count(*) FILTER (WHERE chave_grao_clima IS NULL) FROM readings
  UNION ALL SELECT 'intermediate', 'chave_grao_clima', 'unique', count(*) FROM (
    SELECT chave_grao_clima FROM inter WHERE chave_grao_clima IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'readings', 'chave_grao_clima', 'unique', count(*) FROM (
    SELECT chave_grao_clima FROM readings WHERE chave_grao_clima IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)"""

FIRST_CONDITION_SQL = """
SELECT landing_id, struct_extract(weather[1], 'id') AS weather_id, struct_extract(weather[1], 'main') AS weather_main,
  struct_extract(weather[1], 'description') AS weather_description, struct_extract(weather[1], 'icon') AS weather_icon
FROM observations"""

EPOCH_TO_TIMESTAMP_SQL = """
SELECT landing_id, to_timestamp(dt) AS datetime, to_timestamp(struct_extract(sys, 'sunrise')) AS sunrise,
  to_timestamp(struct_extract(sys, 'sunset')) AS sunset
FROM observations"""

NORMALIZE_OBSERVATIONS_SQL = _with(NORMALIZED) + "\nSELECT * FROM normalized"
PARQUET_HANDOFF_SQL = NORMALIZE_OBSERVATIONS_SQL
CONFORM_RAW_SQL = _with(NORMALIZED, CONFORMED) + "\nSELECT * FROM conformed"
STAMP_AUDIT_COLUMNS_SQL = _with(NORMALIZED, CONFORMED, STAMPED) + "\nSELECT * FROM stamped"

ENFORCE_RAW_CONSTRAINTS_SQL = _with(NORMALIZED) + """
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE city_id IS NULL) AS null_city_id,
  count(*) FILTER (WHERE city_name IS NULL) AS null_city_name, count(*) FILTER (WHERE datetime IS NULL) AS null_datetime
FROM normalized GROUP BY batch_id
HAVING count(*) FILTER (WHERE city_id IS NULL OR city_name IS NULL OR datetime IS NULL) > 0"""

NEWER_THAN_MARK_SQL = _with(NORMALIZED, CONFORMED, intermediate_of("raw_weather")) + f"""
SELECT landing_id, city_id, datetime, timezone('{ZONE}', datetime) AS local_time FROM conformed
WHERE timezone('{ZONE}', datetime) > (SELECT coalesce(max(data_observacao), TIMESTAMP '1900-01-01') FROM inter)"""

RAW_AFTER_ALL_BATCHES_SQL = _with(*ALL_BATCHES) + "\nSELECT * FROM raw_final"
STREAM_RAW_UPSERT_SQL = RAW_AFTER_ALL_BATCHES_SQL

REPLAY_LANDING_SQL = _with(NORMALIZED, CONFORMED, STAMPED, WINNERS) + f"\nSELECT {RAW_PAYLOAD}, ingested_at, source_name FROM winners"

_LAST_BATCH = "(SELECT max(batch_id) FROM observations)"
_ONE_BATCH = (
    NORMALIZED.replace("FROM observations\n", f"FROM observations WHERE batch_id = {_LAST_BATCH}\n"),
    CONFORMED,
    STAMPED,
    WINNERS,
    RAW_FINAL,
)
UPSERT_RAW_SQL = _with(*_ONE_BATCH) + "\nSELECT * FROM raw_final"
ETL_TO_RAW_RUN_SQL = UPSERT_RAW_SQL

JDBC_ROUNDTRIP_SQL = "SELECT * FROM raw_weather"

_MODELS_AFTER_ALL = (*ALL_BATCHES, intermediate_of("raw_final"), readings_of("inter"), daily_of("inter"))

DAILY_CITY_ALL_BATCHES_SQL = _with(*_MODELS_AFTER_ALL) + "\nSELECT * FROM daily"

LAYER_COUNTS_SQL = _with(*_MODELS_AFTER_ALL) + """
SELECT 'raw' AS layer, count(*) AS row_count FROM raw_final
UNION ALL SELECT 'staging', count(*) FROM raw_final
UNION ALL SELECT 'intermediate', count(*) FROM inter
UNION ALL SELECT 'readings', count(*) FROM readings
UNION ALL SELECT 'daily', count(*) FROM daily"""

LATEST_READINGS_SQL = _with(*_MODELS_AFTER_ALL) + """
SELECT id_cidade, cidade, data_observacao, temperatura_celsius, umidade FROM readings
ORDER BY data_observacao DESC NULLS FIRST, id_cidade, chave_grao_clima LIMIT 20"""

LATEST_INTERMEDIATE_SQL = _with(*_MODELS_AFTER_ALL) + """
SELECT id_cidade, cidade, data_observacao, temperatura FROM inter
ORDER BY data_observacao DESC NULLS FIRST, id_cidade, chave_grao_clima LIMIT 20"""

LATEST_READING_TIMES_SQL = _with(*_MODELS_AFTER_ALL) + """
SELECT data_observacao, data_observacao_formatada FROM readings
ORDER BY data_observacao DESC NULLS FIRST, id_cidade, chave_grao_clima LIMIT 5"""

LATEST_DAILY_SQL = _with(*_MODELS_AFTER_ALL) + f"""
SELECT {DAILY_COLUMNS} FROM daily
ORDER BY data_referencia DESC NULLS FIRST, id_cidade ASC NULLS FIRST, cidade ASC NULLS FIRST, pais ASC NULLS FIRST LIMIT 20"""

LATEST_PER_CITY_SQL = _with(*ALL_BATCHES, intermediate_of("(SELECT * FROM raw_final QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY datetime DESC) = 1)"), readings_of("inter")) + """
SELECT id_cidade, cidade, pais, data_observacao, clima_principal, temperatura_celsius, umidade, velocidade_vento FROM readings"""

GRAIN_KEY_COLLISIONS_SQL = _with(*ALL_BATCHES, intermediate_of("raw_final")) + """
SELECT city_id, chave_grao_clima, data_observacao AS local_time, count(*) AS instants,
  min(datetime) AS first_instant, max(datetime) AS last_instant
FROM inter GROUP BY city_id, chave_grao_clima, data_observacao HAVING count(*) > 1"""

CORRECTION_VERSIONS_SQL = _with(NORMALIZED, CONFORMED) + f"""
SELECT city_id, datetime, count(*) AS arrivals,
  count(DISTINCT ({RAW_PAYLOAD.replace('city_id, ', '', 1).replace('datetime, ', '', 1)})) AS versions,
  arg_max(landing_id, (landed_at, landing_id)) AS winner_landing_id,
  min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM conformed GROUP BY city_id, datetime HAVING count(*) > 1"""

CITY_IDENTITY_DRIFT_SQL = _with(NORMALIZED, CONFORMED) + """
SELECT city_id, count(DISTINCT (city_name, country)) AS variants, list_sort(list(DISTINCT city_name)) AS names,
  min(datetime) AS first_seen, max(datetime) AS last_seen
FROM conformed GROUP BY city_id HAVING count(DISTINCT (city_name, country)) > 1"""

BATCH_RUN_SUMMARY_SQL = _with(NORMALIZED) + """,
per_batch AS (
  SELECT batch_id, count(*) AS rows,
    count(*) FILTER (WHERE city_id IS NULL OR city_name IS NULL OR datetime IS NULL) > 0 AS failed
  FROM normalized GROUP BY batch_id
),
valid_keys AS (
  SELECT DISTINCT n.batch_id, n.city_id, n.datetime FROM normalized n JOIN per_batch p USING (batch_id) WHERE NOT p.failed
),
first_seen AS (
  SELECT city_id, datetime, min(batch_id) AS first_batch FROM valid_keys GROUP BY city_id, datetime
),
inserted AS (
  SELECT first_batch AS batch_id, count(*) AS inserted FROM first_seen f
  WHERE NOT EXISTS (SELECT 1 FROM raw_weather r WHERE r.city_id = f.city_id AND r.datetime = f.datetime)
  GROUP BY first_batch
),
touched AS (SELECT batch_id, count(*) AS keys FROM valid_keys GROUP BY batch_id),
summary AS (
  SELECT p.batch_id, p.rows, p.failed,
    CASE WHEN p.failed THEN 0 ELSE coalesce(i.inserted, 0) END AS inserted,
    CASE WHEN p.failed THEN 0 ELSE coalesce(t.keys, 0) - coalesce(i.inserted, 0) END AS overwritten
  FROM per_batch p LEFT JOIN inserted i USING (batch_id) LEFT JOIN touched t USING (batch_id)
)
SELECT s.batch_id, r.run_ts, s.rows, s.failed, CAST(s.inserted AS BIGINT) AS inserted, CAST(s.overwritten AS BIGINT) AS overwritten,
  CAST((SELECT count(*) FROM raw_weather) + sum(s.inserted) OVER (ORDER BY s.batch_id) AS BIGINT) AS raw_rows
FROM summary s LEFT JOIN runs r USING (batch_id)"""

def _incremental_history_ctes() -> tuple:
    return (
        NORMALIZED,
        CONFORMED,
        STAMPED,
        WINNERS,
        RAW_FINAL,
        intermediate_of("raw_weather", "inter0"),
        """
per_batch_winners AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY city_id, datetime, batch_id ORDER BY landed_at DESC, landing_id DESC) AS rn
    FROM stamped s
  ) WHERE rn = 1
),
batch_max AS (
  SELECT batch_id, max(timezone('America/Sao_Paulo', datetime)) AS bmax FROM per_batch_winners GROUP BY batch_id
),
marks AS (
  SELECT batch_id, greatest(
    (SELECT coalesce(max(data_observacao), TIMESTAMP '1900-01-01') FROM inter0),
    coalesce(max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1900-01-01')
  ) AS mark
  FROM batch_max
),
selected_rows AS (
  SELECT w.* FROM per_batch_winners w JOIN marks m USING (batch_id)
  WHERE timezone('America/Sao_Paulo', w.datetime) > m.mark
)""",
        intermediate_of("selected_rows", "inserted_image"),
        """
all_rows AS (
  SELECT i.*, -1 AS step FROM inter0 i
  UNION ALL
  SELECT n.*, s.batch_id AS step FROM inserted_image n JOIN selected_rows s ON s.city_id = n.city_id AND s.datetime = n.datetime
),
inc_final AS (
  SELECT * EXCLUDE (step, last_step) FROM (
    SELECT *, max(step) OVER (PARTITION BY chave_grao_clima) AS last_step FROM all_rows
  ) WHERE step = last_step
)""",
    )


STREAM_DAILY_CITY_SQL = _with(*_incremental_history_ctes(), daily_of("inc_final", "inc_daily")) + "\nSELECT * FROM inc_daily"

_COMPARED = [
    "chave_grao_clima", "id_cidade", "cidade", "pais", "data_observacao", "hora_observacao", "data_referencia",
    "hora_do_dia", "id_clima", "clima_principal", "descricao_clima", "temperatura", "sensacao_termica",
    "temperatura_minima", "temperatura_maxima", "pressao", "umidade", "nivel_mar", "nivel_solo", "velocidade_vento",
    "direcao_vento", "rajada_vento", "nebulosidade", "visibilidade", "longitude", "latitude", "data_ingestao",
]

LATE_ROWS_DROPPED_SQL = _with(*_incremental_history_ctes(), intermediate_of("raw_final", "final_image")) + f"""
SELECT f.city_id, f.datetime, f.data_observacao AS local_time, f.data_ingestao AS ingested_at FROM final_image f
WHERE NOT EXISTS (
  SELECT 1 FROM inc_final i WHERE {' AND '.join(f'i.{c} IS NOT DISTINCT FROM f.{c}' for c in _COMPARED)}
)"""

PROFILE_COLUMNS_SQL = _with(NORMALIZED) + ",\ncounts AS (SELECT count(*) AS n, " + ", ".join(
    f"count({c}) AS c{i}"
    for i, c in enumerate(
        ["landing_id", "batch_id", "landed_at"] + [c.strip() for c in RAW_PAYLOAD.split(",")]
    )
) + " FROM normalized)\n" + "\nUNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, c{i} AS non_null, n AS rows FROM counts"
    for i, (c, t) in enumerate(
        [
            ("landing_id", "bigint"), ("batch_id", "bigint"), ("landed_at", "timestamp"), ("city_id", "bigint"),
            ("city_name", "string"), ("country", "string"), ("datetime", "timestamp"), ("sunrise", "timestamp"),
            ("sunset", "timestamp"), ("weather_id", "int"), ("weather_main", "string"), ("weather_description", "string"),
            ("temperature", "double"), ("feels_like", "double"), ("temp_min", "double"), ("temp_max", "double"),
            ("pressure", "double"), ("humidity", "double"), ("sea_level", "double"), ("grnd_level", "double"),
            ("wind_speed", "double"), ("wind_deg", "double"), ("wind_gust", "double"), ("clouds", "double"),
            ("visibility", "double"), ("timezone", "int"), ("code", "int"), ("base", "string"), ("longitude", "double"),
            ("latitude", "double"), ("sys_id", "bigint"),
        ]
    )
)


RAW_ROW_VERSIONS_SQL = (
    _with(NORMALIZED, CONFORMED, STAMPED)
    + f""", written AS (
  SELECT r.*, NULL::BIGINT AS batch_id FROM raw_weather r
  UNION ALL
  SELECT {RAW_PAYLOAD}, ingested_at, 'openweather_api', batch_id FROM stamped
  QUALIFY row_number() OVER (PARTITION BY city_id, datetime, batch_id ORDER BY landed_at DESC, landing_id DESC) = 1
)
SELECT * REPLACE (first_value(source_name) OVER k AS source_name), lead(batch_id) OVER k AS replaced_by
FROM written WINDOW k AS (PARTITION BY city_id, datetime ORDER BY batch_id NULLS FIRST)"""
)

MISSING_DAYS_SQL = (
    _with(*ALL_BATCHES, intermediate_of("raw_final"))
    + """, present AS (SELECT DISTINCT id_cidade, data_referencia::DATE AS day FROM inter),
spans AS (SELECT id_cidade, unnest(generate_series(min(day), (SELECT max(day) FROM present), INTERVAL 1 DAY))::DATE AS day FROM present GROUP BY 1),
absent AS (
  SELECT s.id_cidade, s.day, s.day - row_number() OVER (PARTITION BY s.id_cidade ORDER BY s.day)::INTEGER AS run
  FROM spans s ANTI JOIN present p ON p.id_cidade = s.id_cidade AND p.day = s.day
)
SELECT id_cidade, min(day)::TIMESTAMP AS first_day, max(day)::TIMESTAMP AS last_day, count(*) AS days FROM absent GROUP BY id_cidade, run"""
)

FETCH_RETRY_OUTCOMES_SQL = """
WITH attempts AS (SELECT * FROM fetch_attempts QUALIFY row_number() OVER (PARTITION BY attempt_id) = 1),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY city_id, request_id ORDER BY attempted_at DESC, attempt_id DESC) AS back,
    min(attempted_at) OVER (PARTITION BY city_id, request_id) AS first, count(*) OVER (PARTITION BY city_id, request_id) AS n
  FROM attempts
)
SELECT city_id, date_trunc('hour', first) AS hour, status AS final_status, count(*) AS requests, count(*) FILTER (n > 1) AS retried,
  sum(n)::BIGINT AS attempts, (sum(n) - count(*))::BIGINT AS retries
FROM ordered WHERE back = 1 GROUP BY ALL"""


def reference_sql() -> dict[str, str]:
    """Job name -> SQL, for every constant above named ``<JOB>_SQL``."""
    return {name[: -len("_SQL")].lower(): sql for name, sql in globals().items() if name.endswith("_SQL") and isinstance(sql, str)}
