"""Schemas and column layouts of the payload and of every warehouse layer."""

from __future__ import annotations

from pyspark.sql import types as T

DEFAULT_ZONE = "America/Sao_Paulo"
SOURCE_NAME = "openweather_api"

# The current-weather payload as the API sends it. Integer measures are read as
# doubles so that a stray fraction is rounded on load instead of lost.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.IntegerType()),
                        T.StructField("main", T.StringType()),
                        T.StructField("description", T.StringType()),
                        T.StructField("icon", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("base", T.StringType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField(n, T.DoubleType())
                    for n in ("temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity", "sea_level", "grnd_level")
                ]
            ),
        ),
        T.StructField("visibility", T.DoubleType()),
        T.StructField("wind", T.StructType([T.StructField(n, T.DoubleType()) for n in ("speed", "deg", "gust")])),
        T.StructField("clouds", T.StructType([T.StructField("all", T.DoubleType())])),
        T.StructField("dt", T.LongType()),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("type", T.IntegerType()),
                    T.StructField("id", T.LongType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("sunset", T.LongType()),
                ]
            ),
        ),
        T.StructField("timezone", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cod", T.IntegerType()),
    ]
)

# Landed observations: landing bookkeeping, then the payload fields.
LANDING_FIELDS = [
    T.StructField("landing_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
]
OBSERVATIONS_SCHEMA = T.StructType(LANDING_FIELDS + list(PAYLOAD_SCHEMA.fields))

# Flattened payload field -> raw column, in raw column order. The flattened names
# are the dotted paths produced by flatten_structs; weather_* come from the first
# weather element.
PAYLOAD_RENAMES = {
    "id": "city_id",
    "name": "city_name",
    "sys.country": "country",
    "dt": "datetime",
    "sys.sunrise": "sunrise",
    "sys.sunset": "sunset",
    "weather_id": "weather_id",
    "weather_main": "weather_main",
    "weather_description": "weather_description",
    "main.temp": "temperature",
    "main.feels_like": "feels_like",
    "main.temp_min": "temp_min",
    "main.temp_max": "temp_max",
    "main.pressure": "pressure",
    "main.humidity": "humidity",
    "main.sea_level": "sea_level",
    "main.grnd_level": "grnd_level",
    "wind.speed": "wind_speed",
    "wind.deg": "wind_deg",
    "wind.gust": "wind_gust",
    "clouds.all": "clouds",
    "visibility": "visibility",
    "timezone": "timezone",
    "cod": "code",
    "base": "base",
    "coord.lon": "longitude",
    "coord.lat": "latitude",
    "sys.id": "sys_id",
}

# Epoch-second fields turned into instants (after renaming).
EPOCH_COLUMNS = ("datetime", "sunrise", "sunset")

# Columns dropped from the flattened payload: the whole weather list (its first
# element is spread out), the icon, and the station type.
DROPPED_PAYLOAD_COLUMNS = ("weather", "weather_icon", "sys.type")

# The raw layer, in stored column order, with Spark SQL types.
RAW_COLUMNS = [
    ("city_id", "bigint"),
    ("city_name", "string"),
    ("country", "string"),
    ("datetime", "timestamp"),
    ("sunrise", "timestamp"),
    ("sunset", "timestamp"),
    ("weather_id", "int"),
    ("weather_main", "string"),
    ("weather_description", "string"),
    ("temperature", "double"),
    ("feels_like", "double"),
    ("temp_min", "double"),
    ("temp_max", "double"),
    ("pressure", "int"),
    ("humidity", "int"),
    ("sea_level", "int"),
    ("grnd_level", "int"),
    ("wind_speed", "double"),
    ("wind_deg", "double"),
    ("wind_gust", "double"),
    ("clouds", "int"),
    ("visibility", "int"),
    ("timezone", "int"),
    ("code", "int"),
    ("base", "string"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("sys_id", "bigint"),
    ("ingested_at", "timestamp"),
    ("source_name", "string"),
]
RAW_NAMES = [n for n, _ in RAW_COLUMNS]
PAYLOAD_COLUMNS = RAW_COLUMNS[:28]
PAYLOAD_NAMES = [n for n, _ in PAYLOAD_COLUMNS]
RAW_KEY = ["city_id", "datetime"]
# Payload columns a match overwrites: everything but the key.
OVERWRITTEN_COLUMNS = [n for n in PAYLOAD_NAMES if n not in RAW_KEY]
REQUIRED_COLUMNS = ("city_id", "city_name", "datetime")
# Measures stored as integers: rounded half away from zero on load.
INTEGER_MEASURES = ("pressure", "humidity", "sea_level", "grnd_level", "clouds", "visibility")

# Raw column -> staging (warehouse) column, in order.
STAGING_NAMES = {
    "city_id": "id_cidade",
    "city_name": "cidade",
    "country": "pais",
    "datetime": "data_observacao",
    "sunrise": "nascer_sol",
    "sunset": "por_sol",
    "weather_id": "id_clima",
    "weather_main": "clima_principal",
    "weather_description": "descricao_clima",
    "temperature": "temperatura",
    "feels_like": "sensacao_termica",
    "temp_min": "temperatura_minima",
    "temp_max": "temperatura_maxima",
    "pressure": "pressao",
    "humidity": "umidade",
    "sea_level": "nivel_mar",
    "grnd_level": "nivel_solo",
    "wind_speed": "velocidade_vento",
    "wind_deg": "direcao_vento",
    "wind_gust": "rajada_vento",
    "clouds": "nebulosidade",
    "visibility": "visibilidade",
    "timezone": "fuso_horario",
    "code": "codigo_resposta",
    "base": "base_origem",
    "longitude": "longitude",
    "latitude": "latitude",
    "sys_id": "id_sistema",
    "ingested_at": "data_ingestao",
    "source_name": "fonte_dado",
}

INTERMEDIATE_COLUMNS = [
    ("chave_grao_clima", "string"),
    ("id_cidade", "bigint"),
    ("cidade", "string"),
    ("pais", "string"),
    ("data_observacao", "timestamp_ntz"),
    ("hora_observacao", "timestamp_ntz"),
    ("data_referencia", "timestamp_ntz"),
    ("hora_do_dia", "int"),
    ("id_clima", "int"),
    ("clima_principal", "string"),
    ("descricao_clima", "string"),
    ("temperatura", "double"),
    ("sensacao_termica", "double"),
    ("temperatura_minima", "double"),
    ("temperatura_maxima", "double"),
    ("pressao", "int"),
    ("umidade", "int"),
    ("nivel_mar", "int"),
    ("nivel_solo", "int"),
    ("velocidade_vento", "double"),
    ("direcao_vento", "double"),
    ("rajada_vento", "double"),
    ("nebulosidade", "int"),
    ("visibilidade", "int"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("data_ingestao", "timestamp"),
    ("data_carga_dw", "timestamp"),
]
INTERMEDIATE_NAMES = [n for n, _ in INTERMEDIATE_COLUMNS]

READINGS_COLUMNS = [
    ("chave_grao_clima", "string"),
    ("id_cidade", "bigint"),
    ("cidade", "string"),
    ("pais", "string"),
    ("data_observacao", "timestamp_ntz"),
    ("data_observacao_formatada", "string"),
    ("hora_observacao", "timestamp_ntz"),
    ("data_referencia", "timestamp_ntz"),
    ("hora_do_dia", "int"),
    ("clima_principal", "string"),
    ("descricao_clima", "string"),
    ("temperatura_celsius", "decimal(38,2)"),
    ("sensacao_termica_celsius", "decimal(38,2)"),
    ("umidade", "int"),
    ("pressao", "int"),
    ("velocidade_vento", "decimal(38,2)"),
    ("nebulosidade", "int"),
    ("visibilidade", "int"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("data_carga_dw", "timestamp"),
]
READINGS_NAMES = [n for n, _ in READINGS_COLUMNS]

DAILY_COLUMNS = [
    ("id_cidade", "bigint"),
    ("cidade", "string"),
    ("pais", "string"),
    ("data_referencia", "timestamp_ntz"),
    ("media_temperatura", "double"),
    ("temperatura_minima_dia", "double"),
    ("temperatura_maxima_dia", "double"),
    ("media_umidade", "double"),
    ("media_velocidade_vento", "double"),
    ("quantidade_leituras", "bigint"),
]
DAILY_NAMES = [n for n, _ in DAILY_COLUMNS]
DAILY_KEY = ["id_cidade", "cidade", "pais", "data_referencia"]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string for a column list."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)
