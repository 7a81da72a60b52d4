"""From nested payloads to flat, renamed observation rows.

The steps mirror a JSON-normalise transform: flatten nested objects to dotted
names, spread the first weather condition, drop what is not stored, rename and
turn epoch seconds into instants. Catalyst collapses the chain into one
projection, so this is a single narrow stage with nested-field pruning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.functions import epoch_to_timestamp
from nimbus.schemas import DROPPED_PAYLOAD_COLUMNS, EPOCH_COLUMNS, PAYLOAD_RENAMES

LANDING_COLUMNS = ("landing_id", "batch_id", "landed_at")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_structs(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Flatten nested struct columns to dotted names (``main.temp``); arrays stay whole.

    Columns named in ``keep`` pass through untouched.
    """
    keep = set(keep)
    out = []

    def walk(prefix: list[str], dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType) and prefix[0] not in keep:
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType)
        else:
            path = ".".join(_quote(p) for p in prefix)
            out.append(F.col(path).alias(".".join(prefix)))

    for field in df.schema.fields:
        walk([field.name], field.dataType)
    return df.select(out)


def first_condition(df: DataFrame, list_column: str = "weather", prefix: str = "weather_") -> DataFrame:
    """Spread the first element of the condition list into four columns.

    A NULL or empty list gives NULLs and keeps the row; later elements are ignored.
    ``get`` returns NULL out of bounds, where ``[0]`` would raise under ANSI mode.
    """
    first = F.get(F.col(_quote(list_column)), 0)
    return df.withColumns({f"{prefix}{f}": first.getField(f) for f in ("id", "main", "description", "icon")})


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact name; absent names are ignored."""
    names = [n for n in names if n in df.columns]
    return df.select([F.col(_quote(c)) for c in df.columns if c not in names])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by exact name; names not present are ignored."""
    return df.select([F.col(_quote(c)).alias(mapping.get(c, c)) for c in df.columns])


def epoch_columns_to_timestamps(df: DataFrame, names: Iterable[str] = EPOCH_COLUMNS) -> DataFrame:
    """Epoch seconds to UTC instants for the named columns that are present."""
    return df.withColumns({n: epoch_to_timestamp(n) for n in names if n in df.columns})


def normalize_observations(
    payloads: DataFrame, passthrough: Iterable[str] = LANDING_COLUMNS, keep_unknown: bool = False
) -> DataFrame:
    """Nested payload rows -> flat observation rows under raw column names.

    ``passthrough`` columns (landing bookkeeping) lead the output unchanged; then
    the 28 payload columns in raw order. Measures stay double (NaN included).
    With ``keep_unknown`` the flattened fields the mapping does not know are kept
    at the end, for drift reports; the conform step discards them.
    """
    passthrough = [c for c in passthrough if c in payloads.columns]
    flat = flatten_structs(payloads, keep=passthrough)
    flat = first_condition(flat)
    flat = drop_columns(flat, DROPPED_PAYLOAD_COLUMNS)
    flat = rename_columns(flat, PAYLOAD_RENAMES)
    known = list(PAYLOAD_RENAMES.values())
    missing = [c for c in known if c not in flat.columns]
    if missing:
        raise ValueError(f"payload lacks fields for columns: {missing}")
    flat = epoch_columns_to_timestamps(flat)
    extra = [c for c in flat.columns if c not in known and c not in passthrough] if keep_unknown else []
    return flat.select([F.col(_quote(c)) for c in passthrough + known + extra])
