"""Keyed writes: latest row per key, upsert and delete-then-insert by key.

All three are shuffle joins or aggregates on the key. Winners are chosen with an
aggregate (``max_by`` over an ordering struct) rather than a window, so that a
key with very many arrivals is combined map-side instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.schemas import OVERWRITTEN_COLUMNS, RAW_KEY, RAW_NAMES


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple. Column order is kept."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    winners = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_winner"))
    return winners.select(*keys, *[F.col(f"_winner.`{c}`").alias(c) for c in rest]).select(df.columns)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = RAW_KEY,
    overwrite: Iterable[str] = (*OVERWRITTEN_COLUMNS, "ingested_at"),
    keep_from_target: Iterable[str] = ("source_name",),
    columns: Sequence[str] = RAW_NAMES,
) -> DataFrame:
    """Insert or overwrite ``batch`` rows (one per key) into ``target`` by key.

    A match overwrites every ``overwrite`` column, NULLs included; columns in
    ``keep_from_target`` keep their stored value; new keys are inserted as given.
    Other target rows are unchanged. An empty batch changes nothing.
    """
    keys = list(keys)
    overwrite = set(overwrite)
    keep = set(keep_from_target)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in columns if c not in keys], F.lit(True).alias("_t"))
    n = batch.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in columns if c not in keys], F.lit(True).alias("_n"))
    j = t.join(n, on=keys, how="full_outer")
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in keep:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_n_{c}")).alias(c))
        elif c in overwrite:
            out.append(F.when(F.col("_n").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.coalesce(F.col(f"_t_{c}"), F.col(f"_n_{c}")).alias(c))
    return j.select(out)


def replace_by_key(target: DataFrame, incoming: DataFrame, key: str = "chave_grao_clima") -> DataFrame:
    """Delete every target row whose key occurs among ``incoming``, then add all incoming rows.

    Incoming rows are not deduplicated: several rows sharing a key all stay.
    A NULL key matches nothing, so such target rows stay.
    """
    touched = incoming.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(touched, on=key, how="left_anti")
    return kept.unionByName(incoming.select(target.columns))
