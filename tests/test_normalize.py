"""The transform step: flattening, first condition, drops, renames and conforming, on edge-case payloads."""

import json

from nimbus.operators.conform import conform_raw
from nimbus.operators.normalize import drop_columns, first_condition, flatten_structs, normalize_observations, rename_columns


def test_generic_flatten_drop_rename(spark):
    df = spark.createDataFrame([((1.0, (2, "x")), [1, 2], "k")], "a struct<b:double, c:struct<d:int, e:string>>, l array<int>, `s.t` string")
    flat = flatten_structs(df)
    assert flat.columns == ["a.b", "a.c.d", "a.c.e", "l", "s.t"]
    assert tuple(flat.first()) == (1.0, 2, "x", [1, 2], "k")
    renamed = rename_columns(drop_columns(flat, ["a.c.e", "missing"]), {"a.b": "b", "absent": "z"})
    assert renamed.columns == ["b", "a.c.d", "l", "s.t"]


def test_first_condition_ignores_later_ones_and_keeps_rows(spark):
    df = spark.createDataFrame(
        [(1, [(500, "Rain", "light rain", "10n"), (701, "Mist", "mist", "50n")]), (2, []), (3, None)],
        "k int, weather array<struct<id:int, main:string, description:string, icon:string>>",
    )
    got = {r.k: (r.weather_id, r.weather_main, r.weather_description, r.weather_icon) for r in first_condition(df).collect()}
    assert got == {1: (500, "Rain", "light rain", "10n"), 2: (None,) * 4, 3: (None,) * 4}
