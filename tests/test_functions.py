"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from vercat.functions import geo
from vercat.functions.jsontext import is_single_json_value
from vercat.functions.stem import STOP_WORDS, stem


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_single_json_value(spark):
    cases = {
        '{"a": 1}': True, ' [1, 2] ': True, '"bare"': True, '{"a":1,"a":2}': True, "3": True,
        '{"a": 1} junk': False, '{"a": 1}{"b": 2}': False, "": False, "   ": False, "{'a': 1}": False,
        '{"a": ': False, "1, 2": False, '{"a":1}]': False, '{"a":1}] junk': False, "1],[2": False, "NaN": False,
        '"' + "x" * 21_000_000 + '"': True,
    }
    df = one_column(spark, list(cases) + [None]).select("v", is_single_json_value(F.col("v")).alias("ok"))
    got = {r["v"]: r["ok"] for r in df.collect()}
    assert got.pop(None) is None
    assert got == cases


def test_stemmer_on_published_examples():
    expected = {
        "caresses": "caress", "ponies": "poni", "ties": "tie", "cats": "cat", "agreed": "agre",
        "plastered": "plaster", "motoring": "motor", "hopping": "hop", "filing": "file", "happy": "happi",
        "generalization": "general", "communication": "communic", "national": "nation", "dying": "die",
        "news": "news", "succeeded": "succeed", "datasets": "dataset", "statistics": "statist",
        "transportation": "transport", "abilities": "abil", "argument": "argument", "eyed": "eye",
    }
    assert {w: stem(w) for w in expected} == expected
    assert {"the", "and", "of", "s", "t", "don"} <= STOP_WORDS and len(STOP_WORDS) == 127


def _areal(spark, texts):
    df = one_column(spark, texts)
    parsed = geo.parse_areal(F.col("v"), is_single_json_value(F.col("v")))
    return {r["v"]: (r["e"], r["c"]) for r in df.select("v", parsed["error"].alias("e"),
                                                        parsed["coordinates"].alias("c")).collect()}


def test_parse_areal_promotes_polygons_and_flags_bad_input(spark):
    square = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
    cases = {
        json.dumps({"type": "Polygon", "coordinates": [square]}): (None, [[[[float(x), float(y)] for x, y in square]]]),
        json.dumps({"type": "MultiPolygon", "coordinates": [[[[x, y, 5] for x, y in square]]]}):
            (None, [[[[float(x), float(y)] for x, y in square]]]),
        json.dumps({"type": "Point", "coordinates": [1, 2]}): ("not_areal", None),
        json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 0]]]}): ("bad_ring", None),
        json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]}): ("bad_ring", None),
        '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0]': ("invalid_json", None),
    }
    assert _areal(spark, list(cases)) == cases


def _keys(spark, rings):
    df = spark.createDataFrame([(i, [[r]]) for i, r in enumerate(rings)],
                               "i int, mp array<array<array<array<double>>>>")
    canon = geo.canonical_multipolygon(F.col("mp"))
    rows = df.select("i", geo.shape_key(canon).alias("k"), geo.multipolygon_crosses_itself(canon).alias("x"))
    return {r["i"]: (r["k"], r["x"]) for r in rows.collect()}


def test_equal_point_sets_share_a_shape_key(spark):
    base = [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
    rotated = [[2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0], [2.0, 0.0]]
    reversed_ring = list(reversed(base))
    repeated = [[0.0, 0.0], [2.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
    collinear = [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
    negative_zero = [[-0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [-0.0, 0.0]]
    other = [[0.0, 0.0], [3.0, 0.0], [3.0, 3.0], [0.0, 3.0], [0.0, 0.0]]
    bow_tie = [[0.0, 0.0], [2.0, 2.0], [2.0, 0.0], [0.0, 2.0], [0.0, 0.0]]
    keys = _keys(spark, [base, rotated, reversed_ring, repeated, collinear, negative_zero, other, bow_tie])
    assert len({keys[i][0] for i in range(6)}) == 1
    assert keys[6][0] != keys[0][0]
    assert [keys[i][1] for i in range(7)] == [False] * 7
    assert keys[7][1] is True


def test_point_geojson_rounds_to_six_decimals(spark):
    df = spark.createDataFrame([([1.23456789, -2.0],), (None,)], "p array<double>")
    got = [r[0] for r in df.select(geo.point_geojson(F.col("p"))).collect()]
    assert json.loads(got[0]) == {"type": "Point", "coordinates": [1.234568, -2.0]}
    assert got[1] is None


def test_words_are_split_before_lower_case(spark):
    from vercat.plans.search import words
    found = spark.createDataFrame([("\u0130stanbul's 3rd ROAD",), (None,)], "t string").select(words(F.col("t")).alias("w")).collect()
    assert [r["w"] for r in found] == [["i\u0307stanbul", "s", "3rd", "road"], None]
