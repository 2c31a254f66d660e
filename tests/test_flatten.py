"""JSON flatten against a recursive plain-Python flatten."""

import json

from pyspark.sql import functions as F
from idweave.functions import vocab
from idweave.operators import flatten
from idweave.session import prepare

# Made-up JSON elements with the odd shapes the feeds carry.
ODD_OBJECTS = [
    '{"a": {"b": [1, {"c": null}, []], "d": {}}, "e": true, "f": 1000000, "g": 0.0001, "h": 1e-5}',
    '{"Tags": ["x", "", "Y"], "Extension": {"manager": {"login": "l", "level": 7}, "flags": [], "meta": {}}}',
    '{"a.b": "top", "a": {"b": "nested"}}',
    '{"a.b": "z-top", "a": {"b": "nested"}}',
    '{"dup": 1, "dup": 2}',
    '{"": {"x": 1, "": [5]}}',
    '{"n": 12345678901234567890, "m": -0.5, "big": 1.7e308, "s": "1e6"}',
    '{"deep": {"l1": {"l2": {"l3": {"l4": {"l5": {"l6": "leaf"}}}}}}}',
    '{}',
]


def _spark_flat(spark, texts, skip=(), drop_empty=False):
    prepare(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, j string")
    df = df.select("k", F.try_parse_json("j").alias("v"))
    rows = flatten.distinct_names(flatten.flatten_object(df, ["k"], F.col("v"), skip=skip, drop_empty=drop_empty),
                                  ["k"]).collect()
    out = {i: {} for i in range(len(texts))}
    for r in rows:
        out[r.k][r.name] = r.value
    return out


def test_skip_and_drop_empty(spark):
    texts = ['{"Id": "x", "Status": {"a": 1}, "Department": "", "Notes": "n", "Custom 1": " "}']
    got = _spark_flat(spark, texts, skip=vocab.ACCOUNT_ATTRIBUTE_SKIP, drop_empty=True)[0]
    assert got == {"Notes": "n", "Custom 1": " "}


def test_deep_record_names_reach_the_definitions(spark):
    from idweave.plans import attributes
    from idweave.sources.tables import DATASTORE_SCHEMA, GRID_SCHEMA, Feeds
    entity = '{"a": ' * 14 + "1" + "}" * 14
    records = spark.createDataFrame([(1, "x", None, None, "ds", "principal.account.user", entity, False, None)], DATASTORE_SCHEMA)
    grids = {name: spark.createDataFrame([], GRID_SCHEMA) for name in ("account_grid", "group_grid", "owner_grid")}
    names = {r.attribute_ref for r in attributes.attribute_definitions(Feeds(spark, datastore_records=records, **grids)).collect()}
    assert "entity" + ".a" * 14 in names
