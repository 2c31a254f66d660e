"""Recursive flatten of JSON values to dotted name/value attributes.

Nested object keys join with '.', list items join by their 0-based index,
null leaves read as '', other leaves through :func:`numbers.scalar_text` and
:func:`numbers.with_float_text`, and empty objects or lists yield nothing.

Each nesting level is one ``LATERAL variant_explode_outer`` over the rows of
the level above: containers fan out into one row per child, leaves pass
through unchanged, marked so that no later level inspects them again.  All levels run inside the same stage (no shuffle), and
leaf text is computed once at the end on top-level columns, numbers in
projections of their own (see :func:`numbers.with_float_text`).  What is still
nested below ``SQL_DEPTH`` levels is taken apart by a small Arrow function, so
values of any depth get their full names.

Two leaves of one value may flatten to the same name (a dotted top-level key
next to the same nested path).  This module keeps both rows; callers that need
one value per name keep the greatest (see :func:`distinct_names`).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from idweave.functions import numbers

SQL_DEPTH = 8

_PATH, _X, _TEXT, _LEAF = "__path", "__x", "__text", "__is_leaf"

_LEVEL_SQL = """(
SELECT {keys},
  CASE WHEN t.pos IS NULL THEN s.{path}
       WHEN t.key IS NULL THEN concat(s.{path}, '.', t.pos)
       WHEN s.{path} = '' THEN t.key
       ELSE concat(s.{path}, '.', t.key) END AS {path},
  CASE WHEN t.pos IS NULL THEN s.{x} ELSE t.value END AS {x},
  s.{text}, t.pos IS NULL AS {leaf}
FROM {source} AS s, LATERAL variant_explode_outer(CASE WHEN NOT s.{leaf} THEN s.{x} END) AS t
WHERE (s.{leaf} OR t.pos IS NOT NULL OR s.{x} IS NULL OR NOT regexp_like(schema_of_variant(s.{x}), '^(OBJECT|ARRAY)'))
  {extra}
)"""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _levels(df: DataFrame, keys: list[str], depth: int, skip_top: tuple[str, ...] = ()) -> DataFrame:
    """``depth`` explode levels as one nested statement, analysed once."""
    source = "{df}"
    for level in range(depth):
        extra = ""
        if skip_top and level == 0:
            extra = "AND (t.key IS NULL OR t.key NOT IN (" + ", ".join(_sql_string(k) for k in skip_top) + "))"
        source = _LEVEL_SQL.format(keys=", ".join("s." + _quote(k) for k in keys), path=_PATH, x=_X, text=_TEXT, leaf=_LEAF,
                                   extra=extra, source=source)
    return df.sparkSession.sql(f"SELECT * FROM {source} AS flat", df=df)


class _Number(str):
    """A number as it is written."""


def nested_leaves(text: str) -> Iterator[dict[str, str]]:
    """Dotted name and JSON text of every leaf of a JSON object or list, whatever its depth."""
    todo = [("", json.loads(text, parse_float=_Number, parse_int=_Number))]
    while todo:
        name, value = todo.pop()
        if isinstance(value, (dict, list)):
            items = value.items() if isinstance(value, dict) else enumerate(value)
            todo += [(f"{name}.{key}", item) for key, item in items]
        else:
            yield {"name": name, "leaf": value if isinstance(value, _Number) else json.dumps(value)}


@F.arrow_udf(returnType=ArrayType(StructType([StructField("name", StringType()), StructField("leaf", StringType())])))
def _nested_leaves(values: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("name", pa.string()), ("leaf", pa.string())]))
    if values.null_count == len(values):
        return pa.nulls(len(values), kind)
    return pa.array([None if v is None else list(nested_leaves(v)) for v in values.to_pylist()], kind)


def _below(df: DataFrame, keys: list[str]) -> DataFrame:
    """Replace each value that is still an object or list by its leaves."""
    x = F.col(_X)
    nested = F.when(~F.col(_LEAF) & x.isNotNull() & F.regexp_like(F.schema_of_variant(x), F.lit("^(OBJECT|ARRAY)")), F.to_json(x))
    found = (df.withColumn("__nested", nested).withColumn("__leaves", _nested_leaves("__nested"))
             .select("*", F.explode_outer("__leaves").alias("__leaf"))
             .where(F.col("__nested").isNull() | F.col("__leaf").isNotNull()))
    return found.select(*keys, F.concat(F.col(_PATH), F.coalesce("__leaf.name", F.lit(""))).alias(_PATH),
                        F.when(F.col("__nested").isNull(), x).otherwise(F.try_parse_json("__leaf.leaf")).alias(_X), _TEXT)


def _finish(df: DataFrame, keys: list[str], drop_empty: bool) -> DataFrame:
    x = F.col(_X)
    value = F.coalesce(F.col(_TEXT), numbers.scalar_text(x))
    out = df.select(*keys, F.col(_PATH).alias("name"), value.alias("value"),
                    F.when(F.col(_TEXT).isNull(), numbers.number_value(x)).alias("__d"))
    if drop_empty:
        # Numbers (value still NULL here) never print as ''.  Filtering before
        # they are printed keeps the printing out of the filter condition.
        out = out.where(F.col("value").isNull() | (F.col("value") != ""))
    return numbers.with_float_text(out, "__d", "value").drop("__d")


def flatten_rows(df: DataFrame, keys: list[str], start: Column, *, skip_top: tuple[str, ...] = (), drop_empty: bool = False, touch: bool = False) -> DataFrame:
    """Flatten start items into rows ``(*keys, name, value)``.

    ``start`` is an ``array<struct<name: string, x: variant, text: string>>``:
    items with ``x`` set are flattened below ``name`` ('' for the root of an
    object), items with ``text`` set are already leaf text.  ``skip_top``
    drops keys of the first object level (top-level names only).  ``touch``
    adds one row with ``name`` and ``value`` NULL per input row, so a caller
    learns of every input row from the same pass, attributes or not.
    """
    if touch:
        start = F.concat(start, F.array(_item(F.lit(None).cast("string"))))
    rows = df.select(*keys, F.explode(start).alias("__it")).select(
        *keys, F.col("__it.name").alias(_PATH), F.col("__it.x").alias(_X), F.col("__it.text").alias(_TEXT),
        F.col("__it.x").isNull().alias(_LEAF))
    return _finish(_below(_levels(rows, keys, SQL_DEPTH + 1, skip_top), keys), keys, drop_empty)


def _item(name: Column, x: Column | None = None, text: Column | None = None) -> Column:
    return F.struct(name.alias("name"),
                    (x if x is not None else F.lit(None).cast("variant")).alias("x"),
                    (text if text is not None else F.lit(None).cast("string")).alias("text"))


def flatten_object(df: DataFrame, keys: list[str], v: Column, *, skip: tuple[str, ...] = (),
                   drop_empty: bool = False, touch: bool = False) -> DataFrame:
    """Flatten a parsed JSON object (minus top-level ``skip`` keys) into ``(*keys, name, value)`` rows."""
    return flatten_rows(df, keys, F.array(_item(F.lit(""), v)), skip_top=skip, drop_empty=drop_empty, touch=touch)


def flatten_records(records: DataFrame, keys: list[str], *, touch: bool = False) -> DataFrame:
    """Flatten whole normalised datastore records into ``(*keys, name, value)`` rows; '' values kept.

    Expects the columns of :func:`idweave.sources.datastore.normalised`.  The
    envelope always gives ``id``, ``dataSourceId``, ``type`` and
    ``tombstoned``; ``from`` and ``to`` only when non-empty; the payload goes
    under ``entity.`` and a missing payload gives ``entity`` = ''.

    The payload is parsed in a projection of its own: the item list is the
    input of a generator, where Spark does not share repeated expressions,
    so naming the parse twice there would parse every payload twice.
    """
    records = records.withColumn("__entity", F.try_parse_json("entity"))
    entity = F.col("__entity")
    items = F.array(
        _item(F.lit("id"), text=F.col("id")),
        _item(F.lit("dataSourceId"), text=F.col("datasource_id")),
        _item(F.lit("type"), text=F.col("type")),
        _item(F.lit("tombstoned"), text=F.when(F.col("tombstoned"), F.lit("true")).otherwise(F.lit("false"))),
        _item(F.lit("from"), text=F.col("from_ref")),
        _item(F.lit("to"), text=F.col("to_ref")),
        _item(F.lit("entity"), x=entity, text=F.when(entity.isNull(), F.lit(""))),
    )
    items = F.filter(items, lambda it: ~(it["name"].isin("from", "to") & (it["text"] == "")))
    return flatten_rows(records, keys, items, touch=touch)


def distinct_names(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``(*keys, name)``, keeping the greatest value."""
    return rows.groupBy(*keys, "name").agg(F.max("value").alias("value"))
