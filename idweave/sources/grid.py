"""Grid feeds: landed page elements parsed into VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions import cells

# A JSON text is an object when it parses and its first non-blank byte is '{'.
# This avoids computing the schema of every element.
_OBJECT_START = r"^[ \t\n\r]*\{"


def parsed(grid: DataFrame) -> DataFrame:
    """Add ``v`` (the element as VARIANT, NULL when unparsable) and ``is_object``.

    A frame that already carries both (a parsed landing) is returned as it is.

    The parse is the output of a one-element generator.  Filters on cells
    read from ``v`` (a non-empty ref, say) then stay above it: pushed below a
    plain projection they would carry the parse with them and every element
    would be parsed again for the filter.  The test on the raw text's first
    byte still moves below the generator, so non-objects are never parsed.
    """
    if "v" in grid.columns and "is_object" in grid.columns:
        return grid
    v = F.explode(F.array(F.try_parse_json("row_json"))).alias("v")
    return (grid.select("*", v)
            .withColumn("is_object", F.col("v").isNotNull() & F.regexp_like("row_json", F.lit(_OBJECT_START))))


def parsed_landing(grid: DataFrame) -> DataFrame:
    """A grid feed with its elements parsed once: arrival keys, ``v`` and ``is_object``; JSON text only of non-objects.

    VARIANT values keep their binary form in Parquet, so jobs reading a
    written copy of this frame find ``v`` ready and skip parsing (see
    :func:`parsed`).
    """
    return parsed(grid).select("page_num", "pos", "total_count", "landed_at", "v", "is_object",
                               F.when(~F.col("is_object"), F.col("row_json")).alias("row_json"))


def elements(grid: DataFrame, columns: dict[str, Column] | None = None, *,
             dedup: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Object elements of a grid feed with the requested cells extracted.

    ``columns`` maps output names to expressions over ``v`` (the parsed
    element).  Cells are extracted *before* the copies of one arrival key are
    collapsed, so the shuffle that removes landed-twice pages carries only
    the extracted cells, never the raw JSON text.  Jobs whose result does not
    depend on copies (last-arrival picks, distinct pairs) pass ``dedup=False``
    and skip that shuffle.
    """
    p = parsed(grid).where("is_object")
    out = p.select("page_num", "pos", *keep, *[c.alias(n) for n, c in (columns or {}).items()])
    if dedup:
        out = out.dropDuplicates(["page_num", "pos"])
    return out


def v() -> Column:
    return F.col("v")


def cell(key: str) -> Column:
    return cells.cell(F.col("v"), key)


def first_cell(keys) -> Column:
    return cells.first_cell(F.col("v"), keys)


def arrival() -> Column:
    """Arrival order of a grid element."""
    return F.struct(F.col("page_num"), F.col("pos"))


def keyed_elements(grid: DataFrame, ref_keys, cell_keys=(), *, ref: str = "ref", dedup: bool = True,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """Object elements with a non-empty ref (first non-empty of ``ref_keys``) and the named string cells.

    Cell columns are named exactly like their keys.
    """
    columns = {ref: first_cell(ref_keys)}
    columns.update({k: cell(k) for k in cell_keys if k != ref})
    columns.update(extra or {})
    return elements(grid, columns, dedup=dedup).where(F.col(ref) != "")


def latest(df: DataFrame, key: str | list[str], order: Column | None = None) -> DataFrame:
    """One row per key: the row with the greatest arrival order (default ``(page_num, pos)``).

    ``max_by`` over a struct keeps the plan to one hash aggregate with a
    map-side partial step, so no key's rows are ever sorted or gathered.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = arrival() if order is None else order
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in others])
