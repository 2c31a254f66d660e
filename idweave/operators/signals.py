"""Classifications and risk factors of account elements, as arrays built per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions import cells, vocab

CLASSIFICATION_ENTRY = "struct<ref:string,name:string,confidence:double>"
RISK_ENTRY = "struct<ref:string,name:string,category:string,weight:double,confidence:double>"


def classification_entries(tags_cell: Column, flag_cell) -> Column:
    """Tags of the Classifications cell (slug, trimmed tag), then the true privilege flags.

    ``flag_cell(key)`` returns the string cell of a flag column.  Tags whose
    slug is empty give nothing; repeated tags stay.
    """
    tags = F.transform(cells.split_tags(tags_cell), lambda t: F.struct(
        cells.slug(t).alias("ref"), t.alias("name"), F.lit(1.0).alias("confidence")))
    tags = F.filter(tags, lambda e: e["ref"] != "")
    flags = []
    for keys, ref, name in vocab.PRIVILEGE_FLAGS:
        value = cells.first_non_empty(*[flag_cell(k) for k in keys])
        flags.append(F.when(cells.truthy(value), F.struct(
            F.lit(ref).alias("ref"), F.lit(name).alias("name"), F.lit(1.0).alias("confidence"))))
    return F.concat(tags, F.filter(F.array(*flags), lambda e: e.isNotNull()))


def risk_entries(risk_cell) -> Column:
    """One entry per non-empty risk cell, in indicator list order, with parsed weight."""
    entries = []
    for column, ref, name, category in vocab.RISK_INDICATORS:
        c = risk_cell(column)
        entries.append(F.when(c != "", F.struct(
            F.lit(ref).alias("ref"), F.lit(name).alias("name"), F.lit(category).alias("category"),
            cells.weight(c).alias("weight"), F.lit(1.0).alias("confidence"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def indexed_risk_entries(risk_cell) -> Column:
    """Like :func:`risk_entries` but each entry carries its indicator index ``item`` (0-15)."""
    entries = []
    for item, (column, ref, name, category) in enumerate(vocab.RISK_INDICATORS):
        c = risk_cell(column)
        entries.append(F.when(c != "", F.struct(
            F.lit(item).alias("item"), F.lit(ref).alias("ref"), F.lit(name).alias("name"),
            F.lit(category).alias("category"), cells.weight(c).alias("weight"),
            F.lit(1.0).alias("confidence"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def risk_score(risk_cell) -> tuple[Column, Column]:
    """(sum of weights, count of non-empty cells) over the 16 risk cells, as plain column arithmetic."""
    total = F.lit(0.0)
    count = F.lit(0)
    for column in vocab.RISK_COLUMNS:
        c = risk_cell(column)
        total = total + F.when(c != "", cells.weight(c)).otherwise(F.lit(0.0))
        count = count + F.when(c != "", F.lit(1)).otherwise(F.lit(0))
    return total, count
