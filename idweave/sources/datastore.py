"""Datastore records: wire fields normalised, one record per arrival sequence number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions import cells


def normalised(records: DataFrame) -> DataFrame:
    """Missing strings become '', a missing tombstone false; ``entity`` stays as landed."""
    return records.select(
        "seq",
        F.coalesce("id", F.lit("")).alias("id"),
        F.coalesce(F.col("from"), F.lit("")).alias("from_ref"),
        F.coalesce(F.col("to"), F.lit("")).alias("to_ref"),
        F.coalesce("dataSourceId", F.lit("")).alias("datasource_id"),
        F.coalesce("type", F.lit("")).alias("type"),
        "entity",
        F.coalesce("tombstoned", F.lit(False)).alias("tombstoned"),
        "landed_at",
    )


def records(raw: DataFrame, *, dedup: bool = True, type_prefix: str | tuple[str, ...] | None = None,
            live_only: bool = False, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Normalised records, filtered before the copies of one ``seq`` collapse.

    The type-prefix and tombstone filters are written on the raw columns so
    they reach the Parquet scan; ``columns`` prunes what the dedup shuffle
    carries.
    """
    df = raw
    if type_prefix is not None:
        prefixes = (type_prefix,) if isinstance(type_prefix, str) else tuple(type_prefix)
        cond = None
        for p in prefixes:
            c = F.col("type").startswith(p)
            cond = c if cond is None else (cond | c)
        df = df.where(cond)
    if live_only:
        df = df.where(~F.coalesce(F.col("tombstoned"), F.lit(False)))
    df = normalised(df)
    if columns is not None:
        df = df.select(*columns)
    if dedup:
        df = df.dropDuplicates(["seq"])
    return df


def edges(raw: DataFrame, prefix: str, *, live_only: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Edge records with both ends non-empty: (seq, from_ref, to_ref, tombstoned, *extra)."""
    df = raw.where(F.col("type").startswith(prefix))
    if live_only:
        df = df.where(~F.coalesce(F.col("tombstoned"), F.lit(False)))
    df = df.where((F.col("from") != "") & (F.col("to") != ""))
    return normalised(df).select("seq", "from_ref", "to_ref", "tombstoned", *extra)


def type_root(t: Column) -> Column:
    return cells.record_type_root(t)
