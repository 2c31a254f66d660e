"""Classification and risk-factor assignments of account elements, and their catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions import vocab
from idweave.operators import signals
from idweave.plans import accounts as acct
from idweave.sources.tables import Feeds

FLAG_KEYS = tuple(k for keys, _, _ in vocab.PRIVILEGE_FLAGS for k in keys)


def classification_rows(account_grid: DataFrame, *, dedup: bool = True) -> DataFrame:
    """One row per element and classification entry, ``item`` = position in the element's list."""
    df = acct.account_elements(account_grid, ("Classifications",) + FLAG_KEYS, dedup=dedup)
    entries = signals.classification_entries(F.col("Classifications"), lambda k: F.col(k))
    return df.select("page_num", "pos", "account_ref", F.posexplode(entries).alias("item", "e")).select(
        "page_num", "pos", "account_ref", F.col("item").cast("int").alias("item"),
        F.col("e.ref").alias("classification_ref"), F.col("e.name").alias("name"),
        F.col("e.confidence").alias("confidence"))


def account_classifications(feeds: Feeds) -> DataFrame:
    """Tags then true privilege flags of each account element; repeated tags stay."""
    return classification_rows(feeds.account_grid)


def risk_rows(account_grid: DataFrame, *, dedup: bool = True) -> DataFrame:
    """One row per element and non-empty risk cell, ``item`` = indicator index 0-15."""
    df = acct.account_elements(account_grid, vocab.RISK_COLUMNS, dedup=dedup)
    entries = signals.indexed_risk_entries(lambda k: F.col(k))
    return df.select("page_num", "pos", "account_ref", F.explode(entries).alias("e")).select(
        "page_num", "pos", "account_ref", F.col("e.item").cast("int").alias("item"),
        F.col("e.ref").alias("risk_ref"), F.col("e.name").alias("name"), F.col("e.category").alias("category"),
        F.col("e.weight").alias("weight"), F.col("e.confidence").alias("confidence"))


def account_risk_factors(feeds: Feeds) -> DataFrame:
    """Risk indicators of each account element with parsed weight, in indicator list order."""
    return risk_rows(feeds.account_grid)


def classification_catalog(feeds: Feeds) -> DataFrame:
    """Distinct classification refs: name of the last-arriving entry and accounts carrying it."""
    rows = classification_rows(feeds.account_grid, dedup=False)
    return rows.groupBy("classification_ref").agg(
        F.max_by("name", F.struct("page_num", "pos", "item")).alias("name"),
        F.count_distinct("account_ref").alias("accounts"))


def risk_factor_catalog(feeds: Feeds) -> DataFrame:
    """Risk refs that appear: category, weight of the last-arriving non-empty cell, accounts carrying it."""
    rows = risk_rows(feeds.account_grid, dedup=False)
    return rows.groupBy("risk_ref").agg(
        F.first("category").alias("category"),
        F.max_by("weight", F.struct("page_num", "pos")).alias("weight"),
        F.count_distinct("account_ref").alias("accounts"))
