"""Applications: one per datasource seen in the account feed, and the name index groups and roles use.

A datasource's values are those of the first element that carries its id
(``min_by`` over arrival keys).  Groups and roles name their datasource
instead of giving its id; the name index resolves a name to the id whose
first arrival is latest among the ids sharing that name.

The index has one row per distinct datasource name, a number that grows with
the platforms an inventory covers, not with its accounts.  The group and role
joins leave the strategy to adaptive execution: the index is an aggregate,
so its shuffle output is measured when it has been computed, and the join
becomes a broadcast only when those measured bytes are under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise both sides
shuffle on the name.  The check costs no extra pass over the account feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions import vocab
from idweave.sources import grid
from idweave.sources.tables import Feeds

def datasources(account_grid: DataFrame) -> DataFrame:
    """Distinct datasource ids with first-seen name and platform and the first element's keys.

    Every object element counts, also those without an account ref.
    """
    df = grid.elements(account_grid, {k: grid.cell(k) for k in vocab.DATASOURCE_COLUMNS}, dedup=False)
    df = df.where(F.col("Data Source Id") != "")
    first = df.groupBy(F.col("Data Source Id").alias("datasource_id")).agg(
        F.min_by(F.struct(F.col("Data Source Name").alias("name"), F.col("Data Source Platform").alias("platform"),
                          F.col("page_num").alias("first_page"), F.col("pos").alias("first_pos")),
                 grid.arrival()).alias("d"))
    return first.select("datasource_id", "d.name", "d.platform", "d.first_page", "d.first_pos")


def applications(feeds: Feeds) -> DataFrame:
    """One application per datasource: ref = id, name, description = platform, first arrival keys."""
    return datasources(feeds.account_grid).select(
        F.col("datasource_id").alias("application_ref"), "name", F.col("platform").alias("description"),
        "first_page", "first_pos")


def name_index(account_grid: DataFrame) -> DataFrame:
    """Datasource name -> winning id, with how many ids carry the name as first-seen name."""
    ds = datasources(account_grid).where(F.col("name") != "")
    return ds.groupBy("name").agg(
        F.max_by("datasource_id", F.struct("first_page", "first_pos")).alias("application_ref"),
        F.count(F.lit(1)).alias("id_count"))


def datasource_name_index(feeds: Feeds) -> DataFrame:
    return name_index(feeds.account_grid)


def link_by_datasource_name(entities: DataFrame, index: DataFrame, ref: str) -> DataFrame:
    """(application_ref, ref) for entities whose ``ds_name`` resolves in the name index."""
    idx = index.select(F.col("name").alias("ds_name"), "application_ref")
    return (entities.where(F.col("ds_name") != "")
            .join(idx, "ds_name", "inner")
            .select("application_ref", ref).distinct())


def application_groups(feeds: Feeds) -> DataFrame:
    """Groups linked to the application whose datasource name they carry."""
    groups = grid.keyed_elements(feeds.group_grid, vocab.GROUP_REF_KEYS, ("Data Source Name",), ref="group_ref",
                                 dedup=False).select("group_ref", F.col("Data Source Name").alias("ds_name"))
    return link_by_datasource_name(groups, name_index(feeds.account_grid), "group_ref")


def application_roles(feeds: Feeds) -> DataFrame:
    """Roles linked to the application whose datasource name they carry."""
    roles = grid.keyed_elements(feeds.role_grid, vocab.ROLE_REF_KEYS, ("Data Source Name",), ref="role_ref",
                                dedup=False).select("role_ref", F.col("Data Source Name").alias("ds_name"))
    return link_by_datasource_name(roles, name_index(feeds.account_grid), "role_ref")


def datasource_conflicts(feeds: Feeds) -> DataFrame:
    """Ids seen with several (name, platform) pairs, and first-seen names shared by several ids."""
    df = grid.elements(feeds.account_grid, {k: grid.cell(k) for k in vocab.DATASOURCE_COLUMNS}, dedup=False)
    df = df.where(F.col("Data Source Id") != "")
    ids = (df.groupBy(F.col("Data Source Id").alias("subject"))
           .agg(F.count_distinct("Data Source Name", "Data Source Platform").alias("variants"))
           .where("variants > 1").select(F.lit("id").alias("kind"), "subject", "variants"))
    names = (name_index(feeds.account_grid).where("id_count > 1")
             .select(F.lit("name").alias("kind"), F.col("name").alias("subject"), F.col("id_count").alias("variants")))
    return ids.unionByName(names)


def unresolved_group_datasources(feeds: Feeds) -> DataFrame:
    """Groups and roles whose datasource name is not a known first-seen name ('' counts as unresolved)."""
    known = datasources(feeds.account_grid).where(F.col("name") != "").select(
        F.col("name").alias("datasource_name")).distinct()
    groups = grid.keyed_elements(feeds.group_grid, vocab.GROUP_REF_KEYS, ("Data Source Name",), ref="ref",
                                 dedup=False).select(F.lit("group").alias("entity"), "ref",
                                                     F.col("Data Source Name").alias("datasource_name"))
    roles = grid.keyed_elements(feeds.role_grid, vocab.ROLE_REF_KEYS, ("Data Source Name",), ref="ref",
                                dedup=False).select(F.lit("role").alias("entity"), "ref",
                                                    F.col("Data Source Name").alias("datasource_name"))
    return groups.unionByName(roles).join(known, "datasource_name", "left_anti").select(
        "entity", "ref", "datasource_name").distinct()
