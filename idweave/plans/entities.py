"""Typed groups, roles and persons, one row per ref from its last-arriving element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions import cells, vocab
from idweave.sources import grid
from idweave.sources.tables import Feeds


def groups(feeds: Feeds) -> DataFrame:
    """Groups: ref Group Id, else Id, else Group Name; name Group Name, else Group Display Name."""
    df = grid.latest(grid.keyed_elements(feeds.group_grid, vocab.GROUP_REF_KEYS,
                                         ("Group Name", "Group Display Name", "Description"),
                                         ref="group_ref", dedup=False), "group_ref")
    return df.select("group_ref",
                     cells.first_non_empty(F.col("Group Name"), F.col("Group Display Name")).alias("name"),
                     F.col("Description").alias("description"))


def roles(feeds: Feeds) -> DataFrame:
    """Application roles: ref Id only; name Display Name, else Name; description Domain."""
    df = grid.latest(grid.keyed_elements(feeds.role_grid, vocab.ROLE_REF_KEYS, ("Name", "Display Name", "Domain"),
                                         ref="role_ref", dedup=False), "role_ref")
    return df.select("role_ref", cells.first_non_empty(F.col("Display Name"), F.col("Name")).alias("name"),
                     F.col("Domain").alias("description"))


def persons(feeds: Feeds) -> DataFrame:
    """Persons of the owner feed with their primary and alternate emails and preferred phone."""
    keys = ("Identity Name", "Identity Email", "Email", "Alt Email", "Phone", "Mobile Phone")
    df = grid.latest(grid.keyed_elements(feeds.owner_grid, vocab.PERSON_REF_KEYS, keys, ref="person_ref",
                                         dedup=False), "person_ref")
    return df.select(
        "person_ref",
        F.col("Identity Name").alias("name"),
        F.col("Identity Name").alias("display_name"),
        cells.empty_to_null(cells.first_non_empty(F.col("Identity Email"), F.col("Email"))).alias("primary_email"),
        F.when(F.col("Alt Email") != "", F.array(F.col("Alt Email"))).alias("alternate_emails"),
        cells.empty_to_null(cells.first_non_empty(F.col("Mobile Phone"), F.col("Phone"))).alias("primary_phone"),
    )


def owner_account_links(feeds: Feeds) -> DataFrame:
    """Owner-to-account links; relationship from the pair's last-arriving element."""
    df = grid.elements(feeds.owner_account_grid, {
        "person_ref": grid.cell("Identity Id"), "account_ref": grid.cell("Account Id"),
        "relationship": cells.norm_word(grid.cell("Relationship"))}, dedup=False)
    df = df.where((F.col("person_ref") != "") & (F.col("account_ref") != ""))
    return grid.latest(df, ["person_ref", "account_ref"]).select("person_ref", "account_ref", "relationship")


def account_app_roles_lookup(feeds: Feeds, account_ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Application-role assignments landed for a set of account ids.

    ``account_ids`` is a list of ids or a one-column DataFrame of ids; it is
    joined with a left-semi join, so a set of any size works.  ``None`` takes
    every requested account.
    """
    df = feeds.account_role_grid
    if account_ids is not None:
        if isinstance(account_ids, DataFrame):
            wanted = account_ids.toDF("account_id").distinct()
        else:
            wanted = feeds.spark.createDataFrame([(a,) for a in account_ids], "account_id string")
        df = df.join(wanted, "account_id", "left_semi")
    parsed = grid.parsed(df).where("is_object")
    out = parsed.select("account_id", grid.cell("Role Id").alias("role_ref"),
                        grid.cell("Role Name").alias("role_name"), grid.cell("Application").alias("application"))
    return out.where(F.col("role_ref") != "").distinct()
