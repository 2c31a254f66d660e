"""Memberships and role assignments from datastore edges and the membership grid.

Edge records run from a group or role (``from``) to an account (``to``).  A
pair exists when at least one live record carries it.  Pairs are made
distinct before they meet any other table, so repeated records never
multiply join work, and all per-group rollups aggregate twice (per pair, then
per group) so a group holding a large share of all memberships is reduced
map-side before its single shuffle partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions import cells, vocab
from idweave.operators import signals
from idweave.plans import accounts as acct
from idweave.sources import datastore, grid
from idweave.sources.tables import Feeds


def live_pairs(records: DataFrame, prefix: str, from_name: str, to_name: str) -> DataFrame:
    e = datastore.edges(records, prefix, live_only=True)
    return e.select(F.col("from_ref").alias(from_name), F.col("to_ref").alias(to_name)).distinct()


def account_roles(feeds: Feeds) -> DataFrame:
    """(account, role) pairs of live role edges; the edge runs from the role to the account."""
    return live_pairs(feeds.datastore_records, vocab.ROLE_EDGE_PREFIX, "role_ref", "account_ref").select(
        "account_ref", "role_ref")


def group_members(feeds: Feeds) -> DataFrame:
    """(group, account) pairs of live membership edges."""
    return live_pairs(feeds.datastore_records, vocab.MEMBERSHIP_EDGE_PREFIX, "group_ref", "account_ref")


def grid_memberships(membership_grid: DataFrame) -> DataFrame:
    df = grid.elements(membership_grid, {"group_ref": grid.cell("Group ID"),
                                         "account_ref": grid.cell("Account ID")}, dedup=False)
    return df.where((F.col("group_ref") != "") & (F.col("account_ref") != "")).select(
        "group_ref", "account_ref").distinct()


def group_members_from_grid(feeds: Feeds) -> DataFrame:
    """(group, account) pairs of the membership grid (keys 'Group ID' and 'Account ID')."""
    return grid_memberships(feeds.membership_grid)


def group_member_counts(feeds: Feeds) -> DataFrame:
    """Per group: members from datastore edges, from the grid, and in both."""
    ds = group_members(feeds).select("group_ref", "account_ref", F.lit(1).alias("in_ds"), F.lit(0).alias("in_grid"))
    gr = grid_memberships(feeds.membership_grid).select("group_ref", "account_ref", F.lit(0).alias("in_ds"),
                                                        F.lit(1).alias("in_grid"))
    pairs = ds.unionByName(gr).groupBy("group_ref", "account_ref").agg(
        F.max("in_ds").alias("in_ds"), F.max("in_grid").alias("in_grid"))
    return pairs.groupBy("group_ref").agg(
        F.sum("in_ds").cast("bigint").alias("datastore_members"),
        F.sum("in_grid").cast("bigint").alias("grid_members"),
        F.sum(F.col("in_ds") * F.col("in_grid")).cast("bigint").alias("both"))


def known_accounts(feeds: Feeds) -> DataFrame:
    grid_refs = acct.account_elements(feeds.account_grid, dedup=False).select("account_ref")
    ds_refs = datastore.records(feeds.datastore_records, dedup=False, type_prefix=vocab.ACCOUNT_RECORD_PREFIX,
                                live_only=True).where(F.col("id") != "").select(F.col("id").alias("account_ref"))
    return grid_refs.unionByName(ds_refs).distinct()


def known_groups(feeds: Feeds) -> DataFrame:
    grid_refs = grid.keyed_elements(feeds.group_grid, vocab.GROUP_REF_KEYS, ref="ref", dedup=False).select("ref")
    ds_refs = datastore.records(feeds.datastore_records, dedup=False, type_prefix=vocab.GROUP_RECORD_PREFIX,
                                live_only=True).where(F.col("id") != "").select(F.col("id").alias("ref"))
    return grid_refs.unionByName(ds_refs).distinct()


def known_roles(feeds: Feeds) -> DataFrame:
    return grid.keyed_elements(feeds.role_grid, vocab.ROLE_REF_KEYS, ref="ref", dedup=False).select("ref").distinct()


def dangling_memberships(feeds: Feeds) -> DataFrame:
    """Live membership and role edges whose account, group or role is known nowhere else."""
    rec = feeds.datastore_records
    prefixes = (vocab.MEMBERSHIP_EDGE_PREFIX, vocab.ROLE_EDGE_PREFIX)
    edges = (datastore.records(rec, dedup=False, type_prefix=prefixes, live_only=True)
             .where((F.col("from_ref") != "") & (F.col("to_ref") != ""))
             .select(F.col("type").alias("edge_type"), "from_ref", "to_ref",
                     F.col("type").startswith(vocab.MEMBERSHIP_EDGE_PREFIX).alias("is_membership"))
             .distinct())
    accounts_known = known_accounts(feeds).select(F.col("account_ref").alias("to_ref"), F.lit(True).alias("to_ok"))
    from_known = (known_groups(feeds).select("ref", F.lit(True).alias("is_membership"))
                  .unionByName(known_roles(feeds).select("ref", F.lit(False).alias("is_membership")))
                  .select(F.col("ref").alias("from_ref"), "is_membership", F.lit(True).alias("from_ok")))
    checked = (edges.join(accounts_known, "to_ref", "left")
               .join(from_known, ["from_ref", "is_membership"], "left"))
    to_missing = F.col("to_ok").isNull()
    from_missing = F.col("from_ok").isNull()
    side = (F.when(to_missing & from_missing, F.lit("both"))
            .when(to_missing, F.lit("to")).otherwise(F.lit("from")))
    return (checked.where(to_missing | from_missing)
            .select("edge_type", "from_ref", "to_ref", side.alias("missing_side")))


def account_facts(feeds: Feeds) -> DataFrame:
    """Per account ref (last-arriving element): disabled, privileged and summed risk weight."""
    df = acct.latest_accounts(feeds.account_grid, ("Status", "Is Privileged") + vocab.RISK_COLUMNS)
    risk, _ = signals.risk_score(lambda k: F.col(k))
    return df.select("account_ref", (~cells.account_enabled(F.col("Status"))).alias("disabled"),
                     cells.truthy(F.col("Is Privileged")).alias("privileged"), risk.alias("risk"))


def role_assignment_summary(feeds: Feeds) -> DataFrame:
    """Per role: accounts holding it, and how many are disabled, privileged or unknown to the grid."""
    pairs = account_roles(feeds)
    facts = account_facts(feeds).select("account_ref", "disabled", "privileged", F.lit(True).alias("known"))
    joined = pairs.join(facts, "account_ref", "left")
    return joined.groupBy("role_ref").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.coalesce("disabled", F.lit(False))).alias("disabled_accounts"),
        F.count_if(F.coalesce("privileged", F.lit(False))).alias("privileged_accounts"),
        F.count_if(F.col("known").isNull()).alias("unknown_accounts"))


def group_risk_exposure(feeds: Feeds) -> DataFrame:
    """Per group: live members, members with risk, their total and greatest risk weight."""
    pairs = group_members(feeds)
    facts = account_facts(feeds).select("account_ref", "risk")
    joined = pairs.join(facts, "account_ref", "left").select("group_ref", F.coalesce("risk", F.lit(0.0)).alias("risk"))
    return joined.groupBy("group_ref").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("risk") > 0).alias("risky_members"),
        F.sum("risk").alias("total_risk"),
        F.max("risk").alias("max_risk"))


def membership_changes(feeds: Feeds, since: datetime | None = None) -> DataFrame:
    """Memberships added or removed between the state landed by ``since`` and the state over all records.

    A (group, account) pair's state is given by its record with the greatest
    seq among those considered: present unless that record is tombstoned.
    Both states come from one aggregation per pair, so a pair with very many
    records is reduced map-side.  ``since`` defaults to the median landing
    time of the membership records.  Rows: the pair, ``change`` ('added' or
    'removed'), and the seq and landing time of the record that decides the
    final state.
    """
    e = datastore.edges(feeds.datastore_records, vocab.MEMBERSHIP_EDGE_PREFIX, live_only=False, extra=("landed_at",))
    if since is None:
        mid = e.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5, 10_000).alias("m")).first()["m"]
        if mid is None:
            return e.select(F.col("from_ref").alias("group_ref"), F.col("to_ref").alias("account_ref"),
                            F.lit("").alias("change"), "seq", "landed_at").limit(0)
        cut = F.timestamp_micros(F.lit(mid))
    else:
        cut = F.timestamp_micros(F.lit(int(since.timestamp() * 1_000_000)))
    before = F.when(F.col("landed_at") <= cut, F.col("seq"))
    pairs = e.groupBy(F.col("from_ref").alias("group_ref"), F.col("to_ref").alias("account_ref")).agg(
        F.max("seq").alias("seq"),
        F.max_by("tombstoned", "seq").alias("gone"),
        F.max_by("landed_at", "seq").alias("landed_at"),
        F.max(before).alias("seq_before"),
        F.max_by("tombstoned", before).alias("gone_before"))
    present = ~F.col("gone")
    present_before = F.col("seq_before").isNotNull() & ~F.col("gone_before")
    return (pairs.where(present != present_before)
            .select("group_ref", "account_ref", F.when(present, F.lit("added")).otherwise(F.lit("removed"))
                    .alias("change"), "seq", "landed_at"))
