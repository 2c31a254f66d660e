"""Role mining: groups and roles that the same accounts hold together, as candidates for one new role.

A bundle is closed: every further group or role is missing from one of the
accounts that hold it in full.  Closed sets are grown level by level.  One
entitlement is added to a bundle, then all others that the remaining accounts
share.  A set is kept only when this adds nothing before the new entitlement in
the order of names; each closed set arises once this way, so none has to be
looked up among those known.  Accounts stay rows of a table throughout: an
entitlement that everyone holds is counted map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.plans import access
from idweave.session import checkpoint_root
from idweave.sources.tables import Feeds


def role_mining(feeds: Feeds, min_accounts: int = 2) -> DataFrame:
    """Every bundle of two or more entitlements that ``min_accounts`` accounts hold, and what one role would replace."""
    held = access.entitlements(feeds).select(F.concat_ws(":", "kind", "entitlement_ref").alias("item"), F.col("account_ref").alias("account"))
    bundles = closed_sets(held, min_accounts).where(F.size("items") > 1)
    return bundles.select(F.col("items").alias("entitlements"), "accounts",
                          (F.col("accounts") * F.size("items")).cast("bigint").alias("assignments"))


def closed_sets(held: DataFrame, min_accounts: int) -> DataFrame:
    """All closed sets ``(items, accounts)`` of distinct ``(item, account)`` rows, ``items`` in order."""
    checkpoint_root(held.sparkSession)
    frequent = held.groupBy("item").count().where(F.col("count") >= min_accounts).select("item")
    held = held.join(frequent, "item").checkpoint()
    everyone = held.select("account").distinct()
    total = everyone.count()
    # What all accounts share is no more than the poorest of them holds.
    shared = sorted(row["item"] for row in held.groupBy("item").count().where(F.col("count") == total).collect())
    # Rows of the sets of one level and the accounts that hold them.
    level = everyone.select("account", F.array(*map(F.lit, shared)).cast("array<string>").alias("items"), F.lit("").alias("added")).checkpoint()
    found = level.groupBy("items").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= min_accounts)
    while not level.isEmpty():
        wider = (level.join(held, "account").where((F.col("item") > F.col("added")) & ~F.array_contains("items", F.col("item"))))
        enough = wider.groupBy("items", "item").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= min_accounts)
        members = wider.select("items", "item", "account").join(enough, ["items", "item"])
        together = (members.join(held.withColumnRenamed("item", "other"), "account").groupBy("items", "item", "accounts", "other").count()
                    .where(F.col("count") == F.col("accounts"))
                    .groupBy("items", "item", "accounts").agg(F.array_sort(F.collect_list("other")).alias("closed")))

        def before(items: str) -> Column:
            return F.filter(items, lambda x: x < F.col("item"))

        closed = together.where(before("closed") == before("items")).checkpoint()
        found = found.unionByName(closed.select(F.col("closed").alias("items"), "accounts"))
        level = (members.drop("accounts").join(closed, ["items", "item"])
                 .select("account", F.col("closed").alias("items"), F.col("item").alias("added")).checkpoint())
    return found
