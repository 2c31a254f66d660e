"""Accounts that belong to one person: linked through a shared owner or primary email, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions import cells
from idweave.operators import components
from idweave.plans import accounts as acct
from idweave.sources import grid
from idweave.sources.tables import Feeds


def account_identity_components(feeds: Feeds) -> DataFrame:
    """Each account with the smallest account ref of its component and the component's size.

    Keys are the Email cell (Unicode-trimmed, lower-cased, non-empty) of any
    of the account's elements and the owners of owner-account links.  Links
    to account ids absent from the account feed are left out.
    """
    elements = acct.account_elements(feeds.account_grid, ("Email",), dedup=False)
    accounts = elements.select(F.col("account_ref").alias("item")).distinct()
    email = cells.norm_word(F.col("Email"))
    by_email = elements.where(email != "").select(F.col("account_ref").alias("item"),
                                                  F.concat(F.lit("email:"), email).alias("key"))
    links = grid.elements(feeds.owner_account_grid, {"owner": grid.cell("Identity Id"),
                                                     "item": grid.cell("Account Id")}, dedup=False)
    by_owner = (links.where((F.col("owner") != "") & (F.col("item") != ""))
                .join(accounts.hint("merge"), "item", "left_semi")
                .select("item", F.concat(F.lit("owner:"), F.col("owner")).alias("key")))
    labels = components.components(accounts, by_email.unionByName(by_owner))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes.hint("merge"), "component").select(F.col("item").alias("account_ref"), "component", "size")
