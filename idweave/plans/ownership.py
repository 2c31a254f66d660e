"""Ownership reports: likely owners of accounts that have none, and the reach of breached accounts through owners."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions import cells, vocab
from idweave.plans import accounts as acct
from idweave.plans import entities
from idweave.session import checkpoint_root
from idweave.sources import grid
from idweave.sources.tables import Feeds


def plain_name(name: Column) -> Column:
    """Lower-case name with one space between its parts and none around."""
    return F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))


def name_forms(name: Column) -> Column:
    """Hashes of a name and of all forms that lack one character; names one edit apart share one."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def owner_suggestions(feeds: Feeds) -> DataFrame:
    """For each account without an owner, the person whose name is equal or one edit away.

    Names are made distinct before they meet, and meet only on a shared form,
    which few distinct names can have, so common names don't multiply.
    """
    accounts = acct.latest_accounts(feeds.account_grid, ("Display Name",)).select(
        "account_ref", plain_name(F.col("Display Name")).alias("name")).where(F.col("name") != "")
    accounts = accounts.join(acct.owned_account_refs(feeds.owner_account_grid), "account_ref", "left_anti")
    persons = grid.latest(grid.keyed_elements(feeds.owner_grid, vocab.PERSON_REF_KEYS, ("Identity Name",), ref="person_ref",
                                              dedup=False), "person_ref")
    persons = (persons.select("person_ref", plain_name(F.col("Identity Name")).alias("other")).where(F.col("other") != "")
               .groupBy("other").agg(F.min("person_ref").alias("person_ref"), F.count(F.lit(1)).alias("persons")))
    wanted = accounts.select("name").distinct().withColumn("form", F.explode(name_forms(F.col("name"))))
    offered = persons.withColumn("form", F.explode(name_forms(F.col("other"))))
    matches = (wanted.join(offered, "form")
               .withColumn("distance", F.levenshtein("name", "other", 1)).where(F.col("distance") >= 0)
               .select("name", "other", "person_ref", "persons", "distance").distinct())
    best = (matches.groupBy("name", "distance").agg(F.min("person_ref").alias("person_ref"), F.sum("persons").alias("candidates"))
            .groupBy("name").agg(F.min(F.struct("distance", "person_ref", "candidates")).alias("best")))
    return accounts.join(best, "name").select("account_ref", "best.person_ref", "best.distance", "best.candidates")


def breach_exposure(feeds: Feeds) -> DataFrame:
    """Accounts reachable from a breached one over shared owners, with the fewest steps and the nearest breached account.

    All breached accounts spread at once, one step a round, until no further
    account is reached.  Links of reached accounts are dropped on the way, so
    later rounds handle less.  Each round is written to one table in the shared
    checkpoint folder, so the result is a plain scan however many rounds it took.
    """
    folder = f"{checkpoint_root(feeds.spark)}/breach-exposure-{uuid.uuid4().hex}"

    def written(found: DataFrame, hops: int) -> DataFrame:
        path = f"{folder}/hops={hops}"
        found.write.parquet(path)
        # The rounds' joins shuffle: broadcasts would pass what each round reaches through the driver.
        return feeds.spark.read.schema(found.schema).parquet(path).hint("merge")

    accounts = acct.latest_accounts(feeds.account_grid, (vocab.BREACH_COLUMN,))
    links = (entities.owner_account_links(feeds).select("person_ref", "account_ref")
             .join(accounts.select("account_ref").hint("merge"), "account_ref", "left_semi").checkpoint())
    hops = 0
    reached = written(accounts.where(F.col(vocab.BREACH_COLUMN) != "").select(
        "account_ref", F.col("account_ref").alias("nearest_breached")), hops)
    while not reached.isEmpty():
        hops += 1
        owners = links.join(reached, "account_ref").groupBy("person_ref").agg(F.min("nearest_breached").alias("nearest_breached"))
        links = links.join(reached, "account_ref", "left_anti").checkpoint()
        reached = written(links.join(owners.hint("merge"), "person_ref").groupBy("account_ref")
                          .agg(F.min("nearest_breached").alias("nearest_breached")), hops)
    return (feeds.spark.read.schema("account_ref string, nearest_breached string, hops int").parquet(folder)
            .select("account_ref", "hops", "nearest_breached"))
