"""When access was held: validity spans of every group membership and role assignment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions import cells, vocab
from idweave.plans import accounts as acct
from idweave.sources.tables import Feeds

HOLDING = ["kind", "entitlement_ref", "account_ref"]


def access_history(feeds: Feeds) -> DataFrame:
    """One row per unbroken span in which an account held a group or role.

    At any time the landed record with the greatest sequence number decides.
    Records landed at one moment act together.  The running maximum is taken
    within each landing day, on top of the maximum of all earlier days, so an
    assignment that changes very often is spread over as many tasks as it has
    days.
    """
    records = feeds.datastore_records
    prefixes = (vocab.MEMBERSHIP_EDGE_PREFIX, vocab.ROLE_EDGE_PREFIX)
    kind = F.when(F.col("type").startswith(prefixes[0]), F.lit("group")).when(F.col("type").startswith(prefixes[1]), F.lit("role"))
    # The greatest record of each moment; its state counts from then on unless an earlier one was greater.
    last = F.max(F.struct("seq", (~F.coalesce("tombstoned", F.lit(False))).alias("held"))).alias("last")
    moments = (records.where((F.col("type").startswith(prefixes[0]) | F.col("type").startswith(prefixes[1]))
                             & (F.col("from") != "") & (F.col("to") != ""))
               .groupBy(kind.alias("kind"), F.col("from").alias("entitlement_ref"), F.col("to").alias("account_ref"), "landed_at")
               .agg(last).withColumn("day", F.floor(F.unix_micros("landed_at") / 86_400_000_000)))
    earlier_days = Window.partitionBy(*HOLDING).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy(*HOLDING, "day").agg(F.max("last").alias("last"))
            .select(*HOLDING, "day", F.max("last").over(earlier_days).alias("before")))
    in_day = Window.partitionBy(*HOLDING, "day").orderBy("landed_at")

    def held(state: Column) -> Column:
        return F.coalesce(state["held"], F.lit(False))

    states = (moments.join(days, [*HOLDING, "day"])
              .withColumn("now", F.greatest("before", F.max("last").over(in_day)))
              .withColumn("previous", F.coalesce(F.lag("now").over(in_day), "before")))
    changes = states.where(held(F.col("now")) != held(F.col("previous"))).select(*HOLDING, "day", "landed_at", held(F.col("now")).alias("held"))
    # A span ends at the next change, on its own day or on the next day that has one.
    next_day = (changes.groupBy(*HOLDING, "day").agg(F.min("landed_at").alias("first"))
                .select(*HOLDING, "day", F.lead("first").over(Window.partitionBy(*HOLDING).orderBy("day")).alias("later")))
    spans = changes.withColumn("next", F.lead("landed_at").over(in_day)).join(next_day, [*HOLDING, "day"])
    return spans.where("held").select(*HOLDING, F.col("landed_at").alias("valid_from"), F.coalesce("next", "later").alias("valid_to"))


def held_at(history: DataFrame, at: Column | datetime) -> DataFrame:
    """The rows of an access history that hold at a time, which may be a column of ``history``."""
    at = F.lit(at) if isinstance(at, datetime) else at
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def access_kept_after_disabling(feeds: Feeds, history: DataFrame | None = None) -> DataFrame:
    """What each account held at the moment it was disabled, since when, and when it was taken away."""
    disabled = acct.latest_accounts(feeds.account_grid, ("Disabled Time",)).select(
        "account_ref", cells.epoch_millis(F.col("Disabled Time")).alias("disabled_at")).where("disabled_at IS NOT NULL")
    history = access_history(feeds) if history is None else history
    return held_at(history.join(disabled, "account_ref"), F.col("disabled_at")).select(
        "account_ref", "kind", "entitlement_ref", "disabled_at", F.col("valid_from").alias("held_since"),
        F.col("valid_to").alias("removed_at"))
