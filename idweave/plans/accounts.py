"""Account pipeline: typed accounts, their links, and account-level reports.

Every job reads the account grid once, extracts only the cells it needs from
the parsed element, and resolves "last arrival wins" with one ``max_by``
aggregate keyed by account ref.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions import cells, vocab
from idweave.operators import signals
from idweave.plans import entities
from idweave.sources import grid
from idweave.sources.tables import Feeds

TYPED_KEYS = ("Id", "Email", "Account Name", "Display Name", "UPN", "Account Type", "Status",
              "Created", "Last Logon", "Disabled Time")
TIME_KEYS = (("Created", "created_at"), ("Last Logon", "last_login_at"), ("Disabled Time", "disabled_at"))


def account_elements(account_grid: DataFrame, cell_keys=(), *, dedup: bool = True,
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """Identified account elements: ``page_num, pos, account_ref`` plus the named cells."""
    return grid.keyed_elements(account_grid, vocab.ACCOUNT_REF_KEYS, cell_keys, ref="account_ref",
                               dedup=dedup, extra=extra)


def latest_accounts(account_grid: DataFrame, cell_keys=(), extra: dict[str, Column] | None = None) -> DataFrame:
    """The last-arriving element of each account ref with the named cells (copies need no dedup)."""
    return grid.latest(account_elements(account_grid, cell_keys, dedup=False, extra=extra), "account_ref")


def name_of(account_ref: Column) -> Column:
    return cells.first_non_empty(F.col("Account Name"), F.col("Display Name"), account_ref)


def typed_accounts(elements: DataFrame) -> DataFrame:
    """Map account elements (with the typed cells) to the accounts table columns."""
    ref = F.col("account_ref")
    return elements.select(
        ref.alias("account_ref"),
        cells.account_type(F.col("Account Type")).alias("account_type"),
        name_of(ref).alias("name"),
        F.col("Display Name").alias("display_name"),
        F.col("UPN").alias("upn"),
        cells.account_enabled(F.col("Status")).alias("enabled"),
        cells.account_status(F.col("Status")).alias("status"),
        *[cells.epoch_millis(F.col(k)).alias(out) for k, out in TIME_KEYS],
        cells.empty_to_null(F.col("Email")).alias("primary_email"),
    )


def accounts(feeds: Feeds) -> DataFrame:
    """The typed accounts table: one row per account ref from its last-arriving element."""
    return typed_accounts(latest_accounts(feeds.account_grid, TYPED_KEYS))


def account_emissions(feeds: Feeds) -> DataFrame:
    """Every identified element as emitted, before per-ref dedup (a page landed twice counts once)."""
    df = account_elements(feeds.account_grid, ("Account Name", "Display Name", "Status", "Data Source Id"))
    return df.select("page_num", "pos", "account_ref", name_of(F.col("account_ref")).alias("name"),
                     F.col("Status").alias("status_raw"), F.col("Data Source Id").alias("application_ref"))


def application_accounts(feeds: Feeds) -> DataFrame:
    """Distinct (application, account) links over all elements with both sides set."""
    df = account_elements(feeds.account_grid, ("Data Source Id",), dedup=False)
    return (df.where(F.col("Data Source Id") != "")
            .select(F.col("Data Source Id").alias("application_ref"), "account_ref").distinct())


def status_mapping_audit(feeds: Feeds) -> DataFrame:
    """Each raw status and account-type value with its mapped value and element count."""
    df = account_elements(feeds.account_grid, ("Status", "Account Type"))
    rows = df.select(F.explode(F.array(
        F.struct(F.lit("status").alias("field"), F.col("Status").alias("raw"),
                 cells.account_status(F.col("Status")).alias("mapped"),
                 cells.account_enabled(F.col("Status")).alias("enabled")),
        F.struct(F.lit("type").alias("field"), F.col("Account Type").alias("raw"),
                 cells.account_type(F.col("Account Type")).alias("mapped"),
                 F.lit(None).cast("boolean").alias("enabled")))).alias("r")).select("r.*")
    return (rows.groupBy("field", "raw")
            .agg(F.first("mapped").alias("mapped"), F.first("enabled").alias("enabled"),
                 F.count(F.lit(1)).alias("elements")))


def epoch_parse_audit(feeds: Feeds) -> DataFrame:
    """How each time cell of the account feed parses: absent, not_text, empty, parsed or rejected."""
    extra = {}
    for key, _ in TIME_KEYS:
        x = cells.raw_cell(grid.v(), key)
        text = F.when(cells.is_text(x), F.variant_get(x, "$", "string"))
        extra[key] = (F.when(x.isNull(), F.lit("absent"))
                      .when(text.isNull(), F.lit("not_text"))
                      .when(text == "", F.lit("empty"))
                      .when(cells.epoch_millis_value(text).isNotNull(), F.lit("parsed"))
                      .otherwise(F.lit("rejected")))
    df = account_elements(feeds.account_grid, extra=extra)
    rows = df.select(F.explode(F.array(*[
        F.struct(F.lit(key).alias("column_name"), F.col(key).alias("outcome")) for key, _ in TIME_KEYS
    ])).alias("r")).select("r.*")
    return rows.groupBy("column_name", "outcome").agg(F.count(F.lit(1)).alias("elements"))


def accounts_by_application(feeds: Feeds) -> DataFrame:
    """Per application, distinct accounts by mapped status, type and enabled flag."""
    df = latest_accounts(feeds.account_grid, ("Data Source Id", "Status", "Account Type"))
    mapped = df.select(F.col("Data Source Id").alias("application_ref"),
                       cells.account_status(F.col("Status")).alias("status"),
                       cells.account_type(F.col("Account Type")).alias("account_type"),
                       cells.account_enabled(F.col("Status")).alias("enabled"), "account_ref")
    return (mapped.groupBy("application_ref", "status", "account_type")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.col("enabled")).alias("enabled_accounts")))


def _risk_cell(key: str) -> Column:
    return F.col(key)


def top_risky_accounts(feeds: Feeds, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the highest summed risk weight (ties by account ref)."""
    df = latest_accounts(feeds.account_grid, vocab.RISK_COLUMNS)
    score, indicators = signals.risk_score(_risk_cell)
    scored = df.select("account_ref", score.alias("score"), indicators.cast("int").alias("indicators"))
    scored = scored.where(F.col("indicators") > 0)
    # A global top-k: each partition keeps its own k best before one small final sort.
    top = scored.orderBy(F.col("score").desc(), F.col("account_ref").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("account_ref").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_ref", "score", "indicators")


DEFAULT_STALE_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def stale_enabled_accounts(feeds: Feeds, cutoff: datetime = DEFAULT_STALE_CUTOFF) -> DataFrame:
    """Enabled accounts whose last logon is unknown or before ``cutoff``."""
    df = latest_accounts(feeds.account_grid, ("Status", "Last Logon", "Data Source Id"))
    out = df.select("account_ref", F.col("Data Source Id").alias("application_ref"),
                    cells.epoch_millis(F.col("Last Logon")).alias("last_login_at"),
                    cells.account_enabled(F.col("Status")).alias("enabled"))
    cut = F.timestamp_micros(F.lit(int(cutoff.timestamp() * 1_000_000)))
    return (out.where(F.col("enabled") & (F.col("last_login_at").isNull() | (F.col("last_login_at") < cut)))
            .select("account_ref", "application_ref", "last_login_at"))


def owned_account_refs(owner_account_grid: DataFrame) -> DataFrame:
    """Account ids that some owner (non-empty Identity Id) is linked to."""
    links = grid.elements(owner_account_grid, {"person_ref": grid.cell("Identity Id"),
                                               "account_ref": grid.cell("Account Id")}, dedup=False)
    return links.where((F.col("person_ref") != "") & (F.col("account_ref") != "")).select("account_ref").distinct()


def unowned_accounts(feeds: Feeds) -> DataFrame:
    """Enabled accounts no owner is linked to, with whether the feed flags them as ownerless."""
    df = latest_accounts(feeds.account_grid, ("Status", "Data Source Id", vocab.NO_OWNER_COLUMN))
    enabled = df.where(cells.account_enabled(F.col("Status")))
    owned = owned_account_refs(feeds.owner_account_grid)
    return (enabled.join(owned, "account_ref", "left_anti")
            .select("account_ref", F.col("Data Source Id").alias("application_ref"),
                    (F.col(vocab.NO_OWNER_COLUMN) != "").alias("flagged")))


def owner_coverage_by_application(feeds: Feeds) -> DataFrame:
    """Per application: accounts, owned ones, ones flagged ownerless, and both (contradictions)."""
    df = latest_accounts(feeds.account_grid, ("Data Source Id", vocab.NO_OWNER_COLUMN))
    owned = owned_account_refs(feeds.owner_account_grid).withColumn("owned", F.lit(True))
    joined = df.join(owned, "account_ref", "left").select(
        F.col("Data Source Id").alias("application_ref"),
        F.coalesce(F.col("owned"), F.lit(False)).alias("owned"),
        (F.col(vocab.NO_OWNER_COLUMN) != "").alias("flagged"))
    return joined.groupBy("application_ref").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("owned").alias("owned"),
        F.count_if("flagged").alias("flagged_no_owner"),
        F.count_if(F.col("owned") & F.col("flagged")).alias("contradictions"))


def _flag_cell(key: str) -> Column:
    return F.col(key)


def privileged_accounts_report(feeds: Feeds) -> DataFrame:
    """Privileged or global-admin accounts with application, status and summed risk weight."""
    flag_keys = tuple(k for keys, _, _ in vocab.PRIVILEGE_FLAGS for k in keys)
    df = latest_accounts(feeds.account_grid, ("Status", "Data Source Id", "Classifications") + flag_keys
                         + vocab.RISK_COLUMNS)
    tag_slugs = F.transform(cells.split_tags(F.col("Classifications")), cells.slug)
    privileged = cells.truthy(F.col("Is Privileged")) | F.array_contains(tag_slugs, "privileged")
    global_admin = cells.truthy(cells.first_non_empty(F.col("Is Global Admin"), F.col("Global Admin")))
    score, _ = signals.risk_score(_risk_cell)
    out = df.select("account_ref", F.col("Data Source Id").alias("application_ref"),
                    privileged.alias("privileged"), global_admin.alias("global_admin"),
                    cells.account_status(F.col("Status")).alias("status"),
                    cells.account_enabled(F.col("Status")).alias("enabled"),
                    score.alias("risk_weight"))
    return out.where(F.col("privileged") | F.col("global_admin"))


def logon_age_quantiles(feeds: Feeds, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of last logon per application.

    ``percentile_approx`` keeps a bounded sketch per application, so a
    datasource holding a third of all accounts costs no more memory than a
    small one; ``accuracy`` 10,000 bounds the rank error to 0.01% of the rows.
    """
    df = latest_accounts(feeds.account_grid, ("Data Source Id", "Last Logon"))
    ms = cells.epoch_millis_value(F.col("Last Logon"))
    vals = df.select(F.col("Data Source Id").alias("application_ref"), ms.alias("ms")).where("ms IS NOT NULL")
    q = F.percentile_approx("ms", [0.5, 0.9, 0.99], accuracy)
    agg = vals.groupBy("application_ref").agg(F.count(F.lit(1)).alias("accounts"), q.alias("q"))
    return agg.select("application_ref", "accounts",
                      *[F.timestamp_millis(F.col("q")[i]).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def account_status_changes(feeds: Feeds, pages: int = 1000) -> DataFrame:
    """Consecutive listings of one account whose mapped status differs.

    A page holds at most a thousand elements, so a bucket of ``pages`` pages is
    bounded.  Within each (account, bucket) segment a window compares each
    listing with the one before it; the first listing of a segment is compared
    with the last status of the account's previous segment, taken from a table
    with one row per segment.  An account listed in a third of all elements is
    thus spread over many window partitions.  Both the window and the segment
    table read one repartitioning on (account, bucket), which Spark computes once.
    """
    df = account_elements(feeds.account_grid, ("Status",))
    df = df.select("account_ref", "page_num", "pos", cells.account_status(F.col("Status")).alias("status"),
                   F.floor(F.col("page_num") / pages).alias("bucket"))
    df = df.repartition("account_ref", "bucket")
    order = F.struct("page_num", "pos")
    w = Window.partitionBy("account_ref", "bucket").orderBy("page_num", "pos")
    inner = (df.withColumn("from_status", F.lag("status").over(w))
             .where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status")))
             .select("account_ref", "page_num", "pos", "from_status", F.col("status").alias("to_status")))
    segments = df.groupBy("account_ref", "bucket").agg(
        F.min(order).alias("first"), F.min_by("status", order).alias("first_status"),
        F.max_by("status", order).alias("last_status"))
    before = Window.partitionBy("account_ref").orderBy("bucket")
    edges = (segments.withColumn("from_status", F.lag("last_status").over(before))
             .where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("first_status")))
             .select("account_ref", F.col("first.page_num").alias("page_num"), F.col("first.pos").alias("pos"),
                     "from_status", F.col("first_status").alias("to_status")))
    return inner.unionByName(edges)


def person_account_rollup(feeds: Feeds) -> DataFrame:
    """Per person: linked accounts, how many the account feed knows, enabled ones, applications and risk.

    Persons are the refs of the owner feed and of the owner-account links
    (``known_person`` tells them apart).  Each linked account is read from its
    last-arriving element: ``enabled``, its application and the summed weight
    of its risk cells.  Links join the accounts on the account ref; a person
    linked to a third of all accounts is reduced map-side by the per-person
    aggregation, and one account linked to very many persons is split by
    adaptive skew-join handling.
    """
    links = entities.owner_account_links(feeds).select("person_ref", "account_ref")
    latest = latest_accounts(feeds.account_grid, ("Status", "Data Source Id") + vocab.RISK_COLUMNS)
    score, _ = signals.risk_score(_risk_cell)
    accts = latest.select("account_ref", F.lit(True).alias("known"),
                          cells.account_enabled(F.col("Status")).alias("enabled"),
                          cells.empty_to_null(F.col("Data Source Id")).alias("application_ref"),
                          score.alias("risk_weight"))
    per_person = links.join(accts, "account_ref", "left").groupBy("person_ref").agg(
        F.count(F.lit(1)).alias("linked_accounts"),
        F.count_if(F.coalesce(F.col("known"), F.lit(False))).alias("known_accounts"),
        F.count_if(F.coalesce(F.col("enabled"), F.lit(False))).alias("enabled_accounts"),
        F.count_distinct("application_ref").alias("applications"),
        F.coalesce(F.sum("risk_weight"), F.lit(0.0)).alias("risk_weight"))
    persons = entities.persons(feeds).select("person_ref", F.lit(True).alias("known_person"))
    out = persons.join(per_person, "person_ref", "full")
    return out.select(
        "person_ref", F.coalesce(F.col("known_person"), F.lit(False)).alias("known_person"),
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("linked_accounts", "known_accounts", "enabled_accounts", "applications")],
        F.coalesce(F.col("risk_weight"), F.lit(0.0)).alias("risk_weight"))
