"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

Every function applies the session settings the jobs need, reads the landed
tables below ``root`` with their declared schemas and returns the job's
result as a DataFrame (nothing is collected to the driver).  Jobs whose result
is a catalog table write it and return it as stored.  They put it, as streams
their progress, below the shared folder named by ``spark.checkpoint.dir``
unless a folder is passed in.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from idweave.plans import (access, accounts, applications, attributes, catalog, classifications, edges, entities, history,
                           identity, landing, ownership, payloads, person_matching, records, role_mining as mining, shared_risk,
                           stores)
from idweave.session import prepare
from idweave.sources.tables import Feeds
from idweave.streaming import extensions, records as streams


def feeds(spark: SparkSession, root: str) -> Feeds:
    prepare(spark)
    return Feeds(spark, root)


def _catalog_folder(spark: SparkSession, catalog_path: str | None, job: str) -> str:
    return catalog_path or streams.run_folder(spark, job)


def _table(spark: SparkSession, root: str, table: str, catalog_path: str | None) -> DataFrame:
    """Write one catalog table and return it as stored."""
    return catalog.write_table(feeds(spark, root), table, _catalog_folder(spark, catalog_path, "catalog"))


def _pipeline(spark: SparkSession, root: str, pipeline: str, table: str, catalog_path: str | None) -> DataFrame:
    """Run a pipeline with all its tables and return the main one as stored."""
    folder = _catalog_folder(spark, catalog_path, "catalog")
    run_pipeline(spark, root, pipeline, folder)
    return catalog.read_owned(spark, f"{folder}/{table}")


# Pipelines and their tables.
def applications_job(spark, root, catalog_path=None): return _pipeline(spark, root, "applications", "applications", catalog_path)
def accounts_job(spark, root, catalog_path=None): return _pipeline(spark, root, "accounts", "accounts", catalog_path)
def groups_job(spark, root, catalog_path=None): return _pipeline(spark, root, "groups", "groups", catalog_path)
def roles_job(spark, root, catalog_path=None): return _pipeline(spark, root, "roles", "roles", catalog_path)
def owners_job(spark, root, catalog_path=None): return _pipeline(spark, root, "owners", "persons", catalog_path)
def account_emissions(spark, root): return accounts.account_emissions(feeds(spark, root))
def application_accounts(spark, root, catalog_path=None): return _table(spark, root, "application_accounts", catalog_path)
def datasource_name_index(spark, root): return applications.datasource_name_index(feeds(spark, root))
def application_groups(spark, root, catalog_path=None): return _table(spark, root, "application_groups", catalog_path)
def application_roles(spark, root, catalog_path=None): return _table(spark, root, "application_roles", catalog_path)
def account_roles(spark, root, catalog_path=None): return _table(spark, root, "account_roles", catalog_path)
def group_members(spark, root, catalog_path=None): return _table(spark, root, "group_members", catalog_path)
def group_members_from_grid(spark, root): return edges.group_members_from_grid(feeds(spark, root))
def owner_account_links(spark, root): return entities.owner_account_links(feeds(spark, root))


# Extensions and attributes.
def account_extensions(spark, root, catalog_path=None): return _table(spark, root, "account_extensions", catalog_path)
def group_extensions(spark, root, catalog_path=None): return _table(spark, root, "group_extensions", catalog_path)
def people_extensions(spark, root, catalog_path=None): return _table(spark, root, "people_extensions", catalog_path)
def grid_account_attributes(spark, root): return attributes.grid_account_attributes(feeds(spark, root))
def datastore_record_attributes(spark, root): return attributes.datastore_record_attributes(feeds(spark, root))
def account_attributes_long(spark, root): return attributes.account_attributes_long(feeds(spark, root))
def account_extension_history(spark, root): return attributes.account_extension_history(feeds(spark, root))
def group_attributes_long(spark, root): return attributes.group_attributes_long(feeds(spark, root))
def person_attributes_long(spark, root): return attributes.person_attributes_long(feeds(spark, root))
def attribute_definitions(spark, root): return attributes.attribute_definitions(feeds(spark, root))
def extension_order(spark, root): return attributes.extension_order(feeds(spark, root))
def top_attribute_values(spark, root): return attributes.top_attribute_values(feeds(spark, root))
def attribute_fill_rates(spark, root): return attributes.attribute_fill_rates(feeds(spark, root))


def attribute_dictionary_merge(spark: SparkSession, root: str, dictionary_path: str | None = None):
    """Append new names to the dictionary at ``dictionary_path``; by default to a copy of the landed one."""
    f = feeds(spark, root)
    if dictionary_path is None:
        dictionary_path = streams.run_folder(spark, "dictionary")
        f.attribute_dictionary.write.parquet(dictionary_path)
    return attributes.attribute_dictionary_merge(f, dictionary_path)


# Classifications and risk.
def account_classifications(spark, root): return classifications.account_classifications(feeds(spark, root))
def account_risk_factors(spark, root): return classifications.account_risk_factors(feeds(spark, root))
def classification_catalog(spark, root, catalog_path=None): return _table(spark, root, "classifications", catalog_path)
def risk_factor_catalog(spark, root, catalog_path=None): return _table(spark, root, "risk_factors", catalog_path)


# Account reports.
def status_mapping_audit(spark, root): return accounts.status_mapping_audit(feeds(spark, root))
def epoch_parse_audit(spark, root): return accounts.epoch_parse_audit(feeds(spark, root))
def accounts_by_application(spark, root): return accounts.accounts_by_application(feeds(spark, root))
def top_risky_accounts(spark, root): return accounts.top_risky_accounts(feeds(spark, root))
def stale_enabled_accounts(spark, root): return accounts.stale_enabled_accounts(feeds(spark, root))
def unowned_accounts(spark, root): return accounts.unowned_accounts(feeds(spark, root))
def privileged_accounts_report(spark, root): return accounts.privileged_accounts_report(feeds(spark, root))
def logon_age_quantiles(spark, root): return accounts.logon_age_quantiles(feeds(spark, root))
def account_status_changes(spark, root): return accounts.account_status_changes(feeds(spark, root))
def owner_coverage_by_application(spark, root): return accounts.owner_coverage_by_application(feeds(spark, root))
def person_account_rollup(spark, root): return accounts.person_account_rollup(feeds(spark, root))
def group_membership_changes(spark, root): return edges.membership_changes(feeds(spark, root))
def account_identity_components(spark, root): return identity.account_identity_components(feeds(spark, root))


# Memberships and roles.
def group_member_counts(spark, root): return edges.group_member_counts(feeds(spark, root))
def dangling_memberships(spark, root): return edges.dangling_memberships(feeds(spark, root))
def role_assignment_summary(spark, root): return edges.role_assignment_summary(feeds(spark, root))
def group_risk_exposure(spark, root): return edges.group_risk_exposure(feeds(spark, root))


# Access and ownership.
def access_review(spark, root): return access.access_review(feeds(spark, root))
def leaver_access(spark, root): return access.leaver_access(feeds(spark, root))
def role_source_parity(spark, root): return access.role_source_parity(feeds(spark, root))
def account_group_deviation(spark, root): return access.account_group_deviation(feeds(spark, root))
def redundant_groups(spark, root): return access.redundant_groups(feeds(spark, root))
def owner_suggestions(spark, root): return ownership.owner_suggestions(feeds(spark, root))
def breach_exposure(spark, root): return ownership.breach_exposure(feeds(spark, root))


def role_mining(spark, root): return mining.role_mining(feeds(spark, root))
def person_matches(spark, root): return person_matching.person_matches(feeds(spark, root))
def risk_propagation(spark, root): return shared_risk.risk_propagation(feeds(spark, root))
def shadow_admins(spark, root): return shared_risk.shadow_admins(feeds(spark, root))


def access_history(spark: SparkSession, root: str, catalog_path: str | None = None) -> DataFrame:
    """Write the access history to the catalog and return it as stored; :func:`access_as_of` reads it."""
    folder = _catalog_folder(spark, catalog_path, "catalog")
    catalog.replace_owned(history.access_history(feeds(spark, root)), f"{folder}/access_history")
    return catalog.read_owned(spark, f"{folder}/access_history")


def access_as_of(spark: SparkSession, catalog_path: str, at: datetime) -> DataFrame:
    """Who held which group or role at a time, from the stored access history."""
    return history.held_at(catalog.read_owned(spark, f"{catalog_path}/access_history"), at)


def access_kept_after_disabling(spark, root): return history.access_kept_after_disabling(feeds(spark, root))


# Datasources.
def datasource_conflicts(spark, root): return applications.datasource_conflicts(feeds(spark, root))
def unresolved_group_datasources(spark, root): return applications.unresolved_group_datasources(feeds(spark, root))


# Landing and feed health.
def grid_landing(spark: SparkSession, root: str, target: str | None = None):
    target = target or streams.run_folder(spark, "landing")
    return landing.write_landed_elements(feeds(spark, root), f"{target}/elements", f"{target}/quarantine")


def page_file_landing(spark: SparkSession, folder: str):
    """Landed elements of the raw page files below ``folder``."""
    return payloads.read_page_files(prepare(spark), folder)


def payload_schema(spark, root): return payloads.payload_schema(feeds(spark, root))


def datastore_landing(spark: SparkSession, root: str, target: str | None = None):
    return records.write_landed_records(feeds(spark, root), target or streams.run_folder(spark, "landing"))


def feed_completeness(spark, root): return landing.feed_completeness(feeds(spark, root))
def grid_read_stop(spark, root): return landing.grid_read_stop(feeds(spark, root))
def duplicate_landings(spark, root): return landing.duplicate_landings(feeds(spark, root))
def tombstone_summary(spark, root): return records.tombstone_summary(feeds(spark, root))
def late_arrivals(spark, root): return records.late_arrivals(feeds(spark, root))
def datastore_only_accounts(spark, root): return records.datastore_only_accounts(feeds(spark, root))
def distinct_accounts_approx(spark, root): return records.distinct_accounts_approx(feeds(spark, root))


# Tables kept up to date by later runs.
def accounts_upsert(spark: SparkSession, root: str, path: str | None = None):
    """Bring the accounts table at ``path`` up to date, month by month, rewriting only buckets that change."""
    catalog.checkpoint_root(spark)
    return stores.upsert_accounts(feeds(spark, root), path or streams.run_folder(spark, "accounts"))


def trailing_active_accounts(spark: SparkSession, root: str, path: str | None = None, days: int = 30):
    """Add new days to the summaries at ``path`` and read the trailing counts from them."""
    return stores.trailing_activity(stores.add_daily_activity(feeds(spark, root), path or streams.run_folder(spark, "activity")), days)


def entity_lookup_store(spark: SparkSession, root: str, path: str | None = None):
    """Write the current record of every entity; :func:`stored_entity` looks one up."""
    return stores.write_entity_store(feeds(spark, root), path or streams.run_folder(spark, "entities"))


def stored_entity(spark: SparkSession, path: str, datasource_id: str, entity_id: str):
    return stores.stored_entity(spark, path, datasource_id, entity_id)


# Lookups.
def account_app_roles_lookup(spark: SparkSession, root: str, account_ids: list[str] | DataFrame | None = None):
    """Role assignments for ``account_ids``; by default for every account of the account feed."""
    f = feeds(spark, root)
    if account_ids is None:
        account_ids = accounts.account_elements(f.account_grid, dedup=False).select("account_ref")
    return entities.account_app_roles_lookup(f, account_ids)


def datastore_entity_lookup(spark: SparkSession, root: str, datasource_id: str | None = None,
                            external_id: str | None = None):
    return records.datastore_entity_lookup(feeds(spark, root), datasource_id, external_id)


def datasource_entities(spark: SparkSession, root: str, type_prefix: str = "principal.account",
                        datasource_id: str | None = None):
    return records.datasource_entities(feeds(spark, root), type_prefix, datasource_id)


# Streams.
def incremental_datastore_ingest(spark: SparkSession, root: str, target: str | None = None):
    return streams.incremental_datastore_ingest(spark, root, target)


def streamed_account_state(spark, root): return streams.streamed_account_state(spark, root)
def streamed_account_extensions(spark, root, target=None): return extensions.streamed_account_extensions(spark, root, target)
def streamed_group_membership(spark, root): return streams.streamed_group_membership(spark, root)


# Catalog writes.
def run_pipeline(spark: SparkSession, root: str, pipeline: str, catalog_path: str):
    """Run one pipeline (``applications``, ``accounts``, ``groups``, ``roles``, ``owners``) and replace its tables."""
    return catalog.run_pipeline(feeds(spark, root), pipeline, catalog_path)


def full_catalog_refresh(spark: SparkSession, root: str, catalog_path: str | None = None,
                         dictionary_path: str | None = None):
    """Run all pipelines; new attribute names are appended to the dictionary where its folder is given."""
    f = feeds(spark, root)
    if dictionary_path is not None:
        attributes.append_to_dictionary(f, dictionary_path)
    return catalog.full_catalog_refresh(f, _catalog_folder(spark, catalog_path, "catalog"))


def catalog_contract_check(spark: SparkSession, root: str, catalog_path: str | None = None):
    f = feeds(spark, root)
    folder = _catalog_folder(spark, catalog_path, "catalog")
    if catalog_path is None:
        catalog.full_catalog_refresh(f, folder)
    return catalog.catalog_contract_check(f, folder)


def owned_table_reconcile(spark: SparkSession, root: str, catalog_path: str | None = None):
    return catalog.owned_table_reconcile(feeds(spark, root), _catalog_folder(spark, catalog_path, "catalog"))


def catalog_version_retention(spark: SparkSession, root: str, catalog_path: str | None = None, keep: int = 2):
    folder = _catalog_folder(spark, catalog_path, "versions")
    return catalog.monthly_account_versions(feeds(spark, root), f"{folder}/accounts", keep)


def extension_payload_sharding(spark: SparkSession, root: str, max_bytes: int = 4096):
    return catalog.extension_payload_sharding(feeds(spark, root), max_bytes)
