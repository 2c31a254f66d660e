"""Reference SQL for checking jobs with an independent engine.

Each file beside this module states one job's result in DuckDB SQL over the
landed tables (registered as views under their table names).  Jobs whose
result needs the recursive JSON flatten or Spark-only functions have no file
here; plain-Python versions in the tests cover them.
"""

from __future__ import annotations

from pathlib import Path

# Job name -> SQL file (without .sql) stating its result.
REFERENCE_FILES = {
    "applications_job": "first_seen_applications",
    "accounts_job": "typed_accounts_last_arrival",
    "account_emissions": "identified_account_elements",
    "application_accounts": "account_application_links",
    "datasource_name_index": "datasource_names_resolved",
    "application_groups": "group_application_links",
    "application_roles": "role_application_links",
    "account_roles": "live_role_assignments",
    "group_members": "live_group_memberships",
    "group_members_from_grid": "grid_group_memberships",
    "groups_job": "typed_groups_last_arrival",
    "roles_job": "typed_roles_last_arrival",
    "owners_job": "typed_persons_last_arrival",
    "tombstone_summary": "record_type_summary",
    "duplicate_landings": "repeated_landings",
    "feed_completeness": "feed_landing_completeness",
    "datastore_only_accounts": "datastore_accounts_missing_from_grid",
    "owner_account_links": "owner_account_pairs",
    "status_mapping_audit": "raw_status_and_type_values",
    "group_member_counts": "group_member_sources",
    "group_risk_exposure": "group_member_risk",
    "role_assignment_summary": "role_holder_summary",
    "grid_landing": "landed_grid_elements",
    "datastore_landing": "normalised_records",
    "incremental_datastore_ingest": "ingested_records",
    "epoch_parse_audit": "time_cell_outcomes",
    "accounts_by_application": "accounts_per_application_status_type",
    "top_risky_accounts": "highest_risk_accounts",
    "stale_enabled_accounts": "enabled_accounts_not_seen_since_cutoff",
    "unowned_accounts": "enabled_accounts_without_owner_link",
    "privileged_accounts_report": "privileged_and_admin_accounts",
    "account_classifications": "classification_entries_per_element",
    "account_risk_factors": "risk_entries_per_element",
    "classification_catalog": "classification_definitions",
    "risk_factor_catalog": "risk_definitions_last_weight",
    "account_app_roles_lookup": "role_assignments_of_grid_accounts",
    "datastore_entity_lookup": "busiest_entity_current_record",
    "datasource_conflicts": "conflicting_datasources",
    "unresolved_group_datasources": "unresolved_datasource_names",
    "dangling_memberships": "edges_with_unknown_ends",
    "late_arrivals": "records_landed_late",
    "account_status_changes": "consecutive_status_changes",
    "owner_coverage_by_application": "owner_links_by_application",
    "streamed_account_state": "current_account_records",
    "streamed_group_membership": "present_group_members",
    "grid_read_stop": "sequential_read_stop_points",
    "account_attributes_long": "merged_account_attributes",
    "group_attributes_long": "merged_group_attributes",
    "person_attributes_long": "merged_person_attributes",
    "account_extensions": "account_attribute_extensions",
    "group_extensions": "group_attribute_extensions",
    "people_extensions": "person_attribute_extensions",
    "grid_account_attributes": "account_grid_leftover_attributes",
    "datastore_record_attributes": "live_record_attributes",
    "attribute_definitions": "attribute_names_and_writers",
    "attribute_dictionary_merge": "dictionary_with_new_names",
    "top_attribute_values": "most_common_attribute_values",
    "attribute_fill_rates": "attribute_share_per_application",
}


def reference_sql(name: str) -> str:
    return (Path(__file__).parent / f"{REFERENCE_FILES[name]}.sql").read_text()
