"""idweave: Spark jobs that turn landed identity-inventory feeds into a typed catalog.

The feeds are paged grid exports (accounts, groups, owners, roles, memberships,
owner-account links) landed one JSON element per row, plus datastore records
(entities and graph edges).  Every job is a DataFrame plan: JSON is parsed once
into Spark's VARIANT type, cells are read with built-in variant functions, and
order-dependent results (first seen, last write wins) use the landed arrival
keys through ``min_by`` / ``max_by`` aggregates instead of sorts.
"""

from idweave.session import prepare, build_session

__all__ = ["prepare", "build_session"]
