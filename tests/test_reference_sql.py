"""Jobs against reference SQL run by DuckDB over the same landed tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from paths import data_dir
from idweave.plans import accounts, landing
from idweave.sources.tables import Feeds
from idweave.plans.reference import reference_sql

TABLES = ["account_grid", "group_grid", "owner_grid", "role_grid", "membership_grid", "owner_account_grid",
          "account_role_grid", "datastore_records", "attribute_dictionary"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)


@pytest.mark.parametrize("pages", [1, 3])
@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_status_changes_in_small_buckets(spark, sf, pages):
    root = data_dir(sf) if sf != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    cols, want = _duck(root, reference_sql("account_status_changes"))
    df = accounts.account_status_changes(Feeds(spark, root), pages=pages)
    assert df.columns == cols
    assert sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr) == want


@pytest.mark.parametrize("pages_per_bucket", [1, 3])
@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_read_stop_in_small_buckets(spark, sf, pages_per_bucket):
    root = data_dir(sf) if sf != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    cols, want = _duck(root, reference_sql("grid_read_stop"))
    df = landing.grid_read_stop(Feeds(spark, root), pages_per_bucket=pages_per_bucket)
    assert df.columns == cols
    assert sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr) == want
