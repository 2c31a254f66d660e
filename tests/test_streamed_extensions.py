"""Streamed account attributes equal the batch result, whatever lands when."""

from pyspark.sql import functions as F

from idweave import jobs
from idweave.streaming import extensions
from test_access_reports import root  # noqa: F401


def attributes(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_stream_equals_batch(spark, root):
    assert attributes(jobs.streamed_account_extensions(spark, root)) == attributes(jobs.account_attributes_long(spark, root))


def test_restarts_and_late_files(spark, small_root, tmp_path):
    """Newest rows land first, in several files, with a stop after each."""
    landing, target = tmp_path / "landing", str(tmp_path / "target")
    landing.mkdir()
    tables = {name: spark.read.parquet(f"{small_root}/{name}.parquet") for name in ("account_grid", "datastore_records")}
    for part in (2, 1, 0):
        for name, order in (("account_grid", "page_num"), ("datastore_records", "seq")):
            most = tables[name].agg(F.max(order)).first()[0]
            share = F.least(F.floor(F.col(order) * 3 / (most + 1)), F.lit(2))
            written = tmp_path / f"{name}-{part}"
            tables[name].where(share == part).coalesce(1).write.parquet(str(written))
            next(written.glob("*.parquet")).rename(landing / f"{name}-{part}.parquet")
        got = extensions.streamed_account_extensions(spark, str(landing), target)
    assert attributes(got) == attributes(jobs.account_attributes_long(spark, small_root))


def test_reads_tables_stored_as_part_files(spark, part_files):
    assert attributes(jobs.streamed_account_extensions(spark, part_files)) == attributes(jobs.account_attributes_long(spark, part_files))
