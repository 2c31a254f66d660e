import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from idweave.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "8g",
                                   "spark.idweave.spreadScans": "true"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    from paths import data_dir
    return data_dir("0.001")


@pytest.fixture(scope="session")
def part_files(spark, small_root, tmp_path_factory):
    """The smallest landing with each streamed table as a folder of part files."""
    root = str(tmp_path_factory.mktemp("parts"))
    for table in ("account_grid", "datastore_records"):
        spark.read.parquet(f"{small_root}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.fixture
def plans(spark, monkeypatch):
    """The plans of all checkpoints that the test takes."""
    found, kind = [], type(spark.range(0))
    checkpoint = kind.checkpoint

    def noted(self, *args, **kwargs):
        found.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(kind, "checkpoint", noted)
    return found
