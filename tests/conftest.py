import pytest

from formguide.operators import joins
from formguide.runtime import session_builder
from formguide.settings import BROADCAST_BYTES, MIN_CHUNK_ROWS, TASK_ROWS
from tests.messy_league import build_tables, write_tables
from tests.support import data_folder, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("formguide-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths on small inputs: salted joins, chunked series and distributed solvers."""
    monkeypatch.setattr(joins, "_PROBE_SHARE", 1.0)
    monkeypatch.setattr(joins, "_MIN_ROWS_PER_SALT", 1)
    settings = {
        BROADCAST_BYTES.key: "-1",
        MIN_CHUNK_ROWS.key: "1",
        TASK_ROWS.key: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return a source directory with small, dirty and skewed league datasets."""
    return write_tables(tmp_path_factory.mktemp("messy"), build_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a source directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample():
    """Return a source directory with ten seasons of both leagues."""
    return data_folder("sf0.01")
