import os
import tempfile

import duckdb
import pytest

from jobsift.session import local_session

TABLES = (
    "capture_files", "saved_pages", "stored_offers", "status_changes", "letter_requests",
    "extract_replies", "score_replies", "letter_replies", "vector_replies", "profiles",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, 8, app="jobsift-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jobsift-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
