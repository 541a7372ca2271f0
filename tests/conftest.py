import os
import tempfile

import duckdb
import pytest

from driftloop.session import build_session, ensure_checkpoint_dir

TABLES = ["income_records", "card_transactions", "score_log", "table_snapshots", "series_league", "movie_catalog",
          "movie_ratings", "model_league", "feature_weights", "embeddings"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="driftloop-test-")
    session = build_session("local[4]", "driftloop-tests", 8,
                            {"spark.driftloop.lake": f"{scratch}/lake", "spark.driftloop.orderedBuckets": "8",
                             "spark.driver.memory": "4g"})
    ensure_checkpoint_dir(session, f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()
