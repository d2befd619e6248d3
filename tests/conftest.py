import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import dirty
from tests.support.deliveries import write_tables
from tests.support.results import final_plan, shuffled_columns
from tillhouse import TableStore, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC time zone to catch run timestamps wrongly treated as instants.
            "spark.sql.session.timeZone": "America/Argentina/Buenos_Aires",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_rows():
    return dirty.batches(seed=7)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory, dirty_rows) -> str:
    """Stage `dirty_rows` and dirty landing files as Parquet tables and return their directory."""
    staging_dir = tmp_path_factory.mktemp("dirty")
    return write_tables(
        staging_dir, dirty_rows, dirty.BATCHES, dirty.landed_files(seed=7)
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write during the test, including scratch tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(final_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.fixture
def shuffles(monkeypatch) -> list[set[str]]:
    """Capture the `shuffled_columns` of every DataFrame written to Parquet during the test."""
    column_sets = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        column_sets.extend(shuffled_columns(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return column_sets


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
