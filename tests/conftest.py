import pytest
from pyspark.sql import DataFrameWriter

from tallylake.load import Load
from tallylake.session import build_session
from tallylake.sources.raw import RawTables
from tallylake.storage.lakehouse import Lakehouse
from tests.awkward import generate_edge_case_tables
from tests.support import get_dataset_path, write_raw_tables

# The tests run many tiny jobs that finish before full JIT optimisation would pay off.
QUICK_START_JVM = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-Xms2g",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(QUICK_START_JVM),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest realistic dataset."""
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write raw tables in which nearly every row is an edge case."""
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write empty raw tables."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture each Parquet write's physical plan, disabling auto-broadcast to mimic large tables."""
    plans = []
    original_write = DataFrameWriter.parquet
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield plans
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture
def load_of(spark, lake, tmp_path_factory):
    """Return a factory that builds a Load from raw rows. All loads in a test share a lakehouse."""

    def make_load(run_id="run-1", strict=False, **tables):
        raw = RawTables(
            spark, write_raw_tables(tmp_path_factory.mktemp("raw"), **tables)
        )
        return Load(raw, lake, run_id, strict)

    return make_load
