import uuid

import pytest

from smeltwork import Namespace
from smeltwork.releases.categories import default_rules
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import SCHEMAS, data_dir, start_session, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def rules(spark):
    return default_rules(spark)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def any_data_dir(request, spark, tmp_path_factory):
    """Return a data directory, parametrized over generated, edge-case and empty tables."""
    if request.param.startswith("sf"):
        return data_dir(request.param)
    output_dir = tmp_path_factory.mktemp(request.param)
    for name in SCHEMAS:
        records = EDGE_CASE_TABLES[name] if request.param == "awkward" else []
        table(spark, name, *records).coalesce(2).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)
