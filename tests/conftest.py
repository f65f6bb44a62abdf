import os
from itertools import takewhile

import pytest

from labelflow.operators.lexicon import Lexicon
from labelflow.session import build_session
from labelflow.sources.tables import SCHEMAS, create_local_dataframe
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and either a DDL schema or an input table name."""
    return lambda schema, rows: create_local_dataframe(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture(scope="session")
def lexicon(table):
    lemmas = [
        ("tents", "tent"),
        ("children", "child"),
        ("peoples", "people"),
        ("people", "person"),
    ]
    tags = [("send", "VB"), ("need", "VBP"), ("sent", "VBD"), ("tent", "NN")]
    return Lexicon(table("lemmas", lemmas), table("word_tags", tags))


@pytest.fixture
def query_output(monkeypatch, tmp_path):
    """Redirect the output of the predefined queries to a per-test folder and return its path."""
    monkeypatch.setattr("labelflow.plans.dataset.Dataset.output", str(tmp_path))
    return str(tmp_path)


@pytest.fixture
def plans_run(spark):
    """Return a function that lists the physical plans executed since the test started."""
    store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList(max(store.executionsCount() - 200, 0), 200)
        return (executions.apply(i) for i in reversed(range(executions.size())))

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    return lambda: [
        execution.physicalPlanDescription()
        for execution in takewhile(
            lambda e: e.executionId() > baseline_id, iter_executions()
        )
    ]


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)
