from uuid import uuid4

import pytest

from starloom.session import build_session
from starloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def written(warehouse, monkeypatch):
    """Record the row count of every warehouse write."""
    row_counts, original_write = [], warehouse.write

    def write_and_count(*args, **kwargs):
        version = original_write(*args, **kwargs)
        row_counts.append(warehouse.scan(version).count())
        return version

    monkeypatch.setattr(warehouse, "write", write_and_count)
    return row_counts


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(configure):
    """Keep broadcast joins enabled, but set the threshold below the size of any stored table."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})


@pytest.fixture
def shuffled(spark):
    """Return a function that runs an action and returns its total shuffle write bytes."""
    sc = spark.sparkContext

    def measure_shuffle_bytes(action):
        tag = uuid4().hex
        jvm_sc = sc._jsc.sc()
        tracker = sc.statusTracker()
        sc.addJobTag(tag)
        try:
            action()
        finally:
            sc.removeJobTag(tag)
        jvm_sc.listenerBus().waitUntilEmpty()
        job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
        stage_ids = {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            jvm_sc.statusStore().lastStageAttempt(n).shuffleWriteBytes()
            for n in stage_ids
        )

    return measure_shuffle_bytes


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
