from random import Random

import pytest
from starloom.operators.history import (
    OPEN_END,
    history_view,
    integrity_report,
    annotate_versions,
)
from starloom.operators.scd2 import (
    CheckStrategy,
    TimestampStrategy,
    Scd2Config,
    apply_changes,
    classify_changes,
    rebuild_snapshot,
)
from starloom.plans.dimensions import active_employees
from starloom.plans.feeds import Feeds
from starloom.scratch import materialize
from tests.support import (
    assert_same_rows,
    at,
    column,
    employee,
    make_df,
    raw_employees,
    raw_orders,
    rows,
)

RUN_TIMES = [at(day) for day in (4, 8, 12, 16, 20)]
TRACKING_CASES = {
    "by columns": Scd2Config(["id"], CheckStrategy(["value"])),
    "by columns, keeping absent keys": Scd2Config(
        ["id"], CheckStrategy(["value"]), hard_deletes=False
    ),
    "by stamp": Scd2Config(["id"], TimestampStrategy("stamp")),
    "by stamp, keeping absent keys": Scd2Config(
        ["id"], TimestampStrategy("stamp"), hard_deletes=False
    ),
}


def make_random_observations():
    """Generate extract rows with intermittent keys, changing values and out-of-order timestamps."""
    rng = Random(3)
    timestamps = [None, *map(at, range(2, 24, 2))]
    return [
        (key, rng.choice(["a", "a", "b", None]), rng.choice(timestamps), run_at)
        for key in range(400)
        for run_at in RUN_TIMES
        if rng.random() < 0.7
    ]


def reference_versions(observations, config):
    uses_timestamp = isinstance(config.strategy, TimestampStrategy)
    closed_versions = []
    open_versions = {}
    watermarks = {}

    def close_version(key, changed_at):
        watermarks[key] = max(changed_at, watermarks.get(key, changed_at))
        if key in open_versions:
            closed_versions.append((key, *open_versions.pop(key), watermarks[key]))

    for run_at in RUN_TIMES:
        extract = {
            key: (value, ts)
            for key, value, ts, observed_at in observations
            if observed_at == run_at
        }
        if config.hard_deletes:
            for key in open_versions.keys() - extract.keys():
                close_version(key, run_at)
        for key, (value, ts) in extract.items():
            ts = (ts or run_at) if uses_timestamp else ts
            current = open_versions.get(key)
            if current is None or (
                ts > current[1] if uses_timestamp else value != current[0]
            ):
                close_version(key, ts if uses_timestamp else run_at)
                open_versions[key] = (value, ts, watermarks[key])
    return closed_versions + [
        (key, *version, None) for key, version in open_versions.items()
    ]


@pytest.mark.parametrize("tracking", TRACKING_CASES.values(), ids=TRACKING_CASES)
def test_incremental_merge_and_rebuild_match_reference_implementation(spark, tracking):
    observations = make_random_observations()
    schema = "id bigint, value string, stamp timestamp_ntz, run_at timestamp_ntz"
    all_extracts_df = make_df(spark, schema, *observations)
    snapshot_df = make_df(
        spark, schema.replace("run_at", "valid_from timestamp_ntz, valid_to")
    )
    for run_at in [*RUN_TIMES, RUN_TIMES[-1]]:
        extract_df = make_df(
            spark, schema, *[row for row in observations if row[-1] == run_at]
        )
        open_df, closed_df = (
            snapshot_df.filter(f"valid_to IS {negation} NULL")
            for negation in ("", "NOT")
        )
        changes_df = classify_changes(
            open_df, closed_df, extract_df.drop("run_at"), tracking, run_at
        )
        snapshot_df = materialize(
            closed_df.unionByName(apply_changes(changes_df, tracking))
        )

    expected = reference_versions(observations, tracking)
    assert_same_rows(snapshot_df.collect(), expected)
    assert_same_rows(
        rebuild_snapshot(all_extracts_df, tracking, RUN_TIMES).collect(), expected
    )
    integrity = integrity_report(history_view(snapshot_df), ["id"]).first()
    assert (integrity.multi_open_keys, integrity.overlap_count) == (0, 0)


@pytest.fixture
def promotions(spark):
    """Return feeds where an employee is promoted, changes without a new `updated_at`, then takes leave."""
    employees_df = raw_employees(
        spark,
        employee(loaded_at=at(2)),
        employee(job_title="Lead", updated_at=at(3), loaded_at=at(4)),
        employee(job_title="Chief", updated_at=at(3), loaded_at=at(6)),
        employee(job_title="Chief", status="L/A", updated_at=at(7), loaded_at=at(8)),
    )
    return Feeds(raw_orders(spark), employees_df)


def test_integrity_report_detects_each_anomaly_type(spark):
    snapshot_df = make_df(
        spark,
        "id string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        *[("two open", at(1), None), ("two open", at(2), None)],
        *[("gap", at(1), at(2)), ("gap", at(3), None)],
        ("closed and empty", at(1), at(1)),
    )
    assert integrity_report(history_view(snapshot_df), ["id"]).first().asDict() == {
        "key_count": 3,
        "version_count": 5,
        "closed_keys": 1,
        "multi_open_keys": 1,
        "empty_versions": 1,
        "gap_count": 1,
        "overlap_count": 1,
    }


def test_unchanged_key_has_single_version(spark):
    schema = "id bigint, name string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    versions_df = annotate_versions(
        make_df(spark, schema, (1, "Ada", at(1), OPEN_END)), ["id"], "name"
    )
    assert rows(versions_df, "name", "recency", "reason") == [("Ada", 1, "first")]
