from datetime import timedelta
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from starloom.functions.times import timestamp_literal
from starloom.operators.corrections import update_where
from starloom.operators.linking import assign_connected_groups
from starloom.operators.ordering import preview, with_next_timestamp, with_rank
from starloom.operators.sets import diff_tables
from starloom.operators.validity import as_of, join_as_of
from tests.support import assert_same_rows, at, column, make_df, rows


def test_update_where_sets_values_and_timestamp_based_on_original_row(spark):
    df = make_df(
        spark, "name string, updated_at timestamp_ntz", ("a", at(1)), (None, at(1))
    )
    updated_df = update_where(
        df, F.col("name") == "a", {"name": F.lit("b")}, timestamp_literal(at(2))
    )
    assert rows(updated_df) == [("b", at(2)), (None, at(1))]


def test_diff_tables_counts_duplicates_and_ignores_extra_columns(spark):
    old_df = make_df(spark, "id string", ("a",), ("a",), ("a",), (None,))
    new_df = make_df(
        spark, "note string, id string", ("x", "a"), ("y", None), ("z", "b")
    )
    assert rows(diff_tables(old_df, new_df)) == [("a", "removed", 2), ("b", "added", 1)]


def test_preview_sorts_strings_by_code_point_with_nulls_last(spark):
    df = make_df(spark, "id string", (None,), ("9",), ("10",), ("10",))
    assert rows(preview(df, count=3)) == [(1, "10"), (2, "10"), (3, "9")]


def test_as_of_matches_only_newer_version_at_boundary(spark):
    history_df = make_df(
        spark,
        "id bigint, title string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        *[
            (1, "old", at(2), at(4)),
            (1, "empty", at(4), at(4)),
            (1, "new", at(4), at(6)),
        ],
        (1, "back", at(8), None),
    )
    assert column(as_of(history_df, at(4)), "title") == ["new"]

    events = [(1, at(day)) for day in (1, 2, 4, 6, 9)] + [(1, None), (None, at(4))]
    facts_df = make_df(spark, "id bigint, moment timestamp_ntz", *events)
    joined_df = join_as_of(facts_df, history_df, ["id"], F.col("moment"), ["title"])
    assert [row[-1] for row in rows(joined_df)] == [
        None,
        "old",
        "new",
        None,
        "back",
        None,
        None,
    ]


def test_bucketed_rank_equals_one_plus_count_of_greater_values(spark):
    rng = Random(5)
    cents = [
        rng.randint(-(10**exponent), 10**exponent)
        for exponent in range(1, 25)
        for _ in range(10)
    ]
    cents += [0] * 50 + [10**22 + offset for offset in range(20)]
    data = [(rng.choice("ab"), Decimal(amount).scaleb(-2)) for amount in cents]
    ranked_df = with_rank(
        make_df(spark, "team string, v decimal(30,2)", *data), ["team"], "v", "rank"
    )
    expected = [
        (team, value, 1 + sum(t == team and v > value for t, v in data))
        for team, value in data
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_with_next_timestamp_crosses_day_boundaries(spark):
    rng = Random(6)
    hours = rng.sample(range(900), 99)
    events = [(rng.choice("ab"), at(1) + timedelta(hours=hour)) for hour in hours]
    df = make_df(spark, "id string, moment timestamp_ntz", *events)
    expected = [
        (
            key,
            event_time,
            min((ts for k, ts in events if k == key and ts > event_time), default=None),
        )
        for key, event_time in events
    ]
    assert_same_rows(
        with_next_timestamp(df, ["id"], "moment", "next").collect(), expected
    )


def test_connected_components_span_long_chains_and_hubs(spark):
    rng = Random(7)
    ids = [f"id{number}" for number in rng.sample(range(1000), 400)]
    chain_edges = [
        (ids[n + offset], f"chain{n}") for n in range(100) for offset in (0, 1)
    ]
    hub_edges = [(member, "hub") for member in ids[101:200]]
    random_edges = [(rng.choice(ids[200:]), rng.choice(ids)) for _ in range(250)]
    edges = set(chain_edges + hub_edges + random_edges)

    components = []
    for member, name in edges:
        connected = [
            c for c in components if any(member == m or name == n for m, n in c)
        ]
        components = [c for c in components if c not in connected] + [
            {(member, name)}.union(*connected)
        ]
    expected = [
        (*edge, min(component)[0], len(component))
        for component in components
        for edge in component
    ]
    edges_df = make_df(spark, "id string, name string", *edges)
    assert_same_rows(
        assign_connected_groups(edges_df, "id", "name").collect(), expected
    )
