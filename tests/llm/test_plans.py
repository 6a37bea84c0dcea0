"""Check the executed plans of the corpus queries using Spark's event log."""

import inspect

import pytest

from tests.events import UNSCALABLE_OPERATORS, recorded
from wiresift.llm import queries

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


def get_plan_operators(spark, query, data_dir, tmp_dir) -> set[str]:
    with recorded(spark, tmp_dir) as event_log:
        assert query(spark, data_dir).collect()
    return event_log.plan_steps


@pytest.mark.parametrize("query", QUERIES)
def test_queries_avoid_cross_joins_and_row_at_a_time_udfs(
    spark, tiny_data_dir, tmp_path, query
):
    assert (
        not get_plan_operators(spark, query, tiny_data_dir, tmp_path)
        & UNSCALABLE_OPERATORS
    )


def test_sharding_uses_no_python_operators(spark, tiny_data_dir, tmp_path):
    operators = " ".join(
        get_plan_operators(spark, queries.shard_slots, tiny_data_dir, tmp_path)
    )
    assert not any(keyword in operators for keyword in ("Python", "Pandas", "Arrow"))
