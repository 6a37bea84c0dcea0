"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame

from wiresift.functions.expressions import aliased_columns
from wiresift.operators.joins import Lookup
from wiresift.storage import materialize_with_metrics


def _deduplicate_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    undirected_df = edges_df.filter("one != other").selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    materialized_df, metrics = materialize_with_metrics(
        undirected_df.distinct(), links="count(*)"
    )
    return materialized_df, metrics["links"]


def _map_to_representatives(
    df: DataFrame, node_col: str, representatives: Lookup, salt_col: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, if any. Skewed keys are salted by ``salt_col``."""
    joined_df = representatives.select(
        *aliased_columns(**{node_col: "node", "_leader": "leader"})
    ).attach_to(df, [node_col], salt_col)
    return joined_df.selectExpr(
        salt_col, f"coalesce(_leader, {node_col}) AS {node_col}"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge (``one``, ``other``) to another node to its component representative, ``leader``.

    Each iteration maps every node to the node with the lowest seeded hash among itself and its neighbors, then
    contracts the edges. This shrinks any graph by a constant factor in expectation (Lacki, Mirrokni and Wlodarczyk,
    2018), so even long chains converge quickly. A high-degree node's neighbors are never collected in one task.
    """
    edges_df, num_edges = _deduplicate_edges(edges_df)
    mappings: list[Lookup] = []
    while num_edges:
        endpoints_df = edges_df.selectExpr(
            "explode(array(one, other)) AS node", "one", "other"
        )
        candidates_df = endpoints_df.selectExpr(
            "node", "explode(array(one, other)) AS choice"
        )
        min_hash_node = f"min_by(choice, xxhash64({len(mappings)}, choice))"
        representatives = Lookup.of(
            candidates_df.groupBy("node").agg(*aliased_columns(leader=min_hash_node))
        )
        mappings.append(representatives)
        edges_df, num_edges = _deduplicate_edges(
            _map_to_representatives(
                _map_to_representatives(edges_df, "one", representatives, "other"),
                "other",
                representatives,
                "one",
            )
        )
    if not mappings:
        return edges_df.toDF("node", "leader")

    # Compose the mappings in reverse, starting from the last and smallest, so each is read only once.
    resolved = mappings.pop()
    for mapping in reversed(mappings):
        resolved = Lookup.of(
            _map_to_representatives(mapping.frame, "leader", resolved, "node")
        )
    return resolved.frame
