"""Distributed union-find using joins on a table that maps each non-root node to its root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, MaterializedTable, create_local_df
from threadlens.llm.columns import join_results


class UnionFind:
    """Disjoint sets of 64-bit node ids, each rooted at its smallest node.

    Each iteration hooks every root to its smallest neighbour with a lower id, then compresses paths
    by pointer jumping. Any set with a remaining edge merges within two iterations, so convergence
    takes O(log n) iterations. No set is collected into a single task, and every step is
    materialized, so losing an executor only requires a task retry.
    """

    def __init__(self, spark: SparkSession, scratch: Scratch):
        self._scratch = scratch
        self._roots = MaterializedTable(
            create_local_df(spark, [], "node long, root long"), 0
        )

    def find(
        self, df: DataFrame, node_column: str, output_column: str = "root"
    ) -> DataFrame:
        """Set `output_column` to the root of each node in `node_column`."""
        return _lookup_root(df, node_column, output_column, self._roots)

    def union(self, edges: DataFrame) -> None:
        """Merge the sets containing the two endpoints of each edge."""
        active_edges = self._contract(edges, self._roots)
        while active_edges.n_rows:
            parents = active_edges.rows.groupBy("node").agg(F.min("root").alias("root"))
            parents = self._compress(self._scratch.save(parents))
            if self._roots.n_rows:
                updated_roots = _lookup_root(self._roots.rows, "root", "root", parents)
                self._roots = self._scratch.save(updated_roots.union(parents.rows))
            else:
                self._roots = parents
            if parents.n_rows == active_edges.n_rows:
                break
            active_edges = self._contract(active_edges.rows, parents)

    def _contract(
        self, edges: DataFrame, parents: MaterializedTable
    ) -> MaterializedTable:
        """Return the edges between different sets, directed from the larger root to the smaller."""
        root_edges = _lookup_root(
            _lookup_root(edges.toDF("a", "b"), "a", "a", parents), "b", "b", parents
        )
        ordered_endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias(
            "root"
        )
        return self._scratch.save(
            root_edges.filter("a != b").select(*ordered_endpoints)
        )

    def _compress(self, parents: MaterializedTable) -> MaterializedTable:
        """Compress paths by pointer jumping until every node points directly to its root."""
        while True:
            children = parents.join_side.select(F.col("node").alias("root"))
            if parents.rows.join(children, "root", "left_semi").isEmpty():
                return parents
            parents = self._scratch.save(
                _lookup_root(parents.rows, "root", "root", parents)
            )


def _lookup_root(
    df: DataFrame, node_column: str, output_column: str, parents: MaterializedTable
) -> DataFrame:
    return join_results(
        df,
        F.col(node_column),
        parents.join_side,
        lambda parent: {output_column: F.coalesce(parent["root"], F.col(node_column))},
    )
