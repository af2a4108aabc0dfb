"""Connected components of the crosswalk graph.

Nodes are store apps, console title ids and catalog games; edges come from
store links, title resolutions and console concepts (title ids the console
service lists as one game). A concept listing k title ids contributes k - 1
edges (a star around its smallest id), never all k * (k - 1) pairs. A component
is labelled with the smallest catalog id in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.operators.components import connected_components


def _node(kind: str, node_id) -> F.Column:
    return F.struct(F.lit(kind).alias("node_type"), node_id.cast("string").alias("node_id"))


def crosswalk_graph(url_matches: DataFrame, store_resolved: DataFrame, console_titles: DataFrame,
                    title_resolved: DataFrame, concepts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the crosswalk graph.

    Nodes are (node_type, node_id, label) with a catalog node's own id as its
    starting label; edges are (a, b) pairs of node structs.
    """
    link_edges = url_matches.select(_node("steam", F.col("steam_appid")).alias("a"),
                                    _node("igdb", F.col("igdb_id")).alias("b"))
    resolved = (console_titles.join(title_resolved.select("title", "igdb_id"), "title")
                .filter(F.col("igdb_id").isNotNull() & (F.col("igdb_id") != 0)))
    title_edges = resolved.select(_node("ps", F.col("ps_np_title_id")).alias("a"),
                                  _node("igdb", F.col("igdb_id")).alias("b"))
    ids = (concepts.select(F.array_distinct(F.filter("concept_ids", lambda x: x.isNotNull())).alias("ids"))
           .filter(F.size("ids") > 1))
    concept_edges = (ids.select(F.array_min("ids").alias("hub"), F.explode("ids").alias("member"))
                     .filter(F.col("member") != F.col("hub"))
                     .select(_node("ps", F.col("hub")).alias("a"), _node("ps", F.col("member")).alias("b")))
    edges = link_edges.unionByName(title_edges).unionByName(concept_edges).distinct()

    store_ids = store_resolved.filter(F.col("igdb_id").isNotNull() & (F.col("igdb_id") != 0))
    nodes = (edges.select(F.col("a").alias("n")).unionByName(edges.select(F.col("b").alias("n")))
             .unionByName(store_resolved.select(_node("steam", F.col("steam_appid")).alias("n")))
             .unionByName(store_ids.select(_node("igdb", F.col("igdb_id")).alias("n")))
             .unionByName(console_titles.filter(F.col("ps_np_title_id").isNotNull())
                          .select(_node("ps", F.col("ps_np_title_id")).alias("n")))
             .distinct()
             .select("n.node_type", "n.node_id"))
    nodes = nodes.withColumn("label", F.when(F.col("node_type") == "igdb", F.col("node_id").cast("long")))
    return nodes, edges


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest ``label`` in its component (NULL if none has one).

    ``nodes``: (node_type, node_id, label); ``edges``: (a, b) node structs.
    """
    members = connected_components(edges).select("node.node_type", "node.node_id", "component")
    placed = nodes.join(members, ["node_type", "node_id"], "left")
    smallest = placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("label").alias("smallest"))
    return (placed.join(smallest, "component", "left")
            .select("node_type", "node_id", F.when(F.col("component").isNull(), F.col("label")).otherwise(F.col("smallest"))
                    .alias("label")))
