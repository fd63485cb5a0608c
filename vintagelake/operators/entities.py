"""Winery entity resolution: duplicate names and transitive producer groups.

Two wineries are linked when their normalised names are equal or their website
hosts are equal. Linking every pair sharing a name would be quadratic in the
size of a popular name, so each winery links only to the smallest winery id that
holds the same name key or host, and groups are the connected components of
those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import name_key, website_host
from ..session import materialize
from .components import connected_components


def duplicate_names(current_wineries: DataFrame) -> DataFrame:
    """name_key, ids, wineryids for name keys held by two or more winery ids."""
    keyed = (current_wineries.where(F.col("wineryname").isNotNull())
             .select("wineryid", name_key(F.col("wineryname")).alias("name_key")))
    return (keyed.groupBy("name_key")
            .agg(F.countDistinct("wineryid").alias("ids"),
                 F.array_sort(F.collect_set("wineryid")).alias("wineryids"))
            .where(F.col("ids") >= 2))


def winery_links(current_wineries: DataFrame) -> DataFrame:
    """Bipartite edges (wineryid, node): a node per non-null name key and host."""
    nodes = current_wineries.select(
        "wineryid",
        F.array_compact(F.array(
            F.concat(F.lit("n:"), name_key(F.col("wineryname"))),
            F.concat(F.lit("h:"), website_host(F.col("website"))))).alias("_nodes"))
    return nodes.select("wineryid", F.explode("_nodes").alias("node"))


def connected_groups(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """wineryid, group_id (smallest wineryid of its component), group_size."""
    stored = materialize(edges, "winery_edges")
    hubs = stored.groupBy("node").agg(F.min("wineryid").alias("hub"))
    components = connected_components(stored.join(hubs, "node"), "wineryid", "hub")
    groups = materialize(
        ids.join(components, ids["wineryid"] == components["node"], "left")
        .select("wineryid", F.coalesce("component", "wineryid").alias("group_id")),
        "winery_groups")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("wineryid", "group_id", "group_size")


def entity_groups(current_wineries: DataFrame) -> DataFrame:
    """Producer groups of the current wineries: wineryid, group_id, group_size."""
    ids = current_wineries.select("wineryid").distinct()
    return connected_groups(ids, winery_links(current_wineries))
