"""Entity resolution across and within the sources via connected components.

The graphs are built as stars rather than from every matching pair: each ABN links to a
node for its normalised name, each page to a node for its title, and each pair of names
within the edit distance links the two name nodes. Components are the same as over all
pairs, but a name held by thousands of ABNs (or a title on thousands of pages) adds one
edge per row instead of one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.functions.rules import DEFAULT_AS_OF
from reglink.functions.text import norm
from reglink.operators.components import connected_components, with_component_size
from reglink.operators.similarity import name_pairs_within
from reglink.plans.models import staged_entity_rows, staged_page_rows
from reglink.runtime import checkpointed, shuffled

# Node ids sort entities before pages before name nodes, so a component's least id is
# its least ABN.
ENTITY_TAG = "E"
PAGE_TAG = "P"
NAME_TAG = "V"


def _labelled_real_nodes(edges: DataFrame) -> DataFrame:
    """Components of ``edges`` restricted to real nodes; ``size`` counts real nodes."""
    components = connected_components(edges).where(~F.col("node").startswith(NAME_TAG))
    return with_component_size(components)


def match_components(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                     max_distance: int = 2) -> DataFrame:
    """Clusters of ABNs and pages connected by likely matches, labelled by their least ABN."""
    entities = staged_entity_rows(spark, tables_dir, as_of).select("abn", norm("entity_name").alias("_name"))
    pages = staged_page_rows(spark, tables_dir, as_of).select(
        F.concat("url_normalized", F.lit("\t"), "company_name_normalized").alias("_page"),
        F.col("company_name_normalized").alias("_title"),
    )
    pairs = checkpointed(name_pairs_within(
        entities.select(F.col("_name").alias("name")), pages.select(F.col("_title").alias("name")), max_distance
    ))
    linked_names = pairs.select(F.col("left_name").alias("_name")).distinct()
    linked_titles = pairs.select(F.col("right_name").alias("_title")).distinct()
    entity_edges = entities.join(shuffled(linked_names), "_name").select(
        F.concat(F.lit(ENTITY_TAG), "abn").alias("src"), F.concat(F.lit(NAME_TAG + "e"), "_name").alias("dst")
    )
    page_edges = pages.join(shuffled(linked_titles), "_title").select(
        F.concat(F.lit(PAGE_TAG), "_page").alias("src"), F.concat(F.lit(NAME_TAG + "p"), "_title").alias("dst")
    )
    name_edges = pairs.select(
        F.concat(F.lit(NAME_TAG + "e"), "left_name").alias("src"),
        F.concat(F.lit(NAME_TAG + "p"), "right_name").alias("dst"),
    )
    edges = entity_edges.unionByName(page_edges).unionByName(name_edges).distinct()
    labelled = _labelled_real_nodes(edges)
    return labelled.select(
        F.when(F.col("node").startswith(ENTITY_TAG), F.lit("entity")).otherwise(F.lit("page")).alias("node_type"),
        F.expr("substring(node, 2)").alias("node_key"),
        F.expr("substring(component, 2)").alias("component"),
        F.col("size").cast("long").alias("size"),
    )


def entity_clusters(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                    max_distance: int = 2) -> DataFrame:
    """ABNs whose staged names chain together within edit distance 2, by least ABN.

    Two ABNs are linked when they hold equal names or names within the distance; rows of
    one ABN never link it to itself.
    """
    entities = staged_entity_rows(spark, tables_dir, as_of).select("abn", F.lower("entity_name").alias("_name"))
    names = entities.select(F.col("_name").alias("name"))
    pairs = checkpointed(name_pairs_within(names, names, max_distance).where(F.col("left_name") != F.col("right_name")))
    holders = entities.groupBy("_name").agg(F.count_distinct("abn").alias("_abns"))
    # A name node joins the graph when two ABNs hold it or when it is near another name.
    shared = holders.where(F.col("_abns") >= 2).select("_name")
    near = pairs.select(F.col("left_name").alias("_name"))
    linked = shared.unionByName(near).distinct()
    abn_edges = entities.join(shuffled(linked), "_name").select(
        F.col("abn").alias("src"), F.concat(F.lit(NAME_TAG), "_name").alias("dst")
    )
    name_edges = pairs.select(
        F.concat(F.lit(NAME_TAG), "left_name").alias("src"), F.concat(F.lit(NAME_TAG), "right_name").alias("dst")
    )
    labelled = _labelled_real_nodes(abn_edges.unionByName(name_edges).distinct())
    # An ABN whose only near names are its own has no link to another ABN.
    labelled = labelled.where(F.col("size") >= 2)
    return labelled.select(
        F.col("node").alias("abn"), F.col("component").alias("cluster"),
        F.col("size").cast("long").alias("cluster_size"),
    )
