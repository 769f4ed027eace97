"""Cluster near-duplicate embeddings using neighbour graph edges that meet a similarity threshold.

Identical vectors are first deduplicated into one node. If a neighbour list overflows even at its
maximum size, the whole component is compared exactly with every node that could link to it, inside
or outside it, and the components are recomputed. The list size limit therefore loses no links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointledger.llm.crowds import count_dense_cluster_links
from pointledger.llm.nn_descent import (
    NNDescentConfig,
    build_neighbour_graph,
    compute_true_link_counts,
)
from pointledger.llm.storage import ScratchSpace, store
from pointledger.llm.vectors import get_count_and_dimension, is_finite_nonzero
from pointledger.operators.components import connected_components
from pointledger.operators.frames import look_up


def find_near_duplicate_embeddings(
    embeddings: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    pack_size: int = 512,
) -> DataFrame:
    """Return `vec_id, n_links, component_id, kept, audited_recall` per `vec_id, label, embedding`.

    Two rows with the same label are linked if their cosine similarity, in double precision, meets
    the threshold. `n_links` counts the directly linked rows found, `component_id` is the smallest
    id in the connected component, and `kept` flags that id. `pack_size` only limits the tile size.
    `audited_recall` is the fraction of a sample's true links to other vectors that `n_links`
    counts, with no cap on links per vector, or null if the sample has none.

    A row with a null id or label, or whose vector is null, empty, zero or contains a null or
    non-finite element, has no links and is kept. Shorter vectors are zero-padded. Duplicate rows
    are linked to each other and get identical results. Empty input gives empty output, and other
    columns are ignored.
    """
    df = embeddings.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    df = df.toDF("vec_id", "label", "vector")
    is_valid = F.col("vec_id").isNotNull() & is_finite_nonzero(F.col("vector"))
    df = df.withColumn("label", F.when(is_valid, F.col("label")))
    with ScratchSpace(embeddings.sparkSession) as scratch:
        nodes = scratch.store(
            df.filter(F.col("label").isNotNull())
            .groupBy("label", "vector")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumns(
                {"node": F.monotonically_increasing_id(), "scope": F.xxhash64("label")}
            )
        )
        _, dimension = get_count_and_dimension(nodes)
        ground_truth = scratch.store(
            compute_true_link_counts(nodes, dimension, descent)
        )
        graph = build_neighbour_graph(nodes, ground_truth, dimension, descent, scratch)
        linked_nodes = scratch.store(
            _linked_nodes(nodes, graph, dimension, descent, pack_size, scratch)
        )
        recall = _compute_audited_recall(linked_nodes, ground_truth)
        node_results = store(
            nodes.join(linked_nodes, "node", "left").select(
                "label",
                "vector",
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                F.coalesce("component_id", "first_id").alias("component_id"),
            )
        )

    component_id = F.coalesce("component_id", "vec_id")
    return df.join(node_results, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _linked_nodes(
    nodes: DataFrame,
    graph: DataFrame,
    dimension: int,
    descent: NNDescentConfig,
    pack_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return `node, component_id, n_links` for each node that is linked to another node."""
    links = graph.filter(descent.is_link).select("node", "neighbour")
    overflow_nodes = graph.filter("overflows").select("node", "overflows").distinct()
    initial_components = connected_components(links)
    members = initial_components.join(overflow_nodes, "node", "left")
    pack_counts = members.groupBy("component").agg(
        F.when(F.count("overflows") > 0, F.ceil(F.count("*") / pack_size)).alias(
            "packs"
        )
    )
    pack_id = F.xxhash64("component", F.pmod(F.xxhash64("node"), "packs")).alias("pack")
    dense_nodes = look_up(
        initial_components,
        pack_counts.filter("packs IS NOT NULL"),
        ["component"],
        "inner",
    )
    pack_assignments = scratch.store(dense_nodes.select("node", pack_id))

    symmetric_links = links.union(links.select("neighbour", "node")).distinct()
    copy_counts = nodes.select(
        F.col("node").alias("neighbour"), F.col("copies").alias("n_links")
    )
    weighted_links = symmetric_links.join(pack_assignments, "node", "left_anti").join(
        copy_counts, "neighbour"
    )
    components = initial_components
    if not pack_assignments.isEmpty():
        exact_links = count_dense_cluster_links(
            nodes, pack_assignments, dimension, descent.threshold, pack_size, scratch
        )
        exact_links = scratch.store(exact_links)
        weighted_links = weighted_links.unionByName(exact_links)
        components = connected_components(
            initial_components.union(exact_links.select("node", "neighbour"))
        )

    members = nodes.select("node", "first_id").join(components, "node")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    link_counts = weighted_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = look_up(members, component_ids, ["component"])
    return members.select("node", "component_id").join(link_counts, "node")


def _compute_audited_recall(
    linked_nodes: DataFrame, ground_truth: DataFrame
) -> float | None:
    """Return the recall of `n_links` against the brute-force link counts of the audited nodes."""
    audited_nodes = ground_truth.join(linked_nodes, "node", "left")
    n_found, n_expected = audited_nodes.agg(
        F.sum("n_links"), F.sum("true_rows")
    ).first()
    return (n_found or 0) / n_expected if n_expected else None
