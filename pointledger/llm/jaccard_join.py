"""Self-join a corpus on the Jaccard similarity of word shingles.

Identical texts are first deduplicated into one node. An LSH forest then generates candidate pairs,
which are verified exactly on their full shingle sets. Nodes are grouped into packs by their largest
leaf, so a group of near duplicates is shuffled once and compared in a few tiles, regardless of how
many trees found it.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointledger.llm.arrays import run_indices, run_offsets
from pointledger.llm.batches import map_text_batches
from pointledger.llm.frames import unnest_row, nest_row
from pointledger.llm.lsh_forest import LshForest, shingle_hashes
from pointledger.llm.storage import ScratchSpace, store
from pointledger.llm.tiles import count_links
from pointledger.llm.words import WORD_PATTERN
from pointledger.operators.components import connected_components
from pointledger.operators.frames import look_up

_MAX_PACK_BYTES = 2 << 20
_SHINGLE_BATCH_SIZE = 4096
# Join key back to the input row: the digest of its text and the hash of its id.
_ROW_KEY = ["digest", "id_hash"]


def jaccard_join(
    documents: DataFrame, forest: LshForest = LshForest(), pack_size: int = 256
) -> DataFrame:
    """Return `doc_id, class_id, n_links, kept` for every row of `documents`.

    Two rows are linked if the Jaccard similarity of their shingle sets, with A-Z lower-cased, meets
    the forest's threshold. `n_links` counts the directly linked rows, `class_id` is the smallest id
    in the connected component, and `kept` flags that id. `pack_size` only limits the tile size.

    Texts are never truncated. A text with too few words forms a single shingle. A text with no
    words, including null or empty, links only to duplicates of its own row. Duplicate rows count as
    copies and get identical results. `class_id` is null only if every id in the cluster is null.
    Empty input gives empty output, and other columns are ignored.
    """
    keyed_docs = _with_row_key(documents)
    clusters = _cluster_texts(keyed_docs, forest, pack_size)
    is_kept = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return keyed_docs.join(clusters, "digest").select(
        "doc_id", "class_id", "n_links", is_kept.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LshForest = LshForest(), pack_size: int = 256
) -> DataFrame:
    """Keep exactly one unmodified row per `jaccard_join` cluster, one with the smallest id."""
    keyed_docs = _with_row_key(documents)
    return unnest_row(
        _join_distinct_rows(
            keyed_docs, _cluster_texts(keyed_docs, forest, pack_size).filter("leads")
        )
    )


def _has_words() -> Column:
    return F.col("text").rlike(WORD_PATTERN)


def _with_row_key(documents: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    id_hash = F.xxhash64("doc_id")
    digest = F.unhex(F.when(_has_words(), F.sha2(text, 256)).otherwise(F.hex(id_hash)))
    return nest_row(
        documents, doc_id=F.col("doc_id"), text=text, digest=digest, id_hash=id_hash
    )


def _join_distinct_rows(keyed_docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Join the `row` struct onto `selected_keys`, deduplicating the documents by row key first."""
    return (
        keyed_docs.select("row", *_ROW_KEY)
        .dropDuplicates(_ROW_KEY)
        .join(selected_keys, _ROW_KEY)
    )


def _cluster_texts(
    keyed_docs: DataFrame, forest: LshForest, pack_size: int
) -> DataFrame:
    """Return the first row's key, `class_id`, `n_links` and `leads` for each distinct text.

    `leads` flags the representative of each cluster.
    """
    paths = map_text_batches(forest.paths, "array<bigint>", F.col("text"), 1 << 19)
    signatures = keyed_docs.select(
        "digest",
        "doc_id",
        F.octet_length("text").alias("n_bytes"),
        F.when(_has_words(), paths).alias("paths"),
    )
    with ScratchSpace(keyed_docs.sparkSession) as scratch:
        nodes = scratch.store(
            signatures.groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in ("n_bytes", "paths")),
            )
            .withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "id_hash": F.xxhash64("doc_id"),
                }
            )
        )
        candidates = _find_candidates(nodes, forest, pack_size, scratch)
        tile_members = _join_distinct_rows(
            keyed_docs, nodes.join(candidates, "node")
        ).select(
            "node",
            "copies",
            "pack",
            F.explode("other_packs").alias("other_pack"),
            "row.text",
        )
        links = scratch.store(
            count_links(tile_members, partial(_compute_adjacency_matrix, forest=forest))
        )

        components = connected_components(links.select("node", "neighbour"))
        representative = F.min(
            F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
        ).alias("leader")
        representatives = (
            nodes.join(components, "node").groupBy("component").agg(representative)
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked_nodes = look_up(components, representatives, ["component"]).join(
            link_counts, "node"
        )
        return store(
            nodes.join(linked_nodes, "node", "left").select(
                *_ROW_KEY,
                F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                (F.coalesce("leader.digest", "digest") == F.col("digest")).alias(
                    "leads"
                ),
            )
        )


def _find_candidates(
    nodes: DataFrame, forest: LshForest, pack_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return `node, pack, other_packs`: each node's pack and those of nodes sharing its leaves."""
    node_paths = nodes.select("node", "n_bytes", F.explode("paths").alias("path"))
    leaf_members = scratch.store(
        node_paths.join(forest.leaves(node_paths), "path").drop("path")
    )

    largest_leaf_key = F.min(F.struct(-F.col("leaf_size"), "first_node"))["first_node"]
    node_groups = leaf_members.groupBy("node", "n_bytes").agg(
        largest_leaf_key.alias("home")
    )
    n_packs = F.greatest(F.count("*") / pack_size, F.sum("n_bytes") / _MAX_PACK_BYTES)
    pack_counts = look_up(
        node_groups,
        node_groups.groupBy("home").agg(F.ceil(n_packs).alias("packs")),
        ["home"],
    )
    pack_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "packs"))
    assignments = leaf_members.select("node", "leaf").join(
        pack_counts.select("node", pack_id.alias("pack")), "node"
    )
    assignments = scratch.store(assignments)

    packs_by_leaf = assignments.groupBy("leaf").agg(
        F.collect_set("pack").alias("packs")
    )
    other_packs = F.array_distinct(F.flatten(F.collect_set("packs"))).alias(
        "other_packs"
    )
    return scratch.store(
        look_up(assignments, packs_by_leaf, ["leaf"])
        .groupBy("node", "pack")
        .agg(other_packs)
    )


def _compute_adjacency_matrix(tile: pa.RecordBatch, forest: LshForest) -> np.ndarray:
    """Flag the text pairs in a tile that meet the threshold, using incidence matrix products."""
    shingles, counts = shingle_hashes(tile["text"], forest.shingle_words)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = run_indices(counts)[order]
    distinct_indices = run_offsets(shingles, doc_indices)[:-1]
    shingles = shingles[distinct_indices]
    doc_indices = doc_indices[distinct_indices]
    set_sizes = np.bincount(doc_indices)

    doc_freqs = np.diff(run_offsets(shingles))
    doc_indices = doc_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    columns = run_indices(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(set_sizes), len(set_sizes)))
    for start, stop in pairwise(run_offsets(columns // _SHINGLE_BATCH_SIZE)):
        batch_columns = columns[start:stop] % _SHINGLE_BATCH_SIZE
        incidence = np.zeros((len(set_sizes), batch_columns[-1] + 1), np.float32)
        incidence[doc_indices[start:stop], batch_columns] = 1
        intersections += incidence @ incidence.T
    return (
        intersections / (set_sizes[:, None] + set_sizes - intersections)
        >= forest.threshold
    )
