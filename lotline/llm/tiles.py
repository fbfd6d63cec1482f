"""Find edges between the connected components of a group without enumerating all pairs.

Each group is split into blocks that fit in a task, and a tile is a pair of blocks. Members of the
same component need no comparison, so blocks of the largest component are never paired with each
other: a million near duplicates plus ten outliers cost ten million comparisons. A tile only emits
edges that merge two components, so it has fewer edges than members.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, struct

from lotline.llm.minhash import MinHasher
from lotline.llm.skew import skew_join


def assign_blocks(members: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Assign ``block`` and ``n_partners`` to each member (``group``, ``doc_id``, ``component``).

    Each block is compared with the blocks numbered below ``n_partners``. Groups with a single
    component are dropped.
    """
    components = members.groupBy("group", "component").agg(
        F.sum(weight).alias("weight")
    )
    groups = components.groupBy("group").agg(
        F.max(struct("weight", "component")).alias("main"),
        F.sum("weight").alias("total"),
    )
    block_counts = groups.filter("total > main.weight").selectExpr(
        "group",
        "main.component AS main",
        f"ceil((total - main.weight) / {block_weight}) AS n_stray",
        f"if(total > {block_weight}, ceil(main.weight / {block_weight}), 0) AS n_main",
    )
    is_main = "component = main AND n_main > 0"
    doc_hash = "xxhash64(doc_id)"
    return skew_join(members, block_counts, "group", "doc_id").selectExpr(
        "group",
        "doc_id",
        "component",
        f"if({is_main}, n_stray + pmod({doc_hash}, n_main), pmod({doc_hash}, n_stray)) AS block",
        f"if({is_main}, n_stray, n_stray + n_main) AS n_partners",
    )


def find_component_edges(blocks: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return component pairs linked by two members of a group with matching ``signature`` values.

    If ``blocks`` has a ``shingles`` column, the full shingle sets must also be similar.
    """

    def find_tile_edges(tile_key: tuple, tile: pa.Table) -> pa.Table:
        components, labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        signatures = hasher.signature_matrix(tile["signature"])
        shingles = (
            tile["shingles"].to_numpy() if "shingles" in tile.column_names else None
        )
        is_diagonal = tile_key[1] == tile_key[2]
        join_sides = np.arange(len(tile)) if is_diagonal else tile["block"].to_numpy()
        edges = []
        for i in range(1, len(tile)):
            is_candidate = (labels[:i] != labels[i]) & (join_sides[:i] != join_sides[i])
            candidates = np.flatnonzero(is_candidate)
            for j in candidates[hasher.agree(signatures[candidates], signatures[i])]:
                label_i, label_j = labels[i], labels[j]
                if label_i != label_j and (
                    shingles is None or hasher.are_similar(*shingles[[i, j]])
                ):
                    edges.append((label_i, label_j))
                    labels[labels == label_i] = label_j
        endpoints = components[np.array(edges, int).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "component": endpoints[:, 1]})

    tiles = blocks.withColumn("partner", expr("explode(sequence(0, n_partners - 1))"))
    tile_key_cols = {
        "low": least("block", "partner"),
        "high": greatest("block", "partner"),
    }
    keyed_tiles = tiles.withColumns(tile_key_cols).drop(
        "doc_id", "partner", "n_partners"
    )
    return keyed_tiles.groupBy("group", "low", "high").applyInArrow(
        find_tile_edges, "node long, component long"
    )
