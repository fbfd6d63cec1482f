"""Near-duplicate detection with MinHash LSH, verifying every edge by exact Jaccard similarity.

1. Documents with identical shingle sets are linked first, and only one representative continues.
2. Documents with the same band key share a bucket. Each is compared with its buckets' leaders
   (smallest ids), first by signature and then by shingle set, which resolves a cluster of
   duplicates in linear time.
3. Buckets that still contain multiple components are searched exhaustively by signature in
   ``tiles``. Components that may be connected form candidate groups, verified by shingle set.

Any two similar documents in a bucket therefore end up connected, regardless of bucket size,
without materializing all pairs. Only a bucket with many dissimilar documents takes quadratic
time, and that work is spread across many tasks.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    xxhash64,
)

from lotline.llm.components import connected_components
from lotline.llm.frames import PassthroughColumns, document_id, text_or_empty
from lotline.llm.minhash import MinHasher
from lotline.llm.scratch import materialize
from lotline.llm.skew import skew_join, with_group_totals
from lotline.llm.tiles import find_component_edges, assign_blocks
from lotline.operators.lookup import Lookup

# In blocks holding full shingle sets, a document uses one unit of capacity per this many shingles.
_SHINGLES_PER_PLACE = 1024


def mark_near_duplicates(
    docs: DataFrame, hasher: MinHasher = MinHasher(), block_docs: int = 1024
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (smallest id in the connected component) and ``kept``.

    Documents are compared on their distinct shingles after ASCII lowercasing. A document shorter
    than one shingle uses all its words as a single shingle. Rows with no words or a null id are
    not linked and are kept. Rows sharing an id count as one document: they get the same result,
    and any of their texts can produce a match. ``block_docs`` controls the work per task and does
    not affect the result.
    """
    passthrough = PassthroughColumns(docs, doc_id=document_id(), text=text_or_empty())
    rows = passthrough.rows.withColumn("text_hash", xxhash64("text"))
    search = _Search.of(rows.select("doc_id", "text_hash", "text"), hasher, block_docs)
    shingle_counts = search.sketches.select(
        "doc_id", "text_hash", "n_shingles"
    ).distinct()
    with_counts = Lookup(
        shingle_counts, ["doc_id", "text_hash"], match_nulls=True
    ).attach(rows)
    marked = Lookup(search.duplicates(), ["doc_id"]).attach(with_counts)
    output_columns = {
        "component_id": coalesce("component", "doc_id"),
        "kept": isnull("component"),
    }
    return passthrough.restore(
        marked.withColumns(output_columns), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinHasher = MinHasher(), block_docs: int = 1024
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` keeps: the smallest id in each component."""
    passthrough = PassthroughColumns(docs, doc_id=document_id(), text=text_or_empty())
    duplicates = _Search.of(
        passthrough.rows.select("doc_id", "text"), hasher, block_docs
    ).duplicates()
    duplicate_ids = Lookup(duplicates.select("doc_id"), ["doc_id"])
    return passthrough.restore(duplicate_ids.attach(passthrough.rows, "anti"))


@dataclass(frozen=True)
class _Search:
    """A single near-duplicate search and the DataFrames shared between its steps."""

    texts: DataFrame
    sketches: DataFrame
    hasher: MinHasher
    block_docs: int

    @classmethod
    def of(cls, texts: DataFrame, hasher: MinHasher, block_docs: int) -> "_Search":
        return cls(
            texts, materialize(hasher.sketches(texts), "sketches"), hasher, block_docs
        )

    def duplicates(self) -> DataFrame:
        """Return ``doc_id`` and ``component`` for each document connected to a smaller id."""
        eligible = self.sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_matches = _non_leader_members(
            eligible.selectExpr("doc_id", "set_digest AS group")
        )
        exact_edges = materialize(
            exact_matches.select("doc_id", "leader").distinct(), "equal_sets"
        )
        deduplicated = _filter_by_ids(eligible, exact_edges, "anti")
        buckets = _non_leader_members(
            deduplicated.select("doc_id", explode("bands").alias("group"))
        )
        non_leaders = materialize(buckets, "buckets")

        leader_components = connected_components(self._links_to_leaders(non_leaders))
        candidate_groups = connected_components(
            self._possible_links(non_leaders, leader_components)
        )
        edges = leader_components.union(exact_edges)
        if not candidate_groups.isEmpty():
            edges = edges.union(self._links_within(candidate_groups, leader_components))
        return connected_components(edges).toDF("doc_id", "component")

    def _links_to_leaders(self, non_leaders: DataFrame) -> DataFrame:
        hasher = self.hasher

        @arrow_udf("boolean")
        def signatures_agree(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(hasher.agree(*map(hasher.signature_matrix, (left, right))))

        @arrow_udf("boolean")
        def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            pairs = zip(left, right, strict=True)
            return pa.array(
                [hasher.are_similar(a.as_py(), b.as_py()) for a, b in pairs], "bool"
            )

        def filter_pairs(pairs: DataFrame, features: DataFrame, predicate) -> DataFrame:
            with_leader = skew_join(
                pairs, features.toDF("leader", "theirs"), "leader", "doc_id"
            )
            joined = with_leader.join(features.toDF("doc_id", "ours"), "doc_id")
            return joined.filter(predicate("ours", "theirs")).select("doc_id", "leader")

        candidates = materialize(
            non_leaders.select("doc_id", "leader").distinct(), "candidates"
        )
        signatures = self._signatures(_pair_doc_ids(candidates)).drop("n_shingles")
        likely_pairs = materialize(
            filter_pairs(candidates, signatures, signatures_agree), "likely_links"
        )
        return filter_pairs(
            likely_pairs, self._sets(_pair_doc_ids(likely_pairs)), are_similar
        )

    def _possible_links(
        self, non_leaders: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Find candidate edges between components by comparing non-leader signatures per bucket."""
        bucket_docs = non_leaders.filter("size > 2").select("group", "doc_id")
        joined = bucket_docs.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        members = materialize(
            joined.withColumn("component", coalesce("component", "doc_id")), "crowd"
        )
        blocks = assign_blocks(members, lit(1), self.block_docs)
        return find_component_edges(
            blocks.join(self._signatures(members), "doc_id"), self.hasher
        )

    def _links_within(
        self, candidate_groups: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return the verified edges between the components of each candidate group."""
        roots = candidate_groups.selectExpr(
            "component AS group", "explode(array(node, component)) AS component"
        ).distinct()
        non_roots = skew_join(
            components.toDF("doc_id", "component"), roots, "component", "doc_id"
        )
        members = materialize(
            non_roots.unionByName(roots.withColumn("doc_id", col("component"))),
            "neighbours",
        )
        signatures = self._signatures(members)
        doc_weight = ceil(col("n_shingles") / _SHINGLES_PER_PLACE)
        blocks = assign_blocks(
            members.join(signatures, "doc_id"), doc_weight, self.block_docs
        )
        features = signatures.join(self._sets(members), "doc_id")
        return find_component_edges(blocks.join(features, "doc_id"), self.hasher)

    def _signatures(self, ids: DataFrame) -> DataFrame:
        non_empty = self.sketches.filter("n_shingles > 0")
        return (
            _filter_by_ids(non_empty, ids)
            .select("doc_id", "signature", "n_shingles")
            .distinct()
        )

    def _sets(self, ids: DataFrame) -> DataFrame:
        texts = _filter_by_ids(self.texts.select("doc_id", "text"), ids).distinct()
        return materialize(
            self.hasher.sets(texts).filter("length(shingles) > 0"), "sets"
        )


def _non_leader_members(members: DataFrame) -> DataFrame:
    """Add each group's ``leader`` (smallest id) and ``size``, and drop the leader's own rows."""
    aggregations = {"leader": F.min("doc_id"), "size": count("*")}
    with_totals = with_group_totals(
        members, "group", "doc_id", having="size > 1", **aggregations
    )
    return with_totals.filter("doc_id != leader")


def _pair_doc_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("doc_id", "leader")).alias("doc_id"))


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Filter wide rows by id, avoiding a shuffle when the id set is small enough to broadcast."""
    return Lookup(ids.select("doc_id").distinct(), ["doc_id"]).attach(df, how)
