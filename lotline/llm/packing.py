"""Best-fit bin packing of documents into sequences, in bulk-synchronous steps.

Pending pieces are sorted by length and gaps (the remaining capacity of each sequence) by size,
and both are ranked within each size. In each step, every piece is matched to the smallest gap
that fits it. Pieces competing for the same gap size are assigned by rank, longest first, and the
rest move on to the next larger size. The gaps are then updated and the step repeats.

The only global state a step needs is the number of pieces and gaps of each size. Those counts,
two per possible length, are all that is collected to the driver. Each task then matches its own
pieces to gaps by size and rank.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from lotline.llm.frames import PassthroughColumns, document_id
from lotline.llm.scratch import materialize, write_step
from lotline.llm.skew import with_offsets
from lotline.llm.tokens import split_token_ids
from lotline.workspace import small_table, staging_path


class BinAssignment(NamedTuple):
    """A rank range of equal-length pieces, assigned ``per_gap`` at a time to consecutive gaps.

    ``first_gap`` is a rank among gaps of that size, or the first sequence id for new sequences.
    """

    length: int
    first_rank: int
    n_pieces: int
    gap: int
    first_gap: int
    per_gap: int


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split the output of ``tokenize`` into rows with ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split. The first piece takes the remainder, so
    the end of the document has as much context as possible.
    """
    passthrough = PassthroughColumns(
        tokenized, ids=col("ids"), n_tokens=col("n_tokens")
    )
    parts = split_token_ids((col("n_tokens") - 1) % capacity + 1, capacity)
    pieces = passthrough.rows.select(
        *passthrough.columns, posexplode(parts).alias("piece", "part")
    )
    return passthrough.restore(
        pieces.select("*", "part.*"), "piece", "start", "length", "ids"
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most ``capacity``
    tokens. Every row is placed, including duplicates and rows with a null id. Ties in length are
    broken by a hash of id and piece, so the layout is deterministic across clusters. Raises
    ``ValueError`` if a length is null or outside ``[1, capacity]``.
    """
    input_columns = {
        "doc_id": document_id(),
        "piece": col("piece"),
        "length": col("length"),
    }
    passthrough = PassthroughColumns(
        pieces, **input_columns, row=monotonically_increasing_id()
    )
    materialized = materialize(passthrough.rows, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )
    projected = materialized.select("row", *input_columns)
    ranked = with_offsets(projected, ["length"], lit(1), ["doc_id", "piece"])
    ranks = materialize(
        ranked.selectExpr("row", "bigint(length) AS length", "offset AS rank"), "ranks"
    )
    packed = materialized.join(
        _compute_placements(ranks, length_counts, capacity), "row"
    )
    return passthrough.restore(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_bin_assignments(
    pending_counts: Mapping[int, int],
    gap_counts: Mapping[int, int],
    capacity: int,
    n_sequences: int,
) -> tuple[list[BinAssignment], int]:
    """Plan one step from the counts by size, returning its assignments and the new sequence count.

    Each gap takes as many equal-length pieces as fit, highest ranks first. A piece that fits no
    available gap is deferred if the space left over from this step's assignments could hold it.
    Otherwise it opens a new sequence.
    """
    assignments: list[BinAssignment] = []
    available_sizes: list[int] = []
    used_gaps = Counter()
    residual_gaps = Counter()
    n_deferred = 0

    def assign(
        length: int, end_rank: int, n_pieces: int, gap: int, first_gap: int
    ) -> int:
        per_gap = gap // length
        assignments.append(
            BinAssignment(
                length, end_rank - n_pieces, n_pieces, gap, first_gap, per_gap
            )
        )
        n_filled, n_in_last = divmod(n_pieces, per_gap)
        residual_gaps[gap % length] += n_filled
        residual_gaps[gap - n_in_last * length] += n_in_last > 0
        return n_filled + (n_in_last > 0)

    for length in sorted({*pending_counts, *gap_counts}, reverse=True):
        if length in gap_counts:
            available_sizes.append(length)
        n_remaining = pending_counts.get(length, 0)
        while n_remaining and available_sizes:
            gap = available_sizes[-1]
            n_pieces = min(
                n_remaining, (gap_counts[gap] - used_gaps[gap]) * (gap // length)
            )
            used_gaps[gap] += assign(length, n_remaining, n_pieces, gap, used_gaps[gap])
            n_remaining -= n_pieces
            if used_gaps[gap] == gap_counts[gap]:
                available_sizes.pop()
        if n_remaining:
            n_deferrable = (
                sum(size // length * count for size, count in residual_gaps.items())
                - n_deferred
            )
            n_deferred += min(n_remaining, n_deferrable)
            if n_remaining > n_deferrable:
                n_sequences += assign(
                    length,
                    n_remaining,
                    n_remaining - n_deferrable,
                    capacity,
                    n_sequences,
                )
    return assignments, n_sequences


def _compute_placements(
    ranks: DataFrame, length_counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return ``row``, ``sequence_id`` and ``offset`` for all pieces, materializing each step."""
    spark = ranks.sparkSession
    pending_counts = Counter(length_counts)
    n_sequences = 0
    gaps = small_table(spark, [], "sequence_id long, gap long")
    step_paths = []
    while pending_counts:
        gaps = gaps.filter(col("gap") >= min(pending_counts))
        gap_counts = dict(gaps.groupBy("gap").count().collect())
        assignments, n_sequences = plan_bin_assignments(
            pending_counts, gap_counts, capacity, n_sequences
        )
        step_paths.append(staging_path(spark, "packing"))
        step_result = write_step(
            _apply_bin_assignments(ranks, gaps, assignments, capacity), step_paths[-1]
        )
        gaps = step_result.select("sequence_id", "gap")
        for assignment in assignments:
            pending_counts[assignment.length] -= assignment.n_pieces
        pending_counts = +pending_counts
    placements = spark.read.schema("row long, sequence_id long, offset long").parquet(
        *step_paths
    )
    return placements.filter("row IS NOT NULL")


def _apply_bin_assignments(
    ranks: DataFrame, gaps: DataFrame, assignments: list[BinAssignment], capacity: int
) -> DataFrame:
    """Return a row per placed piece and per unused gap. Only one row per sequence has ``gap`` set."""
    # Each assignment exhausts a length or gap size, or opens sequences: at most 3 * capacity rows.
    assignment_table = small_table(
        ranks.sparkSession,
        assignments,
        ", ".join(f"{x} long" for x in BinAssignment._fields),
    )
    assigned_pieces = (
        ranks.join(broadcast(assignment_table), "length")
        .withColumn("turn", expr("rank - first_rank"))
        .filter("turn >= 0 AND turn < n_pieces")
        .selectExpr(
            "row",
            "length",
            "gap",
            "first_gap + turn div per_gap AS gap_rank",
            "turn % per_gap AS place",
            "turn % per_gap = per_gap - 1 OR turn = n_pieces - 1 AS is_last",
        )
    )
    gaps_with_offsets = with_offsets(gaps, ["gap"], lit(1), ["sequence_id"])
    ranked_gaps = gaps_with_offsets.withColumnRenamed("offset", "gap_rank")
    return assigned_pieces.join(ranked_gaps, ["gap", "gap_rank"], "full").selectExpr(
        "row",
        "coalesce(sequence_id, gap_rank) AS sequence_id",
        f"{capacity} - gap + place * length AS offset",
        "CASE WHEN row IS NULL THEN gap WHEN is_last THEN gap - (place + 1) * length END AS gap",
    )
