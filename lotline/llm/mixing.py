"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block
``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``, and each slot goes to the released block with the earliest deadline. After
any number of slots, every source is less than one block from its target share (Baruah et al. 1996,
"Proportionate Progress").

Weights are quantised to integer slot counts per period, after which the schedule repeats. Only
one period is scheduled, regardless of corpus size, and documents get their slots through a join.
"""

import heapq
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    xxhash64,
)

from lotline.llm.frames import PassthroughColumns, document_id, text_or_empty
from lotline.llm.skew import with_offsets
from lotline.operators.lookup import Lookup
from lotline.workspace import small_table, stage

_OUTPUT_COLUMNS = (
    "epoch",
    "weight",
    "size",
    "offset",
    "block",
    "release",
    "deadline",
    "slot",
    "selected",
)
_MIN_MEAN_SLOTS = 16
_TURNS_PER_BATCH = 10_000


def _source_name() -> Column:
    return coalesce(col("source").cast("string"), lit(""))


def _document_size(size: Column | None) -> Column:
    return greatest(
        (length(text_or_empty()) if size is None else size).cast("long"), lit(1)
    )


def compute_damped_weights(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> DataFrame:
    """Return a target ``weight`` per ``source``, damped so that large sources do not dominate.

    Up to the mean source size, weight is proportional to size, so no source needs upsampling.
    Above the mean, weight grows only as size to the power of ``exponent``.
    """
    total = F.sum(_document_size(size)).alias("total")
    source_sizes = stage(
        docs.groupBy(_source_name().alias("source")).agg(total), "source_sizes"
    )
    ratio = col("total") / (source_sizes.agg(avg("total")).first()[0] or 1.0)
    return source_sizes.select("source", least(ratio, ratio**exponent).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | DataFrame,
    block_size: int = 8192,
    size: Column | None = None,
    epochs: int = 1,
    seed: int = 0,
    resolution: int = 100_000,
) -> DataFrame:
    """Assign each document a position in a stream that interleaves sources by ``weights``.

    Returns every row ``epochs`` times, reshuffling each source per epoch, and adds:

    - ``size``: the character count or the given size expression. Null or values below 1 become 1.
    - ``offset`` and ``block``: the start position within the source. A document may span blocks.
    - ``weight``: the source's share, normalised over the sources present and rounded down to
      a granularity of about ``1 / resolution``.
    - ``release``, ``deadline`` and ``slot`` of its block. Stream order is by slot, then offset.
    - ``selected``: whether it precedes the first slot whose source is exhausted. The weights hold
      up to that cutoff. A source whose share rounds down to zero gets one slot per period, and
      exhausting it does not trigger the cutoff.

    A null source is treated as "". Sources without a positive weight get no slots and are not
    selected. Deadline ties are broken by source name. Every row gets its own position, including
    duplicates and rows with a null id.
    """
    input_columns = {
        "doc_id": document_id(),
        "source": _source_name(),
        "size": _document_size(size),
    }
    text_hash = xxhash64(text_or_empty()) if "text" in docs.columns else lit(0)
    passthrough = PassthroughColumns(docs, **input_columns, text_hash=text_hash)
    rows = passthrough.rows.withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    )
    source_sizes = passthrough.rows.groupBy("source").agg(F.sum("size").alias("total"))
    shares = _allocate_slots(source_sizes, weights, resolution)
    period = shares.agg(F.sum("share")).first()[0] or 1
    schedule = Lookup(_build_schedule(shares, period), ["source", "turn"])

    def with_slot(blocks: DataFrame) -> DataFrame:
        joined = schedule.attach(blocks.withColumn("turn", expr("block % share")))
        return joined.withColumn(
            "slot", expr(f"block div share * {period} + period_slot")
        )

    n_blocks = expr(f"(total * {epochs} + {block_size - 1}) div {block_size}")
    first_missing_blocks = with_slot(
        shares.filter("NOT is_light").withColumn("block", n_blocks)
    )
    cutoff_slot = first_missing_blocks.agg(F.min("slot")).first()[0] or 0
    key_columns = ["epoch", "doc_id", "text_hash"]
    positioned = with_offsets(rows, ["source", "epoch"], col("size"), key_columns, seed)
    scheduled = with_slot(
        Lookup(shares, ["source"])
        .attach(positioned)
        .withColumn("offset", expr("epoch * coalesce(total, 0) + offset"))
        .withColumn("block", expr(f"offset div {block_size}"))
    )
    output_columns = {
        "weight": col("share") / period,
        **_slot_window("block", period),
        "selected": expr(f"coalesce(slot < {cutoff_slot}, false)"),
    }
    return passthrough.restore(scheduled.withColumns(output_columns), *_OUTPUT_COLUMNS)


def select_mixed_documents(
    docs: DataFrame, weights: Mapping[str, float] | DataFrame, block_size: int = 8192
) -> DataFrame:
    """Return the rows selected by ``mix_sources``, unchanged and in stream order."""
    passthrough = PassthroughColumns(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    selected = mix_sources(passthrough.rows, weights, block_size).filter("selected")
    return passthrough.restore(selected.orderBy("slot", "offset"))


def _allocate_slots(
    source_sizes: DataFrame, weights: Mapping[str, float] | DataFrame, resolution: int
) -> DataFrame:
    """Allocate an integer slot count per period to each source with a finite, positive weight."""
    if isinstance(weights, Mapping):
        weights = small_table(
            source_sizes.sparkSession, weights.items(), "source string, weight double"
        )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy(_source_name().alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = stage(source_sizes.join(source_weights, "source"), "sources")
    total_weight, n_sources = sources.agg(F.sum("weight"), count("*")).first()
    exact_slots = (
        col("weight")
        / (total_weight or 1.0)
        * max(resolution, _MIN_MEAN_SLOTS * n_sources)
    )
    n_slots = floor(F.round(exact_slots, 6))
    share = greatest(n_slots, lit(1))
    return sources.select(
        "source", "total", share.alias("share"), (n_slots < 1).alias("is_light")
    )


def _slot_window(block_column: str, period: int) -> dict[str, Column]:
    """Return a block's ``release`` (inclusive) and ``deadline`` (exclusive) slots."""
    return {
        "release": expr(f"{block_column} * {period} div share"),
        "deadline": expr(f"(({block_column} + 1) * {period} + share - 1) div share"),
    }


def _build_schedule(shares: DataFrame, period: int) -> DataFrame:
    """Compute ``period_slot`` per source and ``turn``, in one task holding a row per source."""

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_counts = {
            row["source"]: row["share"]
            for batch in batches
            for row in batch.to_pylist()
        }
        pending = [(0, source, 0) for source in sorted(slot_counts)]
        released = []
        buffer = []
        for slot in range(period if slot_counts else 0):
            while pending and pending[0][0] <= slot:
                _, source, turn = heapq.heappop(pending)
                deadline = -(-(turn + 1) * period // slot_counts[source])
                heapq.heappush(released, (deadline, source, turn))
            _, source, turn = heapq.heappop(released)
            heapq.heappush(
                pending, ((turn + 1) * period // slot_counts[source], source, turn + 1)
            )
            buffer.append({"source": source, "turn": turn, "period_slot": slot})
            if len(buffer) == _TURNS_PER_BATCH or slot == period - 1:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer = []

    sources = shares.select("source", "share").repartition(1)
    schedule = sources.mapInArrow(
        assign_slots, "source string, turn long, period_slot long"
    )
    return stage(schedule, "turns")
