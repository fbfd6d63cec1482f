"""A versioned table with one row per key, stored as numbered Parquet folders."""

import json
import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lotline import filesystem, settings
from lotline.operators.changes import (
    get_latest_records,
    upsert_rows,
    filter_by_changed_keys,
)
from lotline.workspace import checkpoint, small_table

# Tombstone flag: upserting a row with this column set to true deletes its key.
DELETED = "_deleted"
_WRITE_NUMBER, _PART = "_write_number", "_part"
_LAYOUT = "_layout.json"
# Once this limit is reached, partitions grow to span multiple files instead.
_MAX_PARTITIONS = 4096


@dataclass(frozen=True)
class Version:
    """A committed write: either a full snapshot or an incremental upsert."""

    number: int
    is_full: bool
    path: str


@dataclass(frozen=True)
class _Layout:
    """Manifest of each partition's base version, if any, and its subsequent upserts."""

    schema: str
    bases: list[list[str]]
    upserts: list[list[str]]


class KeyedTable:
    """A merge-on-read table where each write adds a version folder, visible once committed.

    Committed folders are immutable, so an interrupted write leaves either the old or the new
    version readable. Only one job may write at a time. A write with a ``version_number`` is skipped
    if the table has already reached that version, which makes retries idempotent.

    Rows are hash-partitioned by key, with about ``spark.lotline.groupRows`` per partition. An
    upsert writes only its own rows, but compacts any affected partition that has accumulated
    ``compact_after`` upserts. Key lookups read only the matching partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_after = compact_after

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        committed = []
        for name in filesystem.list_completed_folders(self.spark, self.path, _LAYOUT):
            if match := re.fullmatch(r"(\d+)-(full|upsert)", name):
                committed.append(
                    Version(int(match[1]), match[2] == "full", f"{self.path}/{name}")
                )
        return committed

    def superseded(self) -> list[str]:
        """Return folders no longer needed for reads or recovery, for a retention job to delete."""
        versions = self.versions()
        layouts = [self._layout(version.number) for version in versions[-2:]]
        referenced = {
            name for x in layouts for names in x.bases + x.upserts for name in names
        }
        return [
            v.path for v in versions[:-2] if v.path.rpartition("/")[2] not in referenced
        ]

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of version ``up_to``."""
        layout = self._layout(up_to)
        return self._read_parts(layout, range(len(layout.bases)))

    def read_touched(self, changes: DataFrame, up_to: int | None = None) -> DataFrame:
        """Like ``read``, but merge and return only the rows whose key appears in ``changes``."""
        layout = self._layout(up_to)
        base, upserts = self._scans(layout, self._touched_parts(layout, changes))
        if upserts is None:
            return filter_by_changed_keys(base, changes, self.keys)
        history = base.unionByName(upserts, allowMissingColumns=True)
        latest = get_latest_records(
            filter_by_changed_keys(history, changes, self.keys),
            self.keys,
            [_WRITE_NUMBER],
        )
        return latest.filter(f"{DELETED} IS NOT TRUE").select(*base.columns)

    def replace(
        self, rows: DataFrame, version_number: int | None = None, n_parts: int = 0
    ) -> bool:
        """Replace the table's contents with ``rows`` and return whether they were written.

        Triggers a count to choose the number of partitions unless ``n_parts`` is given.
        """
        version_number = _next_version_number(self.versions(), version_number)
        if version_number is None:
            return False
        n_parts = n_parts or math.ceil(rows.count() / settings.group_rows(self.spark))
        parts = range(min(max(n_parts, 1), _MAX_PARTITIONS))
        schema = rows.schema.toNullable().toDDL()
        self._write(
            rows,
            version_number,
            _Layout(schema, [[]] * len(parts), [[]] * len(parts)),
            set(parts),
        )
        return True

    def upsert(self, rows: DataFrame, version_number: int | None = None) -> bool:
        """Insert, update or delete ``rows`` (one per key) and return whether they were written."""
        versions = self.versions()
        version_number = _next_version_number(versions, version_number)
        if version_number is None:
            return False
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        rows = checkpoint(rows)
        if not versions:
            return self.replace(
                rows.filter(f"NOT {DELETED}").drop(DELETED), version_number
            )
        layout = self._layout()
        upsert_counts = enumerate(map(len, layout.upserts))
        to_compact = {
            part for part, n_upserts in upsert_counts if n_upserts >= self.compact_after
        }
        to_compact = to_compact and to_compact.intersection(
            self._touched_parts(layout, rows)
        )
        if len(to_compact) == len(layout.bases):
            return self.replace(self._applied(self.read(), rows), version_number)
        needs_compaction = self._part(layout).isin(*to_compact)
        output = rows.filter(~needs_compaction).selectExpr(
            "*", f"{version_number}L AS {_WRITE_NUMBER}"
        )
        if to_compact:
            compacted = self._applied(
                self._read_parts(layout, to_compact), rows.filter(needs_compaction)
            )
            output = output.unionByName(compacted, allowMissingColumns=True)
        self._write(output, version_number, layout, to_compact)
        return True

    def _layout(self, up_to: int | None = None) -> _Layout:
        versions = [v for v in self.versions() if up_to is None or v.number <= up_to]
        if not versions:
            raise FileNotFoundError(f"There is no finished table at {self.path}.")
        text = filesystem.read_text(self.spark, f"{versions[-1].path}/{_LAYOUT}")
        return _Layout(**json.loads(text))

    def _part(self, layout: _Layout) -> Column:
        """Compute the partition ID, hashing keys as strings so integer width has no effect."""
        string_keys = (col(key).cast("string") for key in self.keys)
        return pmod(xxhash64(*string_keys), lit(len(layout.bases)))

    def _touched_parts(self, layout: _Layout, rows: DataFrame) -> list[int]:
        if len(layout.bases) == 1:
            return [0]
        return [
            part for (part,) in rows.select(self._part(layout)).distinct().collect()
        ]

    def _scans(
        self, layout: _Layout, parts: Iterable[int]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the partitions' base rows and their upserts (None if there are no upserts)."""

        def scan(versions_by_part: list[list[str]], schema: str) -> DataFrame | None:
            folders = (
                f"{name}/{_PART}={part}"
                for part in parts
                for name in versions_by_part[part]
            )
            paths = [f"{self.path}/{folder}" for folder in folders]
            return self.spark.read.schema(schema).parquet(*paths) if paths else None

        base = scan(layout.bases, layout.schema) or small_table(
            self.spark, [], layout.schema
        )
        metadata_schema = f"{DELETED} boolean, {_WRITE_NUMBER} long"
        return base, scan(layout.upserts, f"{layout.schema}, {metadata_schema}")

    def _read_parts(self, layout: _Layout, parts: Iterable[int]) -> DataFrame:
        base, upserts = self._scans(layout, parts)
        if upserts is None:
            return base
        if any(len(layout.upserts[part]) > 1 for part in parts):
            upserts = get_latest_records(upserts, self.keys, [_WRITE_NUMBER])
        return self._applied(base, upserts.drop(_WRITE_NUMBER))

    def _applied(self, target: DataFrame, rows: DataFrame) -> DataFrame:
        merged = upsert_rows(target.withColumn(DELETED, lit(False)), rows, self.keys)
        return merged.filter(f"NOT {DELETED}").drop(DELETED)

    def _write(
        self,
        rows: DataFrame,
        version_number: int,
        prev_layout: _Layout,
        rewritten_parts: set[int],
    ) -> None:
        """Commit ``rows`` as the new base for ``rewritten_parts`` and as upserts elsewhere."""
        parts = range(len(prev_layout.bases))
        name = f"{version_number:012d}-{'full' if len(rewritten_parts) == len(parts) else 'upsert'}"
        path = f"{self.path}/{name}"
        if len(parts) == 1:
            partitioned = rows.withColumn(_PART, lit(0))
        else:
            partitioned = rows.withColumn(_PART, self._part(prev_layout)).hint(
                "rebalance", _PART
            )
        partitioned.write.parquet(path, mode="overwrite", partitionBy=_PART)
        folders = set(filesystem.list_names(self.spark, path))
        new_entries = [[name] if f"{_PART}={part}" in folders else [] for part in parts]
        layout = _Layout(
            prev_layout.schema,
            [
                (
                    new_entries[part]
                    if part in rewritten_parts
                    else prev_layout.bases[part]
                )
                for part in parts
            ],
            [
                (
                    []
                    if part in rewritten_parts
                    else prev_layout.upserts[part] + new_entries[part]
                )
                for part in parts
            ],
        )
        filesystem.write_text(
            self.spark, f"{path}/{_LAYOUT}", json.dumps(asdict(layout))
        )


def _next_version_number(versions: list[Version], requested: int | None) -> int | None:
    """Return the version number to write, or None if ``requested`` has already been reached."""
    next_available = versions[-1].number + 1 if versions else 0
    if requested is None:
        return next_available
    return requested if requested >= next_available else None
