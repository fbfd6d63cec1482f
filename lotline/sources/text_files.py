"""Read lines from every data file in a folder, including hidden files that Spark skips."""

import io
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lotline import filesystem
from lotline.sources.positions import POSITION, with_file_position
from lotline.workspace import small_table

_LINES_SCHEMA = "_file string, _block bigint, _serial bigint, line string"
_LINES_PER_BATCH = 10_000
# Non-data files: markers, checksums and in-progress uploads.
_IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_parts|_\w*metadata|.*\._COPYING_|\..*(?<!\.csv)"
)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the full paths of data files at ``path``, including empty files."""
    fs, root = filesystem.resolve(spark, path)
    files, folders = [], [root]
    while folders:
        for status in fs.listStatus(folders.pop()):
            entry_path = status.getPath()
            if not _IGNORED_FILE_PATTERN.fullmatch(entry_path.getName()):
                (folders if status.isDirectory() else files).append(entry_path)
    return sorted(file.toString() for file in files)


def read_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read each non-empty ``line`` and its ``POSITION``, splitting large files across tasks.

    Hidden files are not split; each is read by a single task.
    """
    hidden = {file for file in files if file.rpartition("/")[2].startswith(("_", "."))}
    visible = [filesystem.escape_glob(file) for file in files if file not in hidden]
    hidden_lines = _read_in_tasks(spark, sorted(hidden), join_quoted=False)
    if not visible:
        return hidden_lines
    text_df = spark.read.text(visible, lineSep="\n", recursiveFileLookup=True)
    line = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    visible_lines = with_file_position(text_df.filter(~col("value").isin("", "\r")))
    return visible_lines.select(*POSITION, line).unionByName(hidden_lines)


def read_quoted_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Like ``read_lines``, but allow quoted CSV fields to span multiple lines."""
    return _read_in_tasks(spark, files, join_quoted=True)


def _read_in_tasks(
    spark: SparkSession, files: Sequence[str], join_quoted: bool
) -> DataFrame:
    """Stream each file in a single task. Lines are not joined if a quote is not properly closed."""
    if not files:
        return small_table(spark, [], _LINES_SCHEMA)
    quoted_field = re.compile(r'(?:\A|,)"(?:[^"]+|"")*(?P<closed>")?')
    mid_field_quote = re.compile(r'(?:[^"]|"")*"[^",\r\n]')

    def ends_in_quoted_field(line: str) -> bool:
        return '"' in line and any(
            not field["closed"] for field in quoted_field.finditer(line)
        )

    def iter_records(path: str) -> Iterator[str]:
        fs, fs_path = FileSystem.from_uri(
            re.sub("^s3a:", "s3:", quote(path, safe="/:@"))
        )
        with fs.open_input_stream(fs_path) as stream:
            pending: list[str] = []
            for line in io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="\n"):
                if pending and mid_field_quote.match(line):
                    yield from pending
                    pending = []
                in_quotes = join_quoted and ends_in_quoted_field(
                    '"' + line if pending else line
                )
                pending.append(line)
                if not in_quotes:
                    yield "".join(pending)
                    pending = []
            yield from pending

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            lines = (
                record.removesuffix("\n").removesuffix("\r")
                for record in iter_records(path)
            )
            rows = []
            for line_index, line in enumerate(filter(None, lines)):
                rows.append(
                    {"_file": path, "_block": 0, "_serial": line_index, "line": line}
                )
                if len(rows) == _LINES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    paths = small_table(spark, ([file] for file in files), "path string")
    return paths.repartition(len(files), "path").mapInArrow(
        read_partition, _LINES_SCHEMA
    )
