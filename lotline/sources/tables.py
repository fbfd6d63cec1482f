"""Locate the input tables and read them with their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lotline import filesystem
from lotline.errors import InputError
from lotline.functions.dates import normalize_date_format
from lotline.sources.csv_tables import RECORD_NUMBER, CsvTable
from lotline.sources.positions import POSITION, number_rows, with_file_position
from lotline.sources.types import conform_to_schema

# Home attributes of a listing. Price and sale date remain strings until they are cleaned.
HOME_TYPES = {
    "price": "string",
    "bed": "double",
    "bath": "double",
    "acre_lot": "double",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip_code": "bigint",
    "house_size": "double",
    "prev_sold_date": "string",
}

TABLE_TYPES = {
    "listings": {"listing_id": "bigint", **HOME_TYPES, "remarks": "string"},
    "listing_changes": {
        "change_id": "bigint",
        "listing_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **HOME_TYPES,
    },
    "listing_files": {"file_id": "bigint", "file_name": "string", "content": "string"},
    "stores": {"zip": "bigint"},
    "zip_coords": {"zip": "bigint", "lat": "double", "lng": "double"},
    "zip_revisions": {
        "revision_id": "bigint",
        "zip": "bigint",
        "lat": "double",
        "lng": "double",
        "released_on": "date",
    },
}

_SUFFIXES = (".parquet", ".csv", ".csv.gz", "")


@dataclass(frozen=True)
class InputFiles:
    """Input locations and read options. Every job accepts this in place of a folder path.

    folder       contains ``<name>.parquet`` or ``<name>.csv``, each a file or a folder of files
    paths        path overrides by input name; read as CSV unless the files end in ``.parquet``
    number_rows  for listings without an ID, generate one from the zero-based position in the files
    date_format  Spark datetime pattern for the listings' sale dates, if not year-month-day
    multi_line   allow line breaks in quoted CSV fields; each file is then read by one task
    quarantine   folder for malformed CSV records, by input; if unset, such records fail the job
    """

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    number_rows: bool = False
    date_format: str | None = None
    multi_line: bool = False
    quarantine: str | None = None

    def __post_init__(self):
        if unknown := set(self.paths) - set(TABLE_TYPES):
            raise InputError(f"There is no input called {', '.join(sorted(unknown))}.")


Source = str | InputFiles


def as_input_files(source: Source) -> InputFiles:
    """Return ``source`` as ``InputFiles``, wrapping it if it is a folder path."""
    return source if isinstance(source, InputFiles) else InputFiles(str(source))


def table_path(spark: SparkSession, source: Source, name: str) -> str:
    """Resolve the path of an input table, raising ``InputError`` if it does not exist."""
    files = as_input_files(source)
    default_paths = [
        f"{files.folder}/{name}{suffix}" for suffix in _SUFFIXES if files.folder
    ]
    candidates = [files.paths[name]] if name in files.paths else default_paths
    for path in candidates:
        if filesystem.exists(spark, path):
            return path
    raise InputError(
        f"Input '{name}' is missing: looked for {', '.join(candidates) or 'no path'}."
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, or any file in it, has a ``.parquet`` extension."""
    return path.endswith(".parquet") or bool(
        filesystem.list_names(spark, path, "*.parquet")
    )


def delivery_folder(spark: SparkSession, source: Source) -> str | None:
    """Return the fully qualified delivery folder path, or None if the deliveries are a table."""
    path = table_path(spark, source, "listing_files")
    is_folder = filesystem.is_folder(spark, path) and not is_parquet(spark, path)
    return filesystem.qualify_path(spark, path) if is_folder else None


def resolve_column_types(
    name: str, columns: Sequence[str] | None, available: Sequence[str]
) -> dict[str, str]:
    """Return the declared types of ``columns`` (default: all), which must be in ``available``."""
    types = {
        column: TABLE_TYPES[name][column] for column in columns or TABLE_TYPES[name]
    }
    missing = [column for column in types if column not in available]
    if missing:
        raise InputError(f"Input '{name}' lacks needed columns: {', '.join(missing)}.")
    return types


def read_table(
    spark: SparkSession, source: Source, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read an input, resolving columns by name. Raise ``InputError`` if missing or invalid."""
    files = as_input_files(source)
    path = table_path(spark, source, name)
    generated_cols = ["listing_id"] if files.number_rows and name == "listings" else []

    def resolve_stored_types(available: Sequence[str]) -> dict[str, str]:
        types = resolve_column_types(name, columns, [*available, *generated_cols])
        return {
            column: dtype
            for column, dtype in types.items()
            if column not in generated_cols
        }

    if is_parquet(spark, path):
        df = spark.read.parquet(path)
        stored_types = resolve_stored_types(df.columns)
        if generated_cols:
            df = number_rows(
                with_file_position(df).select(*stored_types, *POSITION), RECORD_NUMBER
            )
    else:
        table = CsvTable.open(spark, path, multi_line=files.multi_line)
        quarantine = files.quarantine and f"{files.quarantine}/{name}"
        df = table.read(resolve_stored_types(table.columns()), quarantine)
    if generated_cols:
        df = df.withColumnRenamed(RECORD_NUMBER, "listing_id")
    df = conform_to_schema(df, resolve_column_types(name, columns, df.columns))
    if files.date_format and name == "listings" and "prev_sold_date" in df.columns:
        return df.withColumn(
            "prev_sold_date", normalize_date_format("prev_sold_date", files.date_format)
        )
    return df
