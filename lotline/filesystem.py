"""File utilities for any Spark-accessible storage, built on the Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\{}[]*?"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the default file system if it has no scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_temp_dir(spark: SparkSession) -> str:
    """Return Hadoop's configured temporary directory on the default file system."""
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create a ``_SUCCESS`` marker in the directory, as Spark's writers do by default."""
    fs, marker_path = resolve(spark, f"{path}/_SUCCESS")
    fs.createNewFile(marker_path)


def list_completed_folders(spark: SparkSession, path: str, marker: str) -> list[str]:
    """Return the sorted names of direct subdirectories of ``path`` with a ``marker`` file."""
    fs, glob_path = resolve(spark, f"{escape_glob(path)}/*/{marker}")
    return sorted(
        status.getPath().getParent().getName() for status in fs.globStatus(glob_path)
    )


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of entries directly under ``path`` that match a glob pattern."""
    fs, glob_path = resolve(spark, f"{escape_glob(path)}/{pattern}")
    return sorted(status.getPath().getName() for status in fs.globStatus(glob_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small new text file."""
    fs, temp_path = resolve(spark, f"{path}.draft")
    spark._jvm.org.apache.hadoop.fs.FileUtil.write(fs, temp_path, text.encode())
    if not fs.rename(temp_path, resolve(spark, path)[1]):
        raise OSError(f"{path} could not be written.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system at ``path`` supports file concatenation."""
    fs, hadoop_path = resolve(spark, path)
    return _get_raw_filesystem(fs).hasPathCapability(
        hadoop_path, "fs.capability.paths.concat"
    )


@contextmanager
def appending_parts(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory, then append its part files to the single part file in ``path``.

    ``path`` has no ``_SUCCESS`` marker until the concatenation finishes.
    """
    fs, _ = resolve(spark, path)

    def subpath(name: str):
        return resolve(spark, f"{path}/{name}")[1]

    (target_name,) = list_names(spark, path, "part-*")
    fs.delete(subpath("_SUCCESS"), False)
    yield f"{path}/_parts"

    parts = [
        subpath(f"_parts/{name}")
        for name in list_names(spark, f"{path}/_parts", "part-*")
    ]
    first_part = subpath("_parts/head")
    merged_path = subpath("_parts/whole")
    parts_to_merge = [
        first_part,
        *(part for part in parts if fs.getFileStatus(part).getLen()),
    ]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    source_paths = spark.sparkContext._gateway.new_array(
        path_class, len(parts_to_merge)
    )
    source_paths[:] = parts_to_merge
    fs.rename(subpath(target_name), first_part)
    _get_raw_filesystem(fs).createNewFile(merged_path)
    _get_raw_filesystem(fs).concat(merged_path, source_paths)
    if not fs.rename(merged_path, subpath(target_name)):
        raise OSError(f"The joined file could not be moved into {path}.")
    fs.delete(subpath("_parts"), True)
    mark_complete(spark, path)


def _get_raw_filesystem(fs):
    """Unwrap the local file system, whose checksum layer does not support concatenation."""
    return fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)
