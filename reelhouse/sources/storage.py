"""Utilities for any file system Spark supports, and scratch space on shared cluster storage."""

import re
import secrets
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Marker file that Spark writes last, once the output is complete.
FINISHED = "_SUCCESS"

# Individual files that this application wrote and is therefore allowed to delete.
_own_files: set[str] = set()


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether `path` is an existing file rather than a directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, unambiguous across machines and libraries."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_open_cost_bytes(spark: SparkSession) -> int:
    """Return Spark's estimated cost of opening a file, in bytes scannable in the same time."""
    return spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if missing."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, root: str, path: str) -> dict[str, int]:
    """Map each file Spark would read at `<root>/<path>`, relative to `root`, to its byte size."""
    fs, hadoop_path = _resolve_filesystem(spark, f"{root}/{path}")

    def walk_files(status, path: str) -> Iterator[tuple[str, int]]:
        if status.isFile():
            yield path, status.getLen()
            return
        for child in fs.listStatus(status.getPath()):
            if not (name := child.getPath().getName()).startswith(("_", ".")):
                yield from walk_files(child, f"{path}/{name}")

    path_exists = fs.exists(hadoop_path)
    return dict(walk_files(fs.getFileStatus(hadoop_path), path)) if path_exists else {}


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. `path` must not already exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with closing(fs.create(_resolve_filesystem(spark, temp_path)[1])) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)
    record_written_files([path])


def record_written_files(paths: Iterable[str]) -> None:
    """Record that this application wrote these files."""
    _own_files.update(paths)


def remove_own(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete the files in `paths` that this application wrote, skipping any others."""
    for path in paths:
        if path in _own_files:
            fs, hadoop_path = _resolve_filesystem(spark, path)
            fs.delete(hadoop_path, False)
            _own_files.discard(path)


def list_committed_outputs(spark: SparkSession, prefix: str) -> list[str]:
    """List directories that match the path `prefix` and have a success marker, newest first."""
    escaped_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", prefix)
    fs, pattern = _resolve_filesystem(spark, f"{escaped_prefix}*/{FINISHED}")
    markers = sorted(
        fs.globStatus(pattern), key=lambda status: -status.getModificationTime()
    )
    return [marker.getPath().getParent().toString() for marker in markers]


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. `new_path` must not already exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.rename(hadoop_path, _resolve_filesystem(spark, new_path)[1]):
        raise OSError(f"Cannot move {path} to {new_path}")


def with_append_mode(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer to append, using an isolated staging directory."""
    return _with_isolated_staging_dir(writer).mode("append")


def with_static_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer to overwrite its entire directory, regardless of session settings."""
    static_writer = _with_isolated_staging_dir(writer).option(
        "partitionOverwriteMode", "static"
    )
    return static_writer.mode("overwrite")


def _with_isolated_staging_dir(writer: DataFrameWriter) -> DataFrameWriter:
    """Give the write its own staging directory.

    By default, all writes to a path share one and would commit files left by a killed write.
    """
    return writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up new files recursively under a directory.

    Partition discovery is disabled. Spark would infer partition columns only at stream start, and
    fail when the first subdirectory appears in an initially empty directory.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    Only a local session may leave it unset; it then uses a temporary directory deleted on exit.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="reelhouse-")
    fs, hadoop_path = _resolve_filesystem(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


class RunDirectory:
    """A directory owned by this run, named with `prefix` plus a random suffix.

    These are the only directories the library ever deletes. For individual files, see `remove_own`.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_filesystem(spark, self.path)

    def drop(self) -> None:
        """Delete the directory if it exists."""
        self._file_system.delete(self._location, True)


class Scratch(RunDirectory):
    """A temporary directory for intermediate data on shared storage.

    It is deleted at the end of a `with` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(
            spark, f"{shared_folder(spark).rstrip('/')}/reelhouse-{purpose}"
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def keep(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize `df` as Parquet in this directory and return a DataFrame that reads it.

        This truncates lineage, survives executor loss and gives the planner accurate size stats.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def discard(self, name: str) -> None:
        """Delete a subdirectory early to free up space."""
        if not re.fullmatch(r"[\w=-]+", name):
            raise ValueError(f"{name!r} is not the name of a subfolder")
        self._file_system.delete(self._location.suffix(f"/{name}"), True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.drop()
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` to scratch storage for the duration of a `with` block."""
    with Scratch(df.sparkSession, "staging") as scratch:
        yield scratch.keep(df)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to scratch storage that lasts until the application exits."""
    return Scratch(df.sparkSession, "kept").keep(df)
