"""File system helpers for the cluster's shared storage, and scratch tables that truncate a plan's lineage."""

import itertools
import uuid
from contextlib import closing
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from docketry.errors import InvalidConfigError, MissingInputError, OutputConflictError

SUCCESS_MARKER = "_SUCCESS"

# Committed outputs are detected by their success marker, so request it even if the cluster disables it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError``, describing the missing input, if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find the {description} at {path}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the warehouse directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI that resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def list_matching_names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """List the names in the folder that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return [entry.getPath().getName() for entry in entries]


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning '' if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as file:
        file.write(text.encode())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether Spark has committed a write to this folder."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_committed_folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted names of the committed folders under the path that match a glob pattern."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, f"{path}/{pattern}/{SUCCESS_MARKER}"
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or ()
    )


def file_format(spark: SparkSession, path: str) -> str:
    """Return the extension of the first data file at or under the path, such as "parquet", or '' if there is none."""
    if path.rstrip("/").endswith(".parquet"):
        return "parquet"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if not name.startswith(("_", ".")):
            return (
                name.rpartition(".")[2]
                if entry.isFile()
                else file_format(spark, f"{path}/{name}")
            )
    return ""


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _default_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InvalidConfigError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"


class Scratch:
    """A new folder under ``spark.checkpoint.dir`` for intermediate tables.

    The folder goes at the end of a ``with`` block, so whatever outlives the block must not read from it. Used without
    one, it goes when the application ends. A local session without the setting uses its warehouse folder.
    """

    def __init__(self, spark: SparkSession):
        self._folder = f"{_default_checkpoint_dir(spark)}/docketry-{uuid.uuid4().hex}"
        self._numbers = itertools.count()
        self._file_system, self._location = _resolve_hadoop_path(spark, self._folder)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def path(self, label: str = "rows") -> str:
        """Return an unused path in the scratch folder."""
        return f"{self._folder}/{next(self._numbers)}-{label}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows in the scratch folder and return the written table."""
        return write_table(rows, self.path())

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new ``Scratch`` folder, which is deleted when the application ends."""
    return Scratch(spark).path(label)


def check_not_input_path(rows: DataFrame, path: str) -> None:
    """Raise ``OutputConflictError`` if the rows are read from the path that is about to be overwritten."""
    file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    prefix = file_system.makeQualified(hadoop_path).toUri().getPath() + "/"
    if any(unquote(urlsplit(uri).path).startswith(prefix) for uri in rows.inputFiles()):
        raise OutputConflictError(
            f"{path} is an input of this job. Choose another path for its output."
        )


def overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites earlier output. Raise if the path holds the rows' input or unrelated files."""
    spark = rows.sparkSession
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        check_not_input_path(rows, path)
        for name in (
            () if is_committed(spark, path) else list_matching_names(spark, path, "*")
        ):
            if not (name.startswith(("part-", "_", ".")) or "=" in name):
                raise OutputConflictError(
                    f"{path} is not an earlier output: it holds {name}. Choose another path."
                )
    return rows.write.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as a Parquet table, overwriting earlier output, and return the written table."""
    overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write the rows like ``write_table`` and also return aggregate metrics, which scan only the columns they need."""
    written = write_table(rows, path)
    return (
        written,
        written.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .collect()[0]
        .asDict(),
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and write them to shared storage, where they survive executor loss.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics for join planning.
    """
    return write_table(rows, scratch_path(rows.sparkSession, "rows"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and return the written table with its aggregate metrics."""
    return write_with_metrics(rows, scratch_path(rows.sparkSession, "rows"), **metrics)
