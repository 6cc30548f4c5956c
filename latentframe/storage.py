"""Storage utilities for job outputs and intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from latentframe import report
from latentframe.session import configured, limit_arrow_batch_size

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="latentframe-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None) -> str:
    """The caller's output folder, or a new one inside the shared folder. It is reported."""
    output_dir = (output or new_temp_path(spark)).rstrip("/")
    report.log_value("output folder", output_dir)
    return output_dir


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/latentframe-{uuid.uuid4().hex}"


def claim_output_path(spark: SparkSession, location: str) -> str:
    """Mark `location` as job output that reruns may overwrite, and return it.

    To protect unrelated data, raise `FileExistsError` if it exists without an ownership marker.
    """
    parent_dir, _, name = location.rpartition("/")
    fs, marker = _get_filesystem_and_path(spark, f"{parent_dir}/_latentframe/{name}")
    if not fs.exists(marker):
        if fs.exists(_get_filesystem_and_path(spark, location)[1]):
            raise FileExistsError(
                f"{location} was not written by a job; choose another output"
            )
        fs.createNewFile(marker)
    return location


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize_step(rows: DataFrame) -> DataFrame:
    """Checkpoint an expensive step using small Arrow batches, then clean up its shuffle files."""
    with limit_arrow_batch_size(rows):
        checkpointed = materialize(rows)
    cleanup_shuffles(rows)
    return checkpointed


def cleanup_shuffles(rows: DataFrame) -> None:
    """Remove the shuffle files created while materializing `rows`.

    They would otherwise stay on disk until garbage collection runs on the driver.
    Shuffles that a cached DataFrame depends on are kept.
    """
    rows.rdd.cleanShuffleDependencies(blocking=True)


class Scratch:
    """A context manager for temporary tables that are deleted on exit.

    Each table is written to its own new directory, and only those directories are ever deleted.
    """

    def __init__(self):
        self._written: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._remove_oldest(n_kept=0)

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` with `materialize_step` and register the checkpoint for cleanup."""
        checkpointed = materialize_step(rows)
        checkpoint_file = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile()
        self._written.append((rows.sparkSession, checkpoint_file.get()))
        return checkpointed

    def store_compressed(self, rows: DataFrame) -> DataFrame:
        """Like `store`, but use Parquet, which is far smaller than a checkpoint for narrow rows."""
        spark = rows.sparkSession
        temp_dir = new_temp_path(rows.sparkSession)
        self._written.append((spark, temp_dir))
        with configured(spark, SHUFFLE_CLEANUP_SETTING, True):
            rows.write.parquet(temp_dir, compression="zstd")
        return spark.read.schema(rows.schema).parquet(temp_dir)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration's state, then delete all previously stored tables."""
        checkpointed = self.store(rows)
        self._remove_oldest(n_kept=1)
        return checkpointed

    def _remove_oldest(self, n_kept: int) -> None:
        while len(self._written) > n_kept:
            fs, path = _get_filesystem_and_path(*self._written.pop(0))
            fs.delete(path, True)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob on any Hadoop-compatible file system."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def walk_files(
    spark: SparkSession, pattern: str, recursive: bool
) -> Iterator[tuple[str, int, bool]]:
    """Yield the path and size of each file matching a glob, and whether Spark treats it as hidden.

    If `recursive` is true, also traverse matching directories, listing one directory at a time.
    """
    fs, path = _get_filesystem_and_path(spark, pattern)

    def visit(
        status, is_glob_match: bool, in_hidden_dir: bool
    ) -> Iterator[tuple[str, int, bool]]:
        location = status.getPath().toString()
        name = location.rpartition("/")[2]
        has_hidden_name = name.startswith(("_", ".")) or name.endswith("._COPYING_")
        if not status.isDirectory():
            yield location, status.getLen(), in_hidden_dir or has_hidden_name
        elif recursive:
            for child in fs.listStatus(status.getPath()):
                yield from visit(
                    child,
                    False,
                    in_hidden_dir or (has_hidden_name and not is_glob_match),
                )

    matches = fs.globStatus(path)
    if matches is None:
        raise FileNotFoundError(pattern)
    for match in matches:
        yield from visit(match, True, False)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file, within or across file systems."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        hadoop_conf,
    )


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Read a string written by `write_text_file`, or return None if it is missing or truncated."""
    fs, path = _get_filesystem_and_path(spark, location)
    try:
        with closing(fs.open(path)) as stream:
            return stream.readUTF()
    except Py4JJavaError:
        return None


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a file in Java's length-prefixed `writeUTF` format."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.writeUTF(text)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path or glob, including the scheme, as used in file listings."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def stored_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a regular file."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` contains the `_SUCCESS` marker of a committed Spark write."""
    return is_file(spark, f"{directory}/_SUCCESS")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
