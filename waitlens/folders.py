"""File system operations missing from the DataFrame API, built on Hadoop FileSystem so any cluster path works."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified (absolute, with its scheme), matching the form used in file listings."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of three per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the text written by `write_text_file`, or None if the file does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A new, uniquely named directory under `parent`, deleted by `remove` or when Spark exits. `parent` is kept."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/waitlens-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class Draft:
    """A hidden staging directory that is atomically renamed to `target`, so readers never see partial output.

    Write under `path`, then call `publish`. Exiting the `with` block without publishing discards the
    staged data. Publishing is a single rename, which is atomic on every file system that supports streaming
    checkpoints. An existing `target` is never overwritten. The staging directory is created next to
    `target`, or under `inside` if given.
    """

    def __init__(self, spark: SparkSession, target: str, inside: str | None = None):
        self._file_system, self._target = _resolve_hadoop_path(
            spark, qualify_path(spark, target)
        )
        self.path = f"{inside or self._target.getParent().toString()}/_draft-{uuid4().hex}/output"
        _, self._draft = _resolve_hadoop_path(spark, self.path)

    def __enter__(self) -> Draft:
        self._require_free_target()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._draft.getParent(), True)

    def publish(self) -> None:
        """Rename the staging directory to the target path."""
        self._require_free_target()
        self._file_system.mkdirs(self._target.getParent())
        if not self._file_system.rename(self._draft, self._target):
            raise OSError(f"could not publish {self._target.toString()}")

    def _require_free_target(self) -> None:
        if self._file_system.exists(self._target):
            raise FileExistsError(self._target.toString())
