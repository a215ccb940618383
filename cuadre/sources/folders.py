"""Directory utilities for Hadoop-compatible file systems. Only a ``TempFolder`` can be deleted."""

import tempfile
import uuid
from contextlib import closing
from functools import partial

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a shared disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java = partial(getattr, spark._jvm)
        self._location = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the fully qualified URI, which all Spark components resolve consistently."""
        return self._files.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        statuses = self._files.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as one string: a Py4J call per entry would take seconds once a stream has
        # run for weeks.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def contains(self, name: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{name}"))

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._location.suffix(f"/{name}"))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._location.suffix(f"/{name}"))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._location.suffix(f"/{name}.{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._location.suffix(f"/{name}")):
            raise OSError(f"could not create {name} in {self.absolute_path()}")


class TempFolder(Folder):
    """A temporary directory with a unique name, so it contains only its owner's files."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = make_temp_path(spark, "scratch")
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._location, True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's part of the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting: executors on other machines could not read a
    temporary folder, and its files would vanish with the machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cuadre-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
