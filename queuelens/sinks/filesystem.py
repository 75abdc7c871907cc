"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _hadoop_handles(context: SparkContext):
    """Return Hadoop's Path class and configuration. Cached because the lookup takes more JVM calls than using them."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


@dataclass(frozen=True)
class Location:
    """A path on the Hadoop file system identified by its URI scheme."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        path_class, hadoop_conf = _hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def required(self) -> "Location":
        """Return this location, or raise FileNotFoundError if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist.")
        return self

    def qualified(self) -> "Location":
        """Return the fully qualified location (scheme and absolute path), which resolves the same on every node."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isDirectory()

    def _children(self) -> list:
        fs, path = self._resolve()
        return list(fs.listStatus(path)) if fs.exists(path) else []

    def subfolders(self) -> list[str]:
        """The names of this folder's folders; none if it does not exist."""
        return [
            child.getPath().getName()
            for child in self._children()
            if child.isDirectory()
        ]

    def files(self) -> dict[str, int]:
        """The name and size of everything directly in this folder; nothing if it does not exist."""
        return {child.getPath().getName(): child.getLen() for child in self._children()}

    def create_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def create_new_folder(self) -> "Location":
        """Create this folder and return its qualified location. Raise FileExistsError if the path already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create_folder()
        return self.qualified()

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        fs, path = self.create_new_folder()._resolve()
        fs.deleteOnExit(path)

    def remove_own(self) -> None:
        """Recursively delete this folder. Use only if the current run created it and wrote all of its files."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(fs.makeQualified(destination).getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"Could not move {self.path} to {target.path}.")
