"""File utilities that work on any file system supported by Spark."""

import uuid

from pyspark.sql import SparkSession


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI from ``DataFrame.inputFiles``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


class HadoopFolder:
    """A folder on HDFS, an object store or local disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsc.hadoopConfiguration()
        self._root = self._hadoop.Path(path)
        self._fs = self._root.getFileSystem(self._conf)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file in this folder, or None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str, overwrite: bool = True) -> None:
        """Write a small file atomically, so that readers never see a partial write."""
        if not overwrite and self.has(name):
            raise FileExistsError(f"another job has written {self.path}/{name}")
        temp_path = self._child(f"{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        self._fs.mkdirs(target_path.getParent())
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        rename_options[0] = self._hadoop.Options.Rename.valueOf(
            "OVERWRITE" if overwrite else "NONE"
        )
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(temp_path, target_path, rename_options)

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subfolder, which must exist."""
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(name))
        ]

    def last_name_in(self, name: str) -> str | None:
        """Return the name that sorts last in a subfolder, or None if it is empty or missing."""
        sorted_entries = self._fs.globStatus(self._child(f"{name}/*"))
        return sorted_entries[-1].getPath().getName() if sorted_entries else None

    def partitions_in(self, name: str) -> dict[str, str]:
        """Map each partition value in a subfolder to its relative ``column=value`` path."""
        entries = (entry for entry in self.names_in(name) if "=" in entry)
        return {entry.partition("=")[2]: f"{name}/{entry}" for entry in entries}

    def _child(self, name: str):
        return self._hadoop.Path(self._root, name)
