"""Utilities for folders and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# Folders allocated by this process. Nothing outside them is ever deleted.
_RUN_FOLDERS: set[str] = set()


def allocate_run_folder(parent: str, prefix: str) -> str:
    """Return a unique folder path under ``parent`` and register it as deletable by this run."""
    folder = f"{parent}/{prefix}{uuid4().hex}"
    _RUN_FOLDERS.add(folder)
    return folder


def is_in_run_folder(location: str) -> bool:
    """Return whether a catalog location is in a run folder, ignoring its scheme and path prefix."""
    folder_names = {folder.rpartition("/")[2] for folder in _RUN_FOLDERS.copy()}
    return not folder_names.isdisjoint(location.split("/"))


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(path).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the absolute path without a trailing slash.

        Readers and the catalog would resolve a relative path against different folders.
        """
        if self._path(path).isAbsolute():
            return path.rstrip("/")
        return self._system.makeQualified(self._path(path)).toString()

    def is_local(self) -> bool:
        """Return whether this is a local or mounted file system, accessible without Hadoop."""
        return self._system.getUri().getScheme() == "file"

    def local_path(self, path: str) -> str:
        """Convert a path on the local file system to a native OS path."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def children(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def visible(self, folder: str) -> list[str]:
        """List the non-hidden paths in a folder, which Spark's readers treat as data."""
        return [
            f"{folder}/{name}" for name in self.children(folder) if name[0] not in "_."
        ]

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, folder: str, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = f"{folder}/_draft-{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, f"{folder}/{name}")

    def discard(self, path: str) -> bool:
        """Delete a path only if it is a run folder or inside one; return whether it was deleted."""
        segments = path.split("/")
        for depth in range(1, len(segments) + 1):
            if (
                "/".join(segments[:depth]) in _RUN_FOLDERS
                and ".." not in segments[depth:]
            ):
                _RUN_FOLDERS.discard(path)
                return self._system.delete(self._path(path), True)
        return False
