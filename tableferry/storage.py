"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Each rename blocks on the file system's metadata service, so run several concurrently.
_MAX_CONCURRENT_RENAMES = 16


class StoragePath:
    """A path on HDFS, an object store or a mounted disk, opened with the session's credentials."""

    def __init__(self, file_system, path) -> None:
        self._file_system = file_system
        self._path = path

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> StoragePath:
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        return cls(
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
            path,
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._file_system, self._path.suffix(f"/{name}"))

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def partition_folders(self, depth: int) -> list[str]:
        """Return relative partition paths at the given depth without listing their data files."""
        names = [name for name in self.names() if "=" in name] if depth else []
        if depth <= 1:
            return names
        subpartitions = (
            (name, (self / name).partition_folders(depth - 1)) for name in names
        )
        return [f"{name}/{path}" for name, paths in subpartitions for path in paths]

    def move_to(self, destination: StoragePath) -> None:
        """Rename this file or directory, failing if the destination exists."""
        if destination.exists():
            raise FileExistsError(str(destination))
        if not self._file_system.rename(self._path, destination._path):
            raise OSError(f"could not move {self} to {destination}")

    def merge_into(self, destination: StoragePath) -> None:
        """Move this directory's Spark output into ``destination``, preserving relative paths.

        A partition missing from the destination is moved in one rename, regardless of file count.
        """

        def move_entry(name: str) -> None:
            source, target = self / name, destination / name
            if "=" in name and target.exists():
                source.merge_into(target)
                return
            source.move_to(target)
            # If a concurrent writer just created the target, the rename nests the source inside it.
            if "=" in name and (target / name).exists():
                (target / name).merge_into(target)

        names = [
            name
            for name in self.names()
            if "=" in name or not name.startswith(("_", "."))
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(move_entry, names))

    def take_place_of(self, empty_dir: StoragePath) -> None:
        """Replace a newly created empty directory with this one. Fails if it is not empty."""
        self._file_system.delete(empty_dir._path, False)
        self.move_to(empty_dir)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        parent_dir = StoragePath(self._file_system, self._path.getParent())
        temp_file = parent_dir / f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    @contextmanager
    def temporary_folder(self, keep_on_error: bool = False) -> Iterator[StoragePath]:
        """Create a uniquely named subdirectory and delete it on exit.

        With ``keep_on_error``, it is retained on failure so that a later run can resume from it.
        """
        temp_dir = self / f"draft-{uuid.uuid4().hex}"
        skip_cleanup = keep_on_error
        self._file_system.mkdirs(temp_dir._path)
        try:
            yield temp_dir
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._file_system.delete(temp_dir._path, True)
