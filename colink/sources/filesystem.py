"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on every file system that Spark can read.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import batched

from pyspark.sql import SparkSession

from colink.sources.paths import join_path

SUCCESS_MARKER = "_SUCCESS"

_MAX_WORKERS = 32
_BUFFER_BYTES = 1024 * 1024


def parallel_map(func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool. Intended for I/O-bound file operations."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        return [
            result
            for batch in batched(items, 32 * _MAX_WORKERS)
            for result in pool.map(func, batch)
        ]


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def starts_with(self, path: str, prefix: bytes) -> bool:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(len(prefix))) == prefix

    def is_complete(self, folder: str) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return self.exists(join_path(folder, SUCCESS_MARKER))

    def names(self, folder: str) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self, folder: str) -> list[str]:
        return [
            join_path(folder, name)
            for name in self.names(folder)
            if name.startswith("part-")
        ]

    def check_replaceable(self, folder: str) -> None:
        """Raise ``FileExistsError`` if the folder contains anything other than Spark output."""
        unexpected = [
            name
            for name in self.names(folder)
            if not name.startswith(("part-", "_", "."))
        ]
        if unexpected:
            raise FileExistsError(
                f"{folder} holds {unexpected[0]}, so it is not an earlier result"
            )

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs of the files that match a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [match.getPath().toUri().toString() for match in matches]

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))

    def make_file(self, path: str, content: bytes = b"") -> None:
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(bytearray(content))

    def remove(self, path: str) -> None:
        """Recursively delete a folder. Use only on uniquely named folders this application created."""
        self._fs.delete(self._path(path), True)

    def copy_from(self, source_fs: "FileSystem", folder: str, target: str) -> None:
        """Recursively copy ``folder`` from ``source_fs`` to the new folder ``target``, file by file."""
        self._fs.mkdirs(self._path(target))

        def copy_entry(name: str) -> None:
            src_path = join_path(folder, name)
            dst_path = join_path(target, name)
            if source_fs.is_folder(src_path):
                self.copy_from(source_fs, src_path, dst_path)
            else:
                copy_args = (
                    source_fs._fs,
                    self._path(src_path),
                    self._fs,
                    self._path(dst_path),
                )
                self._hadoop.FileUtil.copy(*copy_args, False, self._fs.getConf())

        parallel_map(copy_entry, source_fs.names(folder))

    def join_lines(self, part_files: list[str], target: str) -> None:
        """Concatenate text files into a new file, adding a trailing newline to each if missing."""
        copy_bytes = self._gateway.jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(self._fs.create(self._path(target), False)) as out_stream:
            for part_file in map(self._path, part_files):
                if not (size := self._fs.getFileStatus(part_file).getLen()):
                    continue
                with closing(self._fs.open(part_file)) as in_stream:
                    copy_bytes(in_stream, out_stream, _BUFFER_BYTES)
                    in_stream.seek(size - 1)
                    if in_stream.read() != ord("\n"):
                        out_stream.write(ord("\n"))

    def merge_own(self, part_files: list[str], target: str) -> str:
        """Merge ``part_files`` into one file and return its path. The inputs may be deleted.

        Use only on files that this application wrote. On HDFS this is a metadata-only operation.
        """
        if len(part_files) == 1:
            return part_files[0]
        if part_files and self._fs.hasPathCapability(
            self._path(target), "fs.capability.paths.concat"
        ):
            self.make_file(target)
            self._fs.concat(
                self._path(target), self._array(self._path, map(self._path, part_files))
            )
        else:
            self.join_lines(part_files, target)
        return target

    def publish(self, source: str, target: str) -> None:
        """Atomically rename a finished file to ``target``, overwriting any existing file."""
        self._fs.mkdirs(self._path(target).getParent())
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        rename_enum = self._hadoop.Options.Rename
        overwrite = self._array(rename_enum, [rename_enum.OVERWRITE])
        context.rename(self._path(source), self._path(target), overwrite)

    def _array(self, element_class, elements):
        elements = list(elements)
        array = self._gateway.new_array(element_class, len(elements))
        for index, element in enumerate(elements):
            array[index] = element
        return array
