"""Folder listings and small sidecar files on any file system that Spark can access."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


class InputOverlapError(ValueError):
    """An output path equals, contains or is nested in one of the job's input paths."""


class Storage:
    """Wrapper around the session's Hadoop file systems. Not used to read or write table data."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._java("org.apache.hadoop.fs.Path")

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def children(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._locate(folder)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def data_files(self, location: str) -> Iterator[str]:
        """List the non-empty files at or under a location, skipping those Spark treats as hidden."""
        return (
            status.getPath().toString()
            for status in self._files(location)
            if status.getLen()
        )

    def empty_files(self, location: str) -> dict[str, int]:
        """Map zero-byte files, which Spark never scans, to modification times in milliseconds."""
        empty = (status for status in self._files(location) if not status.getLen())
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in empty
        }

    def size(self, file_uri: str) -> int:
        """Return a file's size in bytes, given its URI as reported by Spark."""
        fs, path = self._locate(unquote(file_uri))
        return fs.getFileStatus(path).getLen()

    def total_size(self, folder: str) -> int:
        fs, path = self._locate(folder)
        return fs.getContentSummary(path).getLength()

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def make_folder(self, folder: str) -> None:
        fs, path = self._locate(folder)
        fs.mkdirs(path)

    def make_new_folder(self, folder: str, temporary: bool) -> Callable[..., None]:
        """Create a folder and return a callback that deletes it, or only a given subpath.

        A temporary folder is also deleted when Spark shuts down.
        """
        fs, path = self._locate(folder)
        if fs.exists(path):
            raise FileExistsError(folder)
        fs.mkdirs(path)
        if temporary:
            fs.deleteOnExit(path)

        def remove(subpath: str = "") -> None:
            target = path.suffix(f"/{subpath}") if subpath else path
            fs.delete(target, True)
            fs.cancelDeleteOnExit(target)

        return remove

    def read_start(self, file: str, num_bytes: int) -> bytes:
        """Read the first bytes of a file, decompressing it if its extension matches a codec."""
        fs, path = self._locate(file)
        codecs = self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._conf
        )
        codec = codecs.getCodec(path)
        raw_stream = fs.open(path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def read_text(self, file: str) -> str:
        fs, path = self._locate(file)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, file: str, text: str) -> None:
        self.create_file(file, text.encode())

    def create_file(self, file: str, content: bytes) -> None:
        """Create a small file atomically, without overwriting an existing one.

        With concurrent writers, all but one get a `FileExistsError`. This holds on a local disk
        and wherever a rename is atomic and fails if the target exists, as on HDFS.
        """
        fs, path = self._locate(file)
        temp_path = self._path_class(path.getParent(), f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        source, target = (fs.makeQualified(p).toUri() for p in (temp_path, path))
        try:
            if target.getScheme() == "file" and _try_hard_link(
                source.getPath(), target.getPath()
            ):
                return
            if fs.exists(path) or not fs.rename(temp_path, path):
                error_class = FileExistsError if fs.exists(path) else OSError
                raise error_class(f"could not create {file}")
        finally:
            fs.delete(temp_path, False)

    def ensure_apart(self, targets: Iterable[str], inputs: Iterable[str]) -> None:
        """Raise `InputOverlapError` if a target equals, contains or is nested in an input.

        Spark clears a target before it reads its lazily evaluated inputs, so an overlap loses data.
        """
        input_segments = {source: self._segments(source) for source in inputs}
        for target in targets:
            target_segments = self._segments(target)
            for source, source_segments in input_segments.items():
                if all(a == b for a, b in zip(target_segments, source_segments)):
                    raise InputOverlapError(f"target {target} overlaps input {source}")

    def _files(self, location: str) -> Iterator:
        fs, path = self._locate(location)
        for status in fs.listStatus(path):
            child = status.getPath()
            if not child.getName().startswith(("_", ".")):
                yield from (
                    self._files(child.toString()) if status.isDirectory() else [status]
                )

    def _segments(self, location: str) -> list[str]:
        fs, path = self._locate(location)
        uri = fs.makeQualified(path).toUri()
        real_path = (
            os.path.realpath(uri.getPath())
            if uri.getScheme() == "file"
            else uri.getPath()
        )
        return [
            uri.getScheme(),
            uri.getAuthority() or "",
            *filter(None, real_path.split("/")),
        ]

    def _locate(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._conf), path

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


def _try_hard_link(source: str, target: str) -> bool:
    """Try to create a hard link, which unlike a local rename never overwrites its target.

    Raises if the target exists. Other failures return False, as some mounts do not support links.
    """
    try:
        os.link(source, target)
    except FileExistsError:
        raise
    except OSError:
        return False
    return True
