"""File and folder operations on any Hadoop-compatible file system.

This module never deletes or overwrites output from a previous run. Output is renamed into place
once it is complete. Cleanup of superseded output is left to the storage retention policy.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

log = logging.getLogger(__name__)

BATCH_BYTES = 256 << 30

_SUCCESS_MARKER = "_SUCCESS"
_VISIBLE_FILES_GLOB = "[^_.]*"


def validate_label(label: str) -> str:
    """Check that a label is safe to use in a folder name, and return it."""
    if not re.fullmatch(r"(?!\.)[A-Za-z0-9_.-]+", label):
        raise ValueError(f"{label!r} may hold only letters, digits, '_', '.' and '-'")
    return label


@dataclass(frozen=True)
class Folder:
    """A path or URI, with the Hadoop settings needed to access it, such as credentials."""

    spark: SparkSession = field(repr=False)
    path: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __truediv__(self, name: str) -> Folder:
        child = replace(self, path=f"{self.path.rstrip('/')}/{name}")
        # Reuse the file system: each lookup copies the Hadoop conf, which is slow for many children.
        vars(child)["_file_system"] = self._file_system
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in self.settings.items():
            hadoop_conf.set(key, value)
        return self._path.getFileSystem(hadoop_conf)

    def reader(self) -> DataFrameReader:
        """Return a Spark reader configured with this folder's settings."""
        return self.spark.read.options(**self.settings)

    def stream_reader(self, batch_bytes: int = BATCH_BYTES) -> DataStreamReader:
        """Return a streaming :meth:`reader` limited to about ``batch_bytes`` per micro-batch."""
        return self.spark.readStream.options(
            **self.settings, maxBytesPerTrigger=batch_bytes
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a Spark writer configured with this folder's settings."""
        return df.write.options(**self.settings)

    def exists(self) -> bool:
        """Return True if a file or folder exists at the path."""
        return self._file_system.exists(self._path)

    def _glob(self, pattern: str) -> Sequence:
        return self._file_system.globStatus((self / pattern)._path) or []

    def children(self, pattern: str = _VISIBLE_FILES_GLOB) -> list[Folder]:
        """List direct children matching a glob, sorted by name. Defaults to those Spark reads."""
        return [self / status.getPath().getName() for status in self._glob(pattern)]

    def first_child(self) -> Folder | None:
        """Return the first of the :meth:`children`, or None if there are none."""
        return next(
            (
                self / status.getPath().getName()
                for status in self._glob(_VISIBLE_FILES_GLOB)
            ),
            None,
        )

    def numbered_children(self, prefix: str) -> Iterator[Folder]:
        """Yield the children named by :meth:`next_child`, newest first."""
        for status in reversed(self._glob(f"{prefix}=[0-9]*")):
            yield self / status.getPath().getName()

    def next_child(self, prefix: str, label: str) -> Folder:
        """Return a child path named ``prefix=number-label``, using the next sequence number."""
        latest = next(self.numbered_children(prefix), None)
        sequence_number = 1 if latest is None else latest.number + 1
        return self / f"{prefix}={sequence_number:08d}-{validate_label(label)}"

    @property
    def number(self) -> int:
        """The sequence number parsed from a numbered folder's name."""
        return int(self.name.partition("=")[2].partition("-")[0])

    def data_bytes(self) -> int:
        """Return the size in bytes of the Spark output here, excluding the ``_SUCCESS`` marker."""
        marker_bytes = sum(status.getLen() for status in self._glob(_SUCCESS_MARKER))
        return (
            self._file_system.getContentSummary(self._path).getLength() - marker_bytes
        )

    def fill(self, write: Callable[[Folder], None], supersede: bool = False) -> bool:
        """Call ``write`` on a hidden staging path, then rename the output to this path.

        Readers never see partial output, provided that the file system renames atomically. If the
        path already exists, returns False without writing. With ``supersede``, the existing output
        is replaced instead, and retained in the same parent folder under a hidden name.
        """
        if self.exists() and not supersede:
            return False
        parent = replace(self, path=self.absolute_path.rpartition("/")[0])
        attempt_id = uuid4().hex
        staging_path = parent / f"_draft-{self.name.replace('=', '-')}-{attempt_id}"
        write(staging_path)
        if self.exists():
            if not supersede:
                raise FileExistsError(f"another run wrote {self.path} in the meantime")
            self._rename(parent / f".superseded-{self.name}-{attempt_id}")
        staging_path._rename(self)
        log.info("wrote %s", self.path)
        return True

    def move_to(self, target: Folder) -> None:
        """Rename this file or folder. If the target folder exists, move the files into it."""
        if target.exists():
            for child in self.children():
                child._rename(target / child.name)
            return
        parent = target._path.getParent()
        if not self._file_system.exists(parent):
            self._file_system.mkdirs(parent)
        self._rename(target)

    def _rename(self, target: Folder) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Create a small file at the path."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file at the path."""
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        """Read the small text file at the path."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        self._file_system.mkdirs(child._path)
        self._file_system.deleteOnExit(child._path)
        return child
