"""A sink that lets multiple tasks write to the same file in parallel, each at its own byte offsets.

It works on any file system mounted on all nodes. Tasks write to hidden staging files. Writes are idempotent: a retried
or speculative task writes the same bytes at the same offsets. The commit only receives byte counts, which it checks
against the staging file sizes before renaming the files to their final paths. A failed job publishes nothing.
"""

import fcntl
import os
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from shelfshift.operators.batches import find_run_starts


def write_pieces(pieces: DataFrame, folder: str) -> None:
    """Write each row's binary `content` at `offset` in `document`, a path relative to the mounted `folder`.

    The pieces must cover each document with no gaps or overlaps. They may arrive in any order, but
    contiguous pieces that are consecutive within a task are combined into a single write.
    """
    pieces.sparkSession.dataSource.register(DocumentSink)
    pieces.select("document", "offset", "content").write.format(
        DocumentSink.name()
    ).mode("append").save(folder)


class DocumentSink(DataSource):
    """Custom data source used by `write_pieces`."""

    @classmethod
    def name(cls) -> str:
        return "shelfshift_documents"

    def writer(self, schema: StructType, overwrite: bool) -> "PieceWriter":
        return PieceWriter(Path(self.options["path"]))


@dataclass
class DocumentCommitMessage(WriterCommitMessage):
    """Commit message with the number of bytes a task wrote to each document."""

    sizes: dict[str, int]


class PieceWriter(DataSourceArrowWriter):
    """Writer with a unique staging directory, removed on commit or abort so that zombie tasks can't write to it."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.drafts = folder / f"_drafts-{uuid4().hex}"
        self.drafts.mkdir(parents=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> DocumentCommitMessage:
        sizes = Counter()
        for batch in iterator:
            offsets = batch["offset"].to_numpy()
            lengths = pc.binary_length(batch["content"]).to_numpy()
            document_indices = batch["document"].dictionary_encode().indices.to_numpy()
            starts = find_run_starts(
                document_indices, offsets + lengths - np.cumsum(lengths)
            )
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                name = batch["document"][start].as_py()
                content = b"".join(batch["content"][start:stop].to_pylist())
                _write_at(self._draft(name), int(offsets[start]), content)
                sizes[name] += len(content)
        return DocumentCommitMessage(dict(sizes))

    def commit(self, messages: Sequence[DocumentCommitMessage]) -> None:
        sizes = Counter()
        for message in messages:
            sizes.update(message.sizes)
        if size_mismatches := [
            name
            for name, size in sizes.items()
            if self._draft(name).stat().st_size != size
        ]:
            raise OSError(
                f"The pieces of {', '.join(size_mismatches)} overlap or leave a hole."
            )
        for name in sizes:
            (self.folder / name).parent.mkdir(parents=True, exist_ok=True)
            self._draft(name).rename(self.folder / name)
        self.drafts.rmdir()

    def abort(self, messages: Sequence[DocumentCommitMessage | None]) -> None:
        for staging_file in self.drafts.iterdir():
            staging_file.unlink()
        self.drafts.rmdir()

    def _draft(self, name: str) -> Path:
        return self.drafts / quote(name, safe="")


def _write_at(path: Path, offset: int, content: bytes) -> None:
    with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as staging_file:
        # Without a byte-range lock, a network file system may write whole pages and overwrite another task's bytes.
        fcntl.lockf(staging_file, fcntl.LOCK_EX, len(content), offset)
        staging_file.seek(offset)
        staging_file.write(content)
