"""Data source that writes zipped JSON files and makes them visible all at once.

Tasks write into a folder of their own job. Only when every task has ended are the files
moved to their places and listed, so a failed or repeated task leaves no half file behind.
Files go through Arrow's file systems: a local or mounted folder, HDFS, or an object store.
"""

from __future__ import annotations

import json
import uuid
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

LISTING = "files.json"
FILE_FIELDS = "partition string, file_name string, skip long, records long, total long, bytes long"
DOCUMENT_FIELDS = "partition string, file_name string, skip long, records long, total long, document string"


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Files of one task: what the listing says of each, and where it waits."""

    files: list[tuple[dict, str]] = field(default_factory=list)


class ZippedJson(DataSource):
    """Writes rows of ``DOCUMENT_FIELDS``; each file's rows come in order and from one task."""

    @classmethod
    def name(cls) -> str:
        return "zipped_json"

    def writer(self, schema: StructType, overwrite: bool) -> ZippedJsonWriter:
        return ZippedJsonWriter(self.options["path"])


class ZippedJsonWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.waiting = f"_unfinished-{uuid.uuid4().hex}"

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path.rstrip("/"))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, root = self._open()
        folder = f"{root}/{self.waiting}/{uuid.uuid4().hex}"
        system.create_dir(folder)
        done, current = WrittenFiles(), None
        for batch in iterator:
            for row in batch.to_pylist():
                document = row.pop("document")
                if current is None or row != current.row:
                    if current:
                        done.files.append(current.close())
                    current = _OpenFile(system, f"{folder}/{len(done.files)}", row)
                current.add(document)
        if current:
            done.files.append(current.close())
        return done

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, root = self._open()
        files = [found for message in messages if message for found in message.files]
        for partition in {row["partition"] for row, _ in files}:
            system.create_dir(f"{root}/{partition}")
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda found: system.move(found[1], f"{root}/{found[0]['partition']}/{found[0]['file_name']}"), files))
        with system.open_output_stream(f"{root}/{LISTING}") as listing:
            for row, _ in files:
                listing.write(json.dumps(row).encode() + b"\n")
        self._clear(system, root)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        self._clear(*self._open())

    def _clear(self, system: fs.FileSystem, root: str) -> None:
        if system.get_file_info(f"{root}/{self.waiting}").type == fs.FileType.Directory:
            system.delete_dir(f"{root}/{self.waiting}")


class _OpenFile:
    """One zip with one JSON object: ``meta`` and the array ``results``, written as documents arrive."""

    def __init__(self, system: fs.FileSystem, path: str, row: dict):
        self.system, self.path, self.row, self.added = system, path, row, 0
        self.stream = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_DEFLATED)
        self.text = self.zip.open(row["file_name"].removesuffix(".zip"), "w", force_zip64=True)
        meta = {"results": {"skip": row["skip"], "limit": row["records"], "total": row["total"]}}
        self.text.write(f'{{"meta": {json.dumps(meta)}, "results": ['.encode())

    def add(self, document: str) -> None:
        self.text.write((b",\n" if self.added else b"\n") + document.encode())
        self.added += 1

    def close(self) -> tuple[dict, str]:
        self.text.write(b"\n]}")
        self.text.close()
        self.zip.close()
        self.stream.close()
        if self.added != self.row["records"]:
            raise ValueError(f"{self.row['file_name']} got {self.added} documents instead of {self.row['records']}")
        return {**self.row, "bytes": self.system.get_file_info(self.path).size}, self.path
