"""Writing named text files from Spark tasks, on any storage that Arrow can reach."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from meterlytics.functions.shipping import send_with_tasks


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def write_text_files(lines: DataFrame, folder: str, header: str) -> DataFrame:
    """Write ``lines`` to one file each by ``file``, ``header`` first, in the order of ``ts`` and ``line``.

    Returns ``file`` for each file when it is evaluated, which also does the writing. Rows are sorted by Spark and
    written as they come, so a file may be longer than memory. A file gets its name when it is whole, and a repeated
    task replaces it by an equal one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = storage(folder)
        target.create_dir(root, recursive=True)
        name = out = None
        draft = f"{root}/_{uuid.uuid4().hex}"

        def finish() -> pa.RecordBatch:
            out.close()
            target.move(draft, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name]})

        for batch in batches:
            names, texts = batch.column("file").to_pylist(), batch.column("line").to_pylist()
            for file, line in zip(names, texts, strict=True):
                if file != name:
                    if name is not None:
                        yield finish()
                    name, out = file, target.open_output_stream(draft)
                    out.write(f"{header}\n".encode())
                out.write(f"{line}\n".encode())
        if name is not None:
            yield finish()

    ordered = lines.repartition("file").sortWithinPartitions("file", "ts", "line")
    return ordered.select("file", "line").mapInArrow(run, "file string")


send_with_tasks(__name__)
