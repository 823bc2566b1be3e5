"""Read zipped CSV export archives into raw row tables.

Every member of an archive is Latin-1 CSV with its own header (names compared in lower
case). The wanted columns come out as text, plus ``(archive, member, row_no)``. Empty fields
stay ``''``; a short row leaves the missing fields NULL, and a row longer than its header
fails. Blank lines are no rows.

:func:`read_archives` reads files: a task opens one member and reads its bytes only, so an
archive with many members is read by many tasks. :func:`scan_archives` reads archives that a
table holds, one task for each.
"""

from __future__ import annotations

import csv
import io
import os
import re
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from grantlens.functions.text import glob_to_regex

#: Rows handed to Spark at once.
BATCH_ROWS = 10000


def member_names(archive: zipfile.ZipFile) -> list[str]:
    return sorted(n for n in archive.namelist() if not n.endswith("/"))


def member_rows(archive: zipfile.ZipFile, name: str, member: str, wanted: Sequence[str], strict: bool) -> Iterator[list]:
    """The values of ``wanted`` in each record of a member, then archive name, member name and row number.

    A ``strict`` reader refuses a member without one of the columns and keeps line breaks as
    they are; otherwise the column is NULL there and line breaks become line feeds.
    """
    csv.field_size_limit(1 << 30)
    with archive.open(member) as raw:
        reader = csv.reader(io.TextIOWrapper(raw, encoding="latin-1", newline=""))
        header = [h.lower() for h in next(reader, [])]
        missing = [c for c in wanted if c not in header]
        if missing and strict:
            raise ValueError(f"{name}/{member} lacks columns {missing}")
        pos = [header.index(c) if c in header else len(header) for c in wanted]
        for row_no, row in enumerate(filter(None, reader), start=1):
            if len(row) > len(header):
                raise ValueError(f"{name}/{member} row {row_no} has too many fields")
            if not strict:
                row = [v.replace("\r\n", "\n").replace("\r", "\n") for v in row]
            yield [row[i] if i < len(row) else None for i in pos] + [name, member, row_no]


def batched(rows: Iterator[list], size: int) -> Iterator[list[list]]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


@dataclass
class ArchiveMember(InputPartition):
    path: str
    member: str


class ArchiveMembers(DataSource):
    """Rows of zipped CSV files under the option ``path``, one partition for each member.

    ``path`` is a folder that every machine reaches, local or by a URI. Options: ``pattern`` of
    the file names. The schema names the columns, then archive, member and row number.
    """

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def reader(self, schema: StructType) -> DataSourceReader:
        return ArchiveMemberReader(schema, self.options["path"], self.options["pattern"])


class ArchiveMemberReader(DataSourceReader):
    def __init__(self, schema: StructType, folder: str, pattern: str):
        self.schema, self.folder, self.pattern = schema, folder, pattern

    def _open(self, path: str) -> BinaryIO:
        return self._files()[0].open_input_file(path)

    def _files(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder if "://" in self.folder else os.path.abspath(self.folder))

    def partitions(self) -> list[ArchiveMember]:
        """Members of all archives; only the list at the end of each file is read for it."""
        files, folder = self._files()
        wanted = re.compile(glob_to_regex(self.pattern))
        found = []
        for info in sorted(files.get_file_info(fs.FileSelector(folder)), key=lambda i: i.path):
            if info.type == fs.FileType.File and wanted.match(info.base_name):
                with self._open(info.path) as file, zipfile.ZipFile(file) as archive:
                    found += [ArchiveMember(info.path, m) for m in member_names(archive)]
        return found

    def read(self, partition: ArchiveMember) -> Iterator[pa.RecordBatch]:
        names = self.schema.names
        types = [pa.string()] * (len(names) - 1) + [pa.int64()]
        with self._open(partition.path) as file, zipfile.ZipFile(file) as archive:
            rows = member_rows(archive, os.path.basename(partition.path), partition.member, names[:-3], strict=True)
            for batch in batched(rows, BATCH_ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*batch), types)], names)


def _text_schema(columns: Sequence[str]) -> str:
    return ", ".join([f"`{c.lower()}` string" for c in columns] + ["archive string", "member string", "row_no bigint"])


def scan_archives(archives: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(archive, member, row_no, application_id, ...)`` for every record of zipped exports.

    ``archives`` holds ``path`` and ``content``. ``columns`` are all text; one that a
    member's header lacks is NULL there. Line breaks in a field are read as line feeds.
    Archives are dealt out one by one first, since a few large ones may lie in one input split.
    """
    names = ["application_id", *columns]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in member_names(archive):
                        rows = member_rows(archive, os.path.basename(path), member, names, strict=False)
                        for part in batched(rows, BATCH_ROWS):
                            yield pd.DataFrame(part, columns=[*names, "archive", "member", "row_no"])

    rows = archives.select("path", "content").repartition("path").mapInPandas(read, _text_schema(names))
    return rows.select("archive", "member", "row_no", F.col("application_id").cast("bigint"), *columns)


def read_archives(spark: SparkSession, folder: str, columns: Sequence[str], pattern: str = "*.zip",
                  id_column: str = "application_id") -> DataFrame:
    """Raw rows of every archive in ``folder`` whose name matches ``pattern``.

    ``columns`` are the export columns to keep (any header case). ``id_column`` is cast
    to bigint; everything else stays text.
    """
    spark.dataSource.register(ArchiveMembers)
    rows = (spark.read.format(ArchiveMembers.name()).schema(_text_schema(columns))
            .option("pattern", pattern).load(folder))
    return rows.withColumn(id_column, F.col(id_column).cast("bigint"))
