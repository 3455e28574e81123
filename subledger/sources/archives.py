"""Extract zipped CSV files into rows of string fields.

Spark cannot read zip files natively, so this step runs in Python on the executors. It only splits
the bytes into fields; casting and validation are left to column expressions.
"""

import csv
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Decompressed bytes cached per archive during verification. The rest is decompressed again on read.
_MAX_CACHED_BYTES = 32 << 20

_RECORDS_PER_BATCH = 10_000
_RECORD_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "member": pa.string(),
        "line": pa.int64(),
        "fields": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

# Exceptions that `zipfile` raises for truncated, corrupt or encrypted archives.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Columns = Mapping[str, Sequence[str]]


def unpack_archives(archives: DataFrame, columns_by_table: Columns) -> DataFrame:
    """Expand the zip file in `content` into one row per record of its `<table>.csv` members.

    `columns_by_table` specifies the tables to extract and the order of their `fields`. A record
    that cannot be matched to its header keeps its raw fields and has `problem` set. Each archive
    also yields one status row with a null `table_name`, whose `problem` is 'unreadable' if the
    archive fails verification. Large members are streamed, so memory use is bounded regardless of
    their decompressed size.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            archive_metadata = batch.drop_columns(["content"])
            records = (
                (row_index, *record)
                for row_index, content in enumerate(batch["content"])
                for record in _iter_archive_records(content.as_py(), columns_by_table)
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                row_indices, *column_values = zip(*chunk)
                output_batch = archive_metadata.take(pa.array(row_indices))
                for field, values in zip(_RECORD_SCHEMA, column_values):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    output_fields = (
        archives.drop("content").schema.fields
        + from_arrow_schema(_RECORD_SCHEMA).fields
    )
    return archives.mapInArrow(unpack_batches, StructType(output_fields))


def _verify_checksums(archive: zipfile.ZipFile) -> dict[zipfile.ZipInfo, bytes]:
    """Raise on any checksum mismatch; return the member contents that fit `_MAX_CACHED_BYTES`."""
    cache, remaining_bytes = {}, _MAX_CACHED_BYTES
    for member in archive.infolist():
        with archive.open(member) as stream:
            if member.file_size <= remaining_bytes:
                cache[member] = stream.read(member.file_size)
                remaining_bytes -= member.file_size
            while stream.read(1 << 20):
                pass
    return cache


def _iter_archive_records(content: bytes, columns_by_table: Columns) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        cache = _verify_checksums(archive)
    except _ZIP_ERRORS:
        yield None, None, None, None, "unreadable"
        return
    yield None, None, None, None, None
    table_by_filename = {f"{table}.csv": table for table in columns_by_table}
    for member in archive.infolist():
        if table := table_by_filename.get(member.filename.rpartition("/")[2]):
            with (
                io.BytesIO(cache[member]) if member in cache else archive.open(member)
            ) as stream:
                for record in _iter_csv_records(stream, columns_by_table[table]):
                    yield table, member.filename, *record


def _iter_csv_records(
    stream: io.BufferedIOBase, columns: Sequence[str]
) -> Iterator[tuple]:
    """Yield (last line number, fields, problem) per record. Columns not in the header are null."""
    reader = csv.reader(
        io.TextIOWrapper(stream, "utf-8-sig", "surrogateescape", newline="")
    )
    records = filter(None, reader)
    header = next(records, [])
    column_indices = [
        header.index(name) if name in header else None for name in columns
    ]
    for fields in records:
        try:
            "".join(fields).encode()
        except UnicodeEncodeError:
            sanitized_fields = [
                field.encode(errors="replace").decode() for field in fields
            ]
            yield reader.line_num, sanitized_fields, "not_utf8"
            continue
        if len(fields) == len(header):
            yield reader.line_num, [
                None if i is None else fields[i] for i in column_indices
            ], None
        else:
            yield reader.line_num, fields, "field_count"
