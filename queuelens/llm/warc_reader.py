"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

`read_index` turns the packages' central directories and CDXJ indexes into a DataFrame of byte ranges. It can be
filtered or joined as usual, and `read_records` then fetches only the remaining ranges. Large packages are
read by multiple tasks in parallel.
"""

import gzip
import itertools
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from queuelens.llm.pieces import MAX_SLICE_BYTES, MAX_SLICE_ROWS
from queuelens.llm.zip_directory import (
    STORED,
    inflate_blocks,
    list_members,
    read_member,
)
from queuelens.sinks.workspace import materialize
from queuelens.tasks import repartition_work_items, iter_rows, map_partitions, open_file

# Records in the same split of a package go to one task, which coalesces nearby ranges into a single read.
MAX_COALESCED_BYTES = 4 * 1024**2
MAX_GAP_BYTES = 64 * 1024

_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_INDEX_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(["path", "url", "timestamp", "mime"], pa.string())
    | dict.fromkeys(["offset", "length"], pa.int64())
)
_WARC_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page": "warc-page-id",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*_WARC_HEADERS, "http_headers"], pa.string())
    | {"payload": pa.binary()}
)


def parse_record(data: bytes) -> dict:
    """Parse a plain or gzipped WARC record. Raises ValueError if it is invalid or truncated."""
    header_block, _, body = (
        gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    ).partition(b"\r\n\r\n")
    version, *lines = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("The bytes are not a whole WARC record.")
    http_headers, payload = None, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
        http_headers = http_headers.decode("latin-1")
    return {column: headers.get(name) for column, name in _WARC_HEADERS.items()} | {
        "http_headers": http_headers,
        "payload": payload,
    }


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _iter_index_entries(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        members = list(list_members(file))
        archives = {
            posixpath.basename(member.name): member
            for member in members
            if member.name.endswith((".warc", ".warc.gz"))
        }
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if (
            archives
            and not indexes
            or any(member.method != STORED for member in archives.values())
        ):
            raise ValueError(
                f"{path} needs an index and stored WARC files to be read by range."
            )
        for index in indexes:
            blocks = read_member(file, index)
            for line in _iter_lines(
                inflate_blocks(blocks, 16 + zlib.MAX_WBITS)
                if index.name.endswith(".gz")
                else blocks
            ):
                if not line.strip() or line.startswith(b"!meta 0 "):
                    continue
                _, timestamp, fields = line.decode().split(" ", 2)
                entry = json.loads(fields)
                archive = archives.get(posixpath.basename(entry["filename"]))
                offset, length = int(entry["offset"]), int(entry["length"])
                if not archive or not 0 <= offset < offset + length <= archive.size:
                    raise ValueError(
                        f"{index.name} in {path} points outside the package's WARC files."
                    )
                yield dict(
                    entry,
                    path=path,
                    timestamp=timestamp,
                    offset=archive.offset + offset,
                    length=length,
                )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", ""))
        if len(batch) >= MAX_SLICE_ROWS or batch_bytes >= MAX_SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group nearby (start, end) ranges, given in ascending order, so that each group can be fetched in one read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > MAX_GAP_BYTES
            or end - group[0][0] > MAX_COALESCED_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def read_index(packages: DataFrame) -> DataFrame:
    """Return the `url`, `timestamp`, `mime`, file `offset` and `length` of each record in the packages at `path`.

    Null and duplicate paths are skipped. Fails if a package is corrupt or does not support range reads.
    """

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (row["path"] for row in iter_rows(batches))
        return _to_record_batches(
            itertools.chain.from_iterable(map(_iter_index_entries, paths)),
            _INDEX_ENTRY_SCHEMA,
        )

    paths = repartition_work_items(packages.select("path").dropna().distinct())
    return map_partitions(paths, read_entries, from_arrow_schema(_INDEX_ENTRY_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each `read_index` row, returning its main WARC headers, `http_headers` and `payload`."""

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, entries in itertools.groupby(
            iter_rows(batches), lambda entry: entry["path"]
        ):
            with open_file(path) as file:
                for group in _coalesce_ranges(
                    (entry["offset"], entry["offset"] + entry["length"])
                    for entry in entries
                ):
                    base_offset = group[0][0]
                    data = file.read_at(
                        max(end for _, end in group) - base_offset, base_offset
                    )
                    yield from (
                        parse_record(data[start - base_offset : end - base_offset])
                        for start, end in group
                    )

    ranges = index.select("path", "offset", "length")
    split_id = F.expr(f"offset div {MAX_COALESCED_BYTES}")
    sorted_ranges = repartition_work_items(
        ranges, "path", split_id
    ).sortWithinPartitions("path", "offset")
    return map_partitions(
        sorted_ranges,
        lambda batches: _to_record_batches(fetch_records(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Return `page`, `url`, `record_type`, `payload_bytes` and `payload_digest` (SHA-256) per response and revisit.

    Size and digest are computed from the payload actually read. A revisit takes them from the response it
    references, whose page is given in `refers_to`; all three are null if that response is missing from `records`.
    """
    captures = materialize(
        records.where("record_type IN ('response', 'revisit')").select(
            *("page", "url", "record_type", "record_id", "refers_to_record"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    capture_cols = ("page", "url", "record_type")
    payload_cols = ("payload_bytes", "payload_digest")
    responses = captures.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", *payload_cols, "page AS refers_to"
    ).distinct()
    revisits = captures.where("record_type = 'revisit'").select(
        *capture_cols, "refers_to_record"
    )
    resolved = revisits.join(targets, "refers_to_record", "left").drop(
        "refers_to_record"
    )
    return resolved.unionByName(
        responses.select(*capture_cols, *payload_cols), allowMissingColumns=True
    )
