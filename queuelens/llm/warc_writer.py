"""Write web pages as WARC 1.1 records, packaged with their index in ZIP files.

Packages follow the WACZ layout. The WARC file is stored without ZIP compression and each record is a separate
gzip stream, so the CDXJ index can address any record by byte range.

Each task attempt writes to unique file names, and Spark commits the `manifest` that lists the packages.
A lost executor can therefore leave orphaned files, but they are never visible to readers.
"""

import datetime
import gzip
import hashlib
import itertools
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.pieces import slice_batches, text_bytes
from queuelens.sinks.filesystem import Location
from queuelens.sinks.workspace import materialize
from queuelens.tasks import create_file, map_partitions

MIN_REVISIT_BYTES = 100
# Roll over to a new package at either limit. Each package's index is sorted in memory.
MAX_PACKAGE_BYTES = 1024**3
MAX_PACKAGE_RECORDS = 100_000
COMPRESSION_LEVEL = 3

_WARC = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"https?://(?:www\.)?([^/?#]+)/?([^#]*)")


def _target_uri(page_id: int | None, url: str | None) -> str:
    return (
        _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_id}"
    )


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>"


def _surt_key(uri: str) -> str:
    """Return the URI's SURT key. Reversing the host makes a site's pages sort together in the index."""
    parts = _HOST_AND_PATH.match(uri.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
        if parts
        else uri.lower()
    )


def _build_record(page: dict, date: str) -> bytes:
    """Build a response record with the page's payload, or a revisit record with only the HTTP headers."""
    original = page["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['html'])}\r\n\r\n"
    block = http_headers.encode() + (b"" if original else page["html"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["page_id"], page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(
                original["page_id"], original["url"]
            ),
            "WARC-Refers-To-Date": date,
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _write_package(
    path: str, pages: Iterator[dict], captured_at: datetime.datetime, max_records: int
) -> int:
    """Write pages until the package reaches its size or record limit, and return the number written."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    entries, size, checksum = [], 0, hashlib.sha256()
    with create_file(path) as file, zipfile.ZipFile(
        file, "w", zipfile.ZIP_STORED
    ) as package:
        with package.open(_WARC, "w", force_zip64=True) as warc:
            for page in pages:
                record = gzip.compress(
                    _build_record(page, date), COMPRESSION_LEVEL, mtime=0
                )
                uri = _target_uri(page["page_id"], page["url"])
                entry = {
                    "url": uri,
                    "mime": "warc/revisit" if page["original"] else "text/html",
                    "status": 200,
                }
                entry |= {
                    "digest": f"sha256:{page['digest']}",
                    "filename": _WARC.rpartition("/")[2],
                }
                entry |= {"offset": size, "length": len(record)}
                entries.append(f"{_surt_key(uri)} {timestamp} {json.dumps(entry)}\n")
                size += warc.write(record)
                checksum.update(record)
                if size >= MAX_PACKAGE_BYTES or len(entries) >= max_records:
                    break
        index = "".join(sorted(entries)).encode()
        package.writestr(_INDEX, index)
        resources = [
            {
                "name": member.rpartition("/")[2],
                "path": member,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": length,
            }
            for member, digest, length in (
                (_WARC, checksum, size),
                (_INDEX, hashlib.sha256(index), len(index)),
            )
        ]
        descriptor = {
            "profile": "data-package",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(entries)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_records: int = MAX_PACKAGE_RECORDS,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new directory. Other columns are ignored.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a response
    and the rest as revisits that reference it. A page with a null id is never chosen as the original. A null html
    becomes an empty payload, and a null url becomes `urn:page:<id>`. Duplicate rows produce identical records.
    Pages are never split across records, and empty input writes no packages. `captured_at` defaults to now.
    """
    root = Location(pages.sparkSession, output_dir).create_new_folder().path
    captured_at = (captured_at or datetime.datetime.now()).astimezone(
        datetime.timezone.utc
    )

    hashed_pages = pages.select("page_id", "url", text_bytes("html")).withColumn(
        "digest", F.sha2("html", 256)
    )
    page_key = F.struct("page_id", "url")
    by_digest = hashed_pages.filter(F.length("html") >= min_revisit_bytes).groupBy(
        "digest"
    )
    first_page = F.min(F.when(F.col("page_id").isNotNull(), page_key))
    originals = by_digest.agg(first_page.alias("first"), F.count("*").alias("copies"))
    # Materializing gives the table a known size and lets adaptive query execution split the join on a skewed digest.
    annotated = hashed_pages.join(
        materialize(originals.filter("copies > 1").drop("copies")), "digest", "left"
    )
    annotated = annotated.select(
        *hashed_pages.columns,
        F.when(F.col("first") != page_key, F.col("first")).alias("original"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in slice_batches(batches, "html") for row in batch.to_pylist()
        )
        for first_row in rows:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            count = _write_package(
                f"{root}/{name}",
                itertools.chain([first_row], rows),
                captured_at,
                package_records,
            )
            yield pa.record_batch({"file": [name], "n_records": [count]})

    map_partitions(
        annotated, write_partition, "file string, n_records bigint"
    ).write.parquet(f"{root}/manifest")


def written_packages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the `path` of each package that `write_archives` committed to `output_dir`."""
    root = Location(spark, output_dir).qualified().path
    manifest = spark.read.schema("file string").parquet(f"{root}/manifest")
    return manifest.select(F.concat(F.lit(f"{root}/"), "file").alias("path"))
