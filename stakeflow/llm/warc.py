"""Web archives: write pages as WARC records, index them, and read chosen records back.

Each record is a gzip member of its own, so a byte range of an archive can be
read without the rest.  While the archives are written, an index of file,
offset, length, URL and digest per record is kept.  A reader sorts the wanted
index rows, merges neighbouring ranges into one read each, and parses the
records in them.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.storage import stored
from stakeflow.session import shared_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10

INDEX = "file string, offset bigint, length bigint, url string, digest string, record string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI (file, hdfs, s3, gs, ...)."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


def build_record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One uncompressed record: a response, or a revisit of the page ``refers_to``."""
    revisit = refers_to is not None
    block = HTTP_HEAD + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": len(payload),
        **({"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record made by ``build_record``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if rest[len(block):] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut short")
    return fields, block.partition(b"\r\n\r\n")[2]


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        # Each attempt of a task has a file of its own; only the index of the one that succeeds is kept.
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                rows = []
                for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = (html or "").encode()
                    pack = zlib.compressobj(wbits=31)
                    data = pack.compress(build_record(page, url, payload, refers_to, date)) + pack.flush()
                    out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(data)
                    rows.append((name, offset, len(data), url, payload_digest(payload), page))
                    offset += len(data)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 3))],
                        names=["file", "offset", "length", "url", "digest", "record"])
        finally:
            if out:
                out.close()
    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record under ``folder`` and return the stored index.

    Of pages with equal payloads the one with the smallest id is a response, and
    the others are revisits that refer to it and hold no payload.  Rows that
    share both id and payload are alike.  A null page counts as empty; a null id
    comes after all others.  Index columns: see ``INDEX``.
    """
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        F.sha1(F.encode(html, "UTF-8")).alias("sha"))
    firsts = rows.groupBy("sha").agg(F.min("id").alias("first"))
    again = (rows.select("id", "sha").distinct().join(firsts, "sha")
             .where((F.col("id") > F.col("first")) | (F.col("id").isNull() & F.col("first").isNotNull()))
             .select(F.col("id").alias("again_id"), F.col("sha").alias("again_sha"), "first"))
    records = rows.join(again, F.col("id").eqNullSafe(F.col("again_id")) & (F.col("sha") == F.col("again_sha")), "left")
    return stored(records.select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "html",
        F.col("first").cast("string").alias("refers_to")).mapInArrow(_writer(folder, date), INDEX))


def merged_ranges(rows: list[tuple]) -> Iterator[tuple[str, int, int, list[tuple]]]:
    """Join sorted (file, offset, length) rows into reads: (file, start, stop, rows)."""
    group: list[tuple] = []
    for row in rows:
        if group:
            stop = group[-1][1] + group[-1][2]
            if row[0] == group[0][0] and row[1] - stop <= GAP_BYTES and row[1] + row[2] - group[0][1] <= READ_BYTES:
                group.append(row)
                continue
            yield group[0][0], group[0][1], stop, group
        group = [row]
    if group:
        yield group[0][0], group[0][1], group[-1][1] + group[-1][2], group


def _reader(folder: str, payloads: bool):
    names = ["record", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            wanted = list(zip(*(c.to_pylist() for c in batch.columns)))
            for name, start, stop, rows in merged_ranges(wanted):
                with files.open_input_file(f"{root}/{name}") as archive:
                    archive.seek(start)
                    data = archive.read(stop - start)
                found = []
                for _, offset, length, url, digest in rows:
                    fields, payload = parse_record(zlib.decompress(data[offset - start:offset - start + length], 31))
                    kind, size = fields["WARC-Type"], int(fields["X-Payload-Length"])
                    said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if said != digest or kind == "response" and (payload_digest(payload), len(payload)) != (said, size):
                        raise ValueError(f"{name} at {offset}: the payload does not fit its digest")
                    refers_to = fields.get("WARC-Refers-To", "")[len("<urn:page:"):-1] or None
                    found.append((fields["WARC-Record-ID"][len("<urn:page:"):-1] or None, url, size, said, kind, refers_to,
                                  payload.decode() if payloads and kind == "response" else None))
                types = (pa.string(), pa.string(), pa.int64(), *[pa.string()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)
    return run


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` lists, which may be any selection of its rows.

    Returns (record, url, payload_bytes, payload_digest, record_type, refers_to,
    html); html is null for revisits and without ``payloads``.  A response whose
    payload does not fit its digest raises an error.
    """
    stretch = F.floor(F.col("offset") / READ_BYTES)
    return (index.select("file", "offset", "length", "url", "digest").repartition("file", stretch)
            .sortWithinPartitions("file", "offset")
            .mapInArrow(_reader(folder, payloads),
                        "record string, url string, payload_bytes bigint, payload_digest string, "
                        "record_type string, refers_to string, html string"))


def archive_pages(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Write all pages to archives in the shared folder and read every record back, without payloads."""
    folder = f"{shared_dir(pages.sparkSession)}/archives/{uuid.uuid4().hex}"
    id_type = pages.schema[id_col].dataType
    read = read_records(write_archives(pages, folder, id_col), folder, payloads=False)
    return read.select(F.col("record").cast(id_type).alias(id_col), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast(id_type).alias("refers_to"))
