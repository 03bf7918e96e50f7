"""Web archives in Zstandard-compressed WARC files.

A file begins with a skippable frame that holds its dictionary; each record is a frame
of its own, so a reader can begin at any of them. Payloads that occur again are stored
once: later records are revisits that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.files import new_file, resolve
from scoreline.llm.textbatch import slices
from scoreline.session import ship_package

DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20  # of a file's first records, from which its dictionary is trained
REVISIT_BYTES = 100  # shorter payloads are stored again each time
CHUNK = 64 << 10
END = b"\r\n\r\n"
PAGE_NAME = re.compile(r"<urn:page:(-?\d+)>")


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every page with its payload, the payload's SHA-256, and ``refers_to``: of pages
    with equal payloads of at least ``REVISIT_BYTES``, the smallest id, null for the
    page that has it. A null page is an empty payload."""
    payload = F.encode(F.coalesce(pages[html_col], F.lit("")), "UTF-8")
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    first = (rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return rows.join(first, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(again, F.col("first")).alias("refers_to"))


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of the payload, not the payload."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n"
    block = http.encode() + (b"" if revisit else page["payload"])
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Date": date,
              "WARC-Record-ID": f"<urn:page:{'' if page['id'] is None else page['id']}>",
              "WARC-Payload-Digest": f"sha256:{page['digest']}", "Content-Type": "application/http;msgtype=response"}
    if page["url"] is not None:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"])
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode("utf-8") + b"\r\n" + block + END


def write_archives(records: DataFrame, folder: str, date: str) -> None:
    """Write one archive per partition of ``records`` (as ``plan_records`` gives them)
    to ``folder``, with a list of the files in ``folder/files``."""
    ship_package(records.sparkSession)

    def run(batches):
        pages = (p for batch in batches for part in slices(batch, "payload") for p in part.to_pylist())
        sample, size = [], 0
        for page in pages:
            sample.append(record(page, date))
            size += len(sample[-1])
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        name = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.zst"
        learned = train(sample)
        pack = zstandard.ZstdCompressor(dict_data=learned, write_checksum=True)
        count = 0
        with new_file(name) as out:
            shown = learned.as_bytes() if learned else b""
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(shown)) + shown)
            for some in (sample, (record(page, date) for page in pages)):
                for item in some:
                    out.write(pack.compress(item))
                    count += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    records.mapInArrow(run, "file string, records long").write.parquet(f"{folder}/files")


def train(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from ``sample``, or None where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:
        return None


def frames(stream: BinaryIO) -> Iterator[bytes]:
    """The contents of each frame after the leading dictionary frame, whose dictionary may
    be compressed itself. An archive without such a frame has no dictionary."""
    data, shown = stream.read(8), b""
    magic, size = struct.unpack("<II", data.ljust(8, b"\0"))
    if magic == DICTIONARY_FRAME:
        data, shown = b"", stream.read(size)
        if shown[:4] == struct.pack("<I", ZSTD_FRAME):
            shown = zstandard.ZstdDecompressor().decompressobj().decompress(shown)
    elif magic != ZSTD_FRAME:
        raise ValueError("the archive begins with neither a dictionary nor a record")
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shown) if shown else None)
    data = data or stream.read(CHUNK)
    while data:
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(CHUNK)
        yield b"".join(parts)
        data = data or stream.read(CHUNK)


def header_fields(lines: list[str]) -> dict[str, str]:
    """Header fields by lower-case name; a line that begins with white space goes on with
    the field before it."""
    fields, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t"):
            fields[name] = f"{fields.get(name, '')} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def same_digest(payload: bytes, digest: str) -> bool:
    """Whether ``digest`` (``<algorithm>:<hex or base32>``) is that of the payload; True for
    unknown algorithms."""
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    own = hashlib.new(kind, payload)
    return value.lower() == own.hexdigest() or value.upper().rstrip("=") == base64.b32encode(own.digest()).decode().rstrip("=")


def parse(data: bytes) -> dict:
    """Fields of a record; raises ValueError when its lengths or digest are wrong.

    ``page_id`` and ``refers_to`` are null where the record was named by others. Records
    that are no HTTP message, such as ``warcinfo``, have their block as payload.
    """
    head, _, rest = data.partition(END)
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = header_fields(lines)
    size = fields.get("content-length", "")
    if version not in ("WARC/1.0", "WARC/1.1") or not size.isdecimal() or "warc-type" not in fields:
        raise ValueError("damaged WARC header")
    if len(rest) != int(size) + len(END) or not rest.endswith(END):
        raise ValueError("damaged WARC record")
    kind, block, http = fields["warc-type"], rest[: int(size)], {}
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        shown, _, payload = block.partition(END)
        http = header_fields(shown.decode("latin-1").split("\r\n")[1:])
    length, digest = http.get("content-length", ""), fields.get("warc-payload-digest", "")
    if kind == "revisit":
        payload_bytes = int(length) if length.isdecimal() else None
    else:
        payload_bytes = len(payload)
        whole = "warc-truncated" not in fields and "transfer-encoding" not in http
        if whole and (length.isdecimal() and int(length) != payload_bytes or not same_digest(payload, digest)):
            raise ValueError(f"payload of {fields.get('warc-record-id')} is damaged")
    if not digest.startswith("sha256:"):
        digest = digest if kind == "revisit" else "sha256:" + hashlib.sha256(payload).hexdigest()
    page = lambda name: int(found[1]) if (found := PAGE_NAME.fullmatch(fields.get(name, ""))) else None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": page("warc-refers-to"), "payload_bytes": payload_bytes,
            "payload_digest": digest.removeprefix("sha256:") or None, "payload": payload}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """A row per record of the archives in ``folder``. ``payload_bytes`` and
    ``payload_digest`` are of the full payload, also for revisits, whose ``payload`` is
    empty; without ``payloads`` that column is left out. Archives of others can be read
    when ``folder/files`` lists them (``file string, records long``)."""
    ship_package(spark)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        *[("payload", pa.binary())] * payloads])

    def run(batches):
        for batch in batches:
            for name in batch.column("file").to_pylist():
                store, path = resolve(name)
                with store.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for data in frames(stream):
                        rows.append(parse(data))
                        size += len(data) if payloads else CHUNK // 64
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    files = spark.read.schema("file string, records long").parquet(f"{folder}/files")
    # Dealt out evenly, because a task reads a whole archive for each row.
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(run, ddl + ", payload binary" * payloads)
