"""Web archives (WARC 1.1) compressed record by record with a shared Zstandard dictionary.

Records are small and alike, so a dictionary trained on some of them does most
of the compression. Each file starts with a skippable frame that holds the
dictionary. Every record is a frame of its own and can be read by itself. A
payload that another page already has is stored once, as a response; the others
are revisit records that name its record and keep its digest and length.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiq.llm.work import saved

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records that the dictionary is built from, about.
SAMPLE_RECORDS = 1_000
#: Characters of a stretch, and stretches of a page, that the dictionary sees of longer pages.
STRETCH, STRETCHES = 2_000, 8
_LEVEL = 3
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCHEMA = "path string, records bigint"


def with_first_holder(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """``(id, url, payload, refers_to)``: ``refers_to`` is the smallest key with the same payload, where that is another row's.

    Payloads below ``least_bytes`` refer to none. A null payload is an empty
    one. Rows that share the smallest key all hold their payload.
    """
    pages = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.encode(F.coalesce(html, F.lit("")), "utf-8").alias("payload"))
    digests = pages.where(F.octet_length("payload") >= least_bytes).select("id", F.sha2("payload", 256).alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1").select("digest", "first")
    later = digests.join(shared, "digest").where("id <> first").select("id", F.col("first").alias("refers_to"), F.col("digest").alias("of")).distinct()
    found = pages.withColumn("digest", F.sha2("payload", 256)).join(later.withColumnRenamed("id", "later"), (F.col("id") == F.col("later")) & (F.col("digest") == F.col("of")), "left")
    return found.select("id", "url", "payload", "refers_to")


def train_dictionary(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", most: int = SAMPLE_RECORDS) -> bytes:
    """A dictionary built from about ``most`` pages, chosen by a hash of their key; empty if there are too few."""
    rows = pages.count()
    chosen = pages.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < (1 << 30) * min(1.0, most / max(rows, 1)))
    # Of a long page, stretches from its beginning to its end serve as the sample.
    whole = F.coalesce(html, F.lit(""))
    last = F.length(whole) - STRETCH
    parts = [F.substring(whole, F.floor(last * (k / (STRETCHES - 1))).cast("int") + 1, F.lit(STRETCH)) for k in range(STRETCHES)]
    sample = F.when(F.length(whole) <= STRETCH * STRETCHES, whole).otherwise(F.concat(*parts))
    chosen = chosen.select(F.col(key).alias("id"), F.col(url).alias("url"), sample.alias("html"))
    samples = [_record(r["id"], r["url"], r["html"].encode(), None) for r in chosen.orderBy("id").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, dictionary: bytes) -> DataFrame:
    """Write ``(id, url, payload, refers_to)`` as one ``.warc.zst`` file per task; returns ``(path, records)`` of the files.

    ``folder`` is a URI that all executors reach. A task that is repeated
    writes a new file, and only files of tasks that counted are listed.
    """
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count, out = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0, None
        compress = zstandard.ZstdCompressor(level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(shared.value) if shared.value else None).compress
        for batch in batches:
            for k in range(len(batch)):
                if out is None:
                    store, name = _store(path)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(name)
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(shared.value)) + shared.value)
                out.write(compress(_record(*(batch.column(c)[k].as_py() for c in range(4)))))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])

    return saved(pages.select(F.col("id").cast("string"), "url", "payload", F.col("refers_to").cast("string")).mapInArrow(write, _SCHEMA), "archives")


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(key: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no date
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Profile": None if refers_to is None else _REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _record_id(key: str | None) -> str:
    return "<urn:page:null>" if key is None else f"<urn:page:id:{key}>"


def _key(record_id: str | None) -> str | None:
    return None if record_id in (None, "<urn:page:null>") else record_id.removeprefix("<urn:page:id:").removesuffix(">")


def read_archives(archives: DataFrame) -> DataFrame:
    """``(id, url, record_type, payload, payload_bytes, payload_digest, refers_to)`` of every record in the files ``(path)``.

    ``payload`` is null for revisits. Length and digest are those of the whole
    payload: measured where it is there, else as the record states them. A
    response whose payload doesn't match its digest is an error. Keys are
    strings.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in _records(path):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 8 << 20 or len(rows) == 5_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())])
    files = archives.select("path")
    return files.repartition(max(1, archives.count())).mapInArrow(
        read, "id string, url string, record_type string, payload binary, payload_bytes bigint, payload_digest string, refers_to string")


def _records(path: str) -> Iterator[dict]:
    store, name = _store(path)
    with store.open_input_stream(name) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{path} doesn't start with a dictionary")
        dictionary = file.read(size)
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        with io.BufferedReader(reader.stream_reader(file, read_across_frames=True), 1 << 20) as stream:
            while line := stream.readline():
                if line.strip() != b"WARC/1.1":
                    raise ValueError(f"{path} has no record where one should start")
                fields = _fields(stream)
                block = stream.read(int(fields["content-length"]))
                stream.read(4)
                http = _fields(body := io.BytesIO(block), first_line=True)
                payload = body.read() if fields["warc-type"] == "response" else None
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                if payload is not None and payload_digest(payload) != digest:
                    raise ValueError(f"{path}: the payload of {fields['warc-record-id']} was damaged")
                yield {"id": _key(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "payload": payload,
                       "payload_bytes": int(http["content-length"]) if payload is None else len(payload), "payload_digest": digest, "refers_to": _key(fields.get("warc-refers-to"))}


def _fields(stream, first_line: bool = False) -> dict[str, str]:
    if first_line:
        stream.readline()
    made = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(": ")
        made[name.lower()] = value
    return made
