"""Web archives (WARC) compressed with Zstandard, written and read by all executors.

An archive begins with a skippable frame that holds its dictionary, followed by
one frame for each record, so a record can be decoded without those before it.
Spark has no writer for binary files, but its text writer puts bytes down as
they are, and what it writes after each row can be an empty skippable frame,
which readers pass over.  So archives are written and committed like any other
output of a job, to any storage that Spark reaches.

Reading checks every record.  What is wrong with one is reported beside it, and
the records after it are read all the same.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.session import scratch_path, stored

FRAME, SKIPPABLE, DICTIONARY = b"\x28\xb5\x2f\xfd", b"\x2a\x4d\x18", b"\x5d\x2a\x4d\x18"
#: An empty skippable frame, all of it ASCII.
NOTHING = "P*M\x18\0\0\0\0"
#: The dictionary is trained on the first records of an archive, up to this many bytes of them.
SAMPLE_BYTES, DICTIONARY_BYTES = 1 << 20, 1 << 15
#: Frames are handed to the writer together, about this many bytes at a time.
CHUNK = 1 << 20
LEVEL = 3
NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")
NEXT_FRAME = re.compile(re.escape(FRAME))
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema([("number", pa.int64()), ("type", pa.string()), ("record_id", pa.string()), ("uri", pa.string()), ("date", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
                    ("problem", pa.string())])
RECORD_SQL = ("number long, type string, record_id string, uri string, date string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary, problem string")


def base32_sha1(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def headed(first: str, fields: Iterable[tuple[str, object]]) -> bytes:
    return "".join([f"{first}\r\n", *(f"{name}: {value}\r\n" for name, value in fields), "\r\n"]).encode()


def encoded_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A ``response`` record with the payload or, if it refers to another record, a ``revisit`` without it."""
    block = headed("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=UTF-8"), ("Content-Length", len(payload))])
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", uri or "about:blank")),
              ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}")]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", IDENTICAL)]
    else:
        block += payload
    fields += [("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return headed("WARC/1.1", fields) + block + b"\r\n\r\n"


def archive(records: Iterable[bytes], level: int = LEVEL) -> Iterator[bytes]:
    """The frames of an archive: its dictionary, if there are enough records to train one, and one for each record."""
    records, sample, size = iter(records), [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    options = {"level": level, "write_checksum": True}
    try:
        options["dict_data"] = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), [s[:DICTIONARY_BYTES] for s in sample], k=512, d=8)
    except zstandard.ZstdError:  # too few records, which gain nothing from a dictionary
        pass
    else:
        content = options["dict_data"].as_bytes()
        yield DICTIONARY + len(content).to_bytes(4, "little") + content
    compressor = zstandard.ZstdCompressor(**options)
    yield from map(compressor.compress, chain(sample, records))


def frames(data: memoryview) -> Iterator[tuple[int, int]]:
    """(start, end) of each frame, found by the sizes of its blocks; bytes that begin no frame form one together up to the next."""
    at = 0
    while at < len(data):
        end = at + 4
        if data[at + 1:at + 4] == SKIPPABLE and data[at] >> 4 == 5:
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
        elif data[at:at + 4] == FRAME:
            try:
                end = at + zstandard.frame_header_size(data[at:at + 18])
                checksum = 4 * zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
            except zstandard.ZstdError:
                end = checksum = len(data)
            last = False
            while not last and end < len(data):
                head = int.from_bytes(data[end:end + 3], "little")
                last = head & 1
                end += 3 + (1 if head >> 1 & 3 == 1 else head >> 3)
            end += checksum
        else:
            following = NEXT_FRAME.search(data, at + 1)
            end = following.start() if following else len(data)
        yield at, min(end, len(data))
        at = end


def fields_of(head: bytes) -> dict[str, str]:
    """Header fields by their names in lower case; the first line is left out, and folded lines are joined."""
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def decoded_record(data: bytes) -> dict[str, object]:
    """The record that a frame holds, with its first ``problem``, if any, in words."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    if not re.match(rb"WARC/1\.[01]\r\n", data) or not blank:
        return {"problem": "no WARC header"}
    fields = fields_of(head)
    record = {"type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>") or None, "uri": fields.get("warc-target-uri"),
              "date": fields.get("warc-date"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
              "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    missing = [name for name in NEEDED if not fields.get(name)]
    if missing:
        return {**record, "problem": f"no {missing[0]}"}
    length = fields["content-length"]
    if not re.fullmatch("[0-9]+", length) or rest[int(length):] != b"\r\n\r\n":
        return {**record, "problem": "wrong content-length"}
    block = payload = rest[:-4]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = fields_of(http).get("content-length", "")
        size = int(size) if re.fullmatch("[0-9]+", size) else None
    revisit = record["type"] == "revisit"
    own = base32_sha1(payload)
    checked = {"warc-block-digest": base32_sha1(block)} | ({} if revisit else {"warc-payload-digest": own})
    problem = next((f"wrong {name}" for name, right in checked.items() if fields.get(name, "").startswith("sha1:") and fields[name] != f"sha1:{right}"), None)
    if revisit:
        return {**record, "payload_bytes": size, "problem": problem}
    return {**record, "payload_bytes": len(payload), "payload_digest": own, "payload": payload, "problem": problem}


def records_of(data: memoryview) -> Iterator[dict[str, object]]:
    """All records of an archive in order; a dictionary applies if it comes first, as it is or compressed itself."""
    decompressor = zstandard.ZstdDecompressor()
    for start, end in frames(data):
        frame = data[start:end]
        if start == 0 and frame[:4] == DICTIONARY:
            content = bytes(frame[8:])
            if content[:4] == FRAME:
                content = decompressor.decompressobj().decompress(content)
            decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif frame[1:4] != SKIPPABLE:
            try:
                one = decompressor.decompressobj()
                content = one.decompress(frame)
                yield decoded_record(content) if one.eof else {"problem": "cut off"}
            except zstandard.ZstdError:
                yield {"problem": "no valid Zstandard frame"}


def write_archives(records: DataFrame, path: str, date: str | None = None, level: int = LEVEL) -> None:
    """Write ``records`` (``record_id``, ``uri``, binary ``payload``, ``refers_to``) below ``path``, one archive for each partition.

    A record that refers to another is written as a revisit without its
    payload.  NULL payloads count as empty, a NULL ``uri`` as ``about:blank``;
    further columns are left out.  ``date`` is the time of capture in UTC, by default now.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = (encoded_record(r["record_id"] or "", r["uri"], r["payload"] or b"", r["refers_to"], date)
               for batch in batches for at in range(batch.num_rows) for r in batch.slice(at, 1).to_pylist())
        ready, size = [], 0
        for frame in archive(own, level):
            ready.append(frame)
            size += len(frame)
            if size >= CHUNK:
                yield pa.RecordBatch.from_pydict({"frames": [b"".join(ready)]})
                ready, size = [], 0
        if ready:
            yield pa.RecordBatch.from_pydict({"frames": [b"".join(ready)]})

    records.select("record_id", "uri", "payload", "refers_to").mapInArrow(chunks, "frames binary") \
        .select(F.col("frames").cast("string")).write.option("lineSep", NOTHING).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``: its ``archive`` and ``number`` there, header fields, payload and ``problem``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) describe the
    full payload, also for a revisit, which has none of its own.  ``problem``
    is NULL for a sound record.  Without ``payloads`` that column stays NULL.
    An archive is read by one task and has to fit twice into its memory; Spark reads files up to 2 GB in this way.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                ready, size = [], 0
                for number, record in enumerate(records_of(memoryview(content.as_buffer()))):
                    size += 200 + len(record.get("payload") or b"")
                    ready.append({"number": number, **record, **({} if payloads else {"payload": None})})
                    if size >= CHUNK:
                        yield as_batch(name, ready)
                        ready, size = [], 0
                yield as_batch(name, ready)

    def as_batch(name: str, ready: list[dict[str, object]]) -> pa.RecordBatch:
        found = pa.RecordBatch.from_pylist(ready, RECORD)
        return pa.RecordBatch.from_arrays([pa.array([name] * len(ready), pa.string()), *found.columns], ["archive", *RECORD.names])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, f"archive string, {RECORD_SQL}")


def with_first_copy(pages: DataFrame, page_id: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``first_copy``: the smallest id among pages with the same payload, NULL for that page itself.

    Payloads below ``min_bytes`` and rows without an id refer to nothing.
    Only payloads that occur more than once are joined, so the pages
    are not shuffled as long as these are few enough to broadcast.
    """
    key = F.sha2(F.col(payload), 256)
    copies = stored(pages.where(F.octet_length(payload) >= min_bytes).groupBy(key.alias("__key")).agg(
        F.count("*").alias("n"), F.min(page_id).alias("__first")).where("n > 1").drop("n"), "payload-copies")
    return pages.withColumn("__key", key).join(copies, "__key", "left") \
        .withColumn("first_copy", F.when(F.col("__first") < F.col(page_id), F.col("__first"))).drop("__key", "__first")


def archived_pages(spark: SparkSession, data_dir: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives, equal payloads of at least ``min_bytes`` once, and report what the archives hold."""
    page = "urn:page:"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    records = with_first_copy(pages, "page_id", "payload", min_bytes)
    path = scratch_path(spark, "web-archives")
    write_archives(records.select("uri", "payload", F.concat(F.lit(page), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
                                  F.concat(F.lit(page), F.col("first_copy")).alias("refers_to")), path)

    def id_in(name: str):
        return F.expr(f"try_cast(substring({name}, {len(page) + 1}) as long)")
    return read_archives(spark, path, payloads=False).select(
        id_in("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), id_in("refers_to").alias("refers_to"), "problem")
