"""Read and write WARC archives as chunk tables, so no task has to hold a whole record in memory.

A *chunk table* has one row per ``record_id`` and ``chunk_no``. ``data`` is that chunk of the record's payload.
Each row also has the record's ``headers``, its ``http_head`` if it contains an HTTP message, and its total
``payload_bytes``. Archives are streamed into and out of these tables.
Executors open the files through Arrow, which supports shared mounts, HDFS and the common object stores.
"""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowmend.llm.batches import configure_arrow_batch_size, iter_slices
from rowmend.llm.scratch import save
from rowmend.llm.warc_format import (
    ArchiveWriter,
    DamagedArchiveError,
    RecordHead,
    header,
    read_records,
)
from rowmend.operators.lookup import look_up
from rowmend.sources.folders import FileSystem

CHUNK_BYTES = 2**20
MANIFEST = "_manifest"
PAGE_ID_HEADER = "Rowmend-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_BATCH_BYTES = 4 * 2**20
_READ_CHUNKS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
    }
)


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 1000, captured_at: datetime | None = None
) -> DataFrame:
    """Build a WARC record for `chunk_records` from each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the highest ``page_id`` becomes a response, and the others become revisits with no payload.
    Null ids sort lowest, and rows tied for the highest id are all responses. Record ids are derived from
    the row, so duplicate rows share an id. A null URL is written as ``about:blank``.
    """
    payloads = pages.select(
        "page_id", "url", F.expr("coalesce(CAST(html AS binary), X'') AS payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    payloads = payloads.withColumn(
        "identity", F.unhex(F.md5(F.to_json(F.struct("page_id", "url", "content"))))
    )
    responses = (
        payloads.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "identity")).alias("last"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .select("content", "last.*")
    )
    is_revisit = F.expr("response IS NOT NULL AND NOT page_id <=> response.page_id")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("identity"),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Refers-To": F.when(is_revisit, _record_id("response.identity")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
    }
    header_map = F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values()))
    return look_up(
        payloads, save(responses).for_join(), ["content"], "response"
    ).select(
        _record_id("identity").alias("record_id"),
        F.map_filter(header_map, lambda _, value: value.isNotNull()).alias("headers"),
        F.format_string(HTTP_HEAD, F.octet_length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split rows of ``record_id``, ``headers``, ``http_head`` and ``payload`` into a chunk table.

    An empty or null payload produces one empty chunk.
    """
    sized_records = records.withColumn(
        "payload_bytes", F.expr("coalesce(length(payload), 0L)")
    )
    last_chunk_no = f"CAST(greatest(payload_bytes - 1, 0) DIV {chunk_bytes:d} AS int)"
    return sized_records.withColumn(
        "chunk_no", F.expr(f"explode(sequence(0, {last_chunk_no}))")
    ).selectExpr(
        "record_id",
        "chunk_no",
        *RecordHead._fields,
        f"substring(coalesce(payload, X''), chunk_no * {chunk_bytes:d} + 1, {chunk_bytes:d}) AS data",
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    in_order: bool = False,
    archive_bytes: int = 2**30,
    compression_level: int = 1,
) -> None:
    """Stream a chunk table into gzipped archives of about ``archive_bytes`` in a new ``output_dir``.

    Set ``in_order`` if each record's chunks are already contiguous and ascending, as `chunk_records` and
    `read_archives` return them. Otherwise the chunks are deduplicated, repartitioned and sorted.
    Null ``data`` is treated as empty, and a record with a missing chunk fails the job.

    Each task attempt writes its own files. Spark commits a manifest listing only the files of successful
    attempts, so orphan files from a lost executor are never read.
    """
    fs = FileSystem(chunks.sparkSession, output_dir)
    output_dir = fs.qualified(output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)
    fs.make_folder(output_dir)
    configure_arrow_batch_size(chunks.sparkSession)
    chunks = chunks.select("record_id", "chunk_no", *RecordHead._fields, "data")
    if not in_order:
        chunk_key = ["record_id", "chunk_no"]
        chunks = (
            chunks.dropDuplicates(chunk_key)
            .repartition("record_id")
            .sortWithinPartitions(chunk_key)
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_slices(batch["data"])
            for row in batch[part].to_pylist()
        )
        while first_chunk := next(rows, None):
            writer = ArchiveWriter(
                f"{output_dir}/{uuid.uuid4().hex}.warc.gz", compression_level
            )
            with closing(writer):
                _copy_record(first_chunk, rows, writer)
                while writer.size < archive_bytes and (first_chunk := next(rows, None)):
                    _copy_record(first_chunk, rows, writer)
            file_name = writer.path.rpartition("/")[2]
            yield pa.record_batch(
                {
                    "name": [file_name],
                    "records": [writer.records],
                    "bytes": [writer.size],
                }
            )

    chunks.mapInArrow(
        write_partition, "name string, records long, bytes long"
    ).write.parquet(f"{output_dir}/{MANIFEST}")


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives listed in the manifest of ``input_dir`` into a chunk table.

    Without a manifest, all ``.warc[.gz]`` files are read. Each chunk also has its ``archive`` name, and the
    payload's running size and digest in ``bytes_so_far`` and ``sha1_so_far``. A record's last chunk, where
    ``bytes_so_far = payload_bytes``, therefore has the digest of the full payload. A corrupt archive fails the job.
    """
    fs = FileSystem(spark, input_dir)
    input_dir = fs.qualified(input_dir)
    if fs.exists(f"{input_dir}/{MANIFEST}"):
        names = spark.read.parquet(f"{input_dir}/{MANIFEST}/*.parquet").select("name")
    else:
        files_df = spark.read.format("binaryFile").load(
            input_dir, pathGlobFilter="*.{warc,warc.gz}"
        )
        names = files_df.select(F.substring_index("path", "/", -1).alias("name"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            for record, chunks in read_records(f"{input_dir}/{name}", chunk_bytes):
                record_id = header(record.headers, "WARC-Record-ID")
                digest = hashlib.sha1(usedforsecurity=False)
                bytes_read = 0
                for chunk_no, data in enumerate(chunks):
                    digest.update(data)
                    bytes_read += len(data)
                    buffer.append(
                        (
                            name,
                            record_id,
                            chunk_no,
                            *record,
                            data,
                            bytes_read,
                            digest.hexdigest(),
                        )
                    )
                    buffered_bytes += (
                        len(data)
                        + len(record.http_head)
                        + sum(map(len, record.headers.values()))
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*buffer)), _READ_CHUNKS_SCHEMA)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), _READ_CHUNKS_SCHEMA)

    return names.repartitionByRange(max(1, names.count()), "name").mapInArrow(
        read_partition, from_arrow_schema(_READ_CHUNKS_SCHEMA)
    )


def build_payload_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record from `read_archives`, with ``record_id``, ``record_type``, ``url`` and ``page_id``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are computed from the bytes read. A revisit takes both from
    the response it references, plus that response's ``page_id`` as ``refers_to``; all three are null if the
    response is missing. Header names are case-insensitive.
    """
    records = save(
        chunks.where("bytes_so_far = payload_bytes").select(
            "record_id",
            _get_header("WARC-Type").alias("record_type"),
            _get_header("WARC-Target-URI").alias("url"),
            F.coalesce(_get_header("WARC-Refers-To"), "record_id").alias("original_id"),
            _get_header(PAGE_ID_HEADER).try_cast("long").alias("page_id"),
            F.struct("bytes_so_far", "sha1_so_far").alias("stored"),
        )
    ).rows
    responses = records.where("record_type = 'response'")
    originals = responses.groupBy("record_id").agg(
        F.max(F.struct("page_id", "stored")).alias("last")
    )
    payload_expr = "IF(record_type = 'revisit', original.last.stored, stored)"
    return look_up(
        records, originals, {"original_id": "record_id"}, "original"
    ).selectExpr(
        "record_id",
        "record_type",
        "url",
        "page_id",
        f"{payload_expr}.bytes_so_far AS payload_bytes",
        f"{payload_expr}.sha1_so_far AS payload_digest",
        "IF(record_type = 'revisit', original.last.page_id, NULL) AS refers_to",
    )


def _get_header(name: str) -> Column:
    return F.get(
        F.map_values(
            F.map_filter("headers", lambda key, _: F.lower(key) == name.lower())
        ),
        0,
    )


def _copy_record(
    first_chunk: dict, rows: Iterator[dict], writer: ArchiveWriter
) -> None:
    writer.begin(
        RecordHead(
            dict(first_chunk["headers"]),
            first_chunk["http_head"] or b"",
            first_chunk["payload_bytes"],
        )
    )
    for chunk_no, row in enumerate(chain([first_chunk], rows)):
        if (row["record_id"], row["chunk_no"]) != (first_chunk["record_id"], chunk_no):
            raise DamagedArchiveError(
                f"record {first_chunk['record_id']} lacks chunk {chunk_no}"
            )
        writer.write(row["data"] or b"")
        if writer.missing <= 0:
            break
    writer.end()


def _record_id(hash_col: str) -> Column:
    """Format a 16-byte hash as a name-based UUID URN."""
    hex_digits = F.lower(F.hex(hash_col))
    return F.regexp_replace(
        hex_digits, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
