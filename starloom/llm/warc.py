"""Write WARC archives and read them back, reassembling segmented records.

Each task streams to its own files, one gzip member per record. A long record is split into a first
segment and continuation records, which may end up in different files. The reader therefore groups
segments by origin ID in Spark, sorts them by segment number, and validates completeness and total
length before removing the HTTP framing. Unsegmented records are never shuffled.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm import files
from starloom.llm.frames import broadcast_if_small, materialize
from starloom.llm.text import CHUNK_BYTES, rebatch_by_size
from starloom.llm.warc_format import (
    REVISIT_PROFILE,
    http_payload,
    build_http_response,
    parse_number,
    parse_records,
    payload_digest,
    serialize_record,
)
from starloom.operators.joins import lookup

# Output column name -> WARC header field it is read from.
TEXT_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "original_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_SEGMENT_COLUMNS = ("origin_id", "segment_number", "total_length", "block")
_RECORDS = pa.schema(
    [
        *((name, pa.string()) for name in ("path", "problem", *TEXT_FIELDS)),
        *((name, pa.int64()) for name in NUMBER_FIELDS),
        ("block", pa.binary()),
    ]
)
_HEADER = [field for field in _RECORDS if field.name not in _SEGMENT_COLUMNS]
_CAPTURES = pa.schema(
    [*_HEADER, ("payload_digest", pa.string()), ("payload", pa.binary())]
)

Batches = Iterator[pa.RecordBatch]


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Group rows into size-bounded Arrow batches, estimating size from the last column."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row.get(schema.names[-1]) or b"") + 512
        if buffer_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _with_original_page_id(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the smallest page_id with the same payload, or null for that page."""
    digests = pages.where(F.length("payload") >= min_revisit_bytes)
    digests = materialize(
        digests.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = lookup(digests, originals, "digest").where("page_id != original")
    revisits = materialize(revisits.drop("digest"))
    return pages.join(
        broadcast_if_small(revisits.distinct(), revisits.count()), "page_id", "left"
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 128 << 20,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ``output_dir`` and return each file's path and size.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page_id is written as
    a response and the rest as revisits. A null html is written as empty, a null url is omitted, and
    whitespace in a url is percent-encoded. Duplicate rows give duplicate records with the same ID.

    A retried task writes files under new names. The returned DataFrame lists only the files from
    accepted task attempts, so use it to read the archives.
    """
    run_id = uuid.uuid4()
    warc_date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def make_record_id(page_id: int, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(run_id, f'{page_id}/{segment_number}').urn}>"

    def serialize_page(
        page_id: int, url: str | None, payload: bytes, original: int | None
    ) -> Iterator[bytes]:
        target_uri = url and re.sub(
            r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url
        )
        common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": target_uri}
        origin_id = make_record_id(page_id)
        fields = {
            "WARC-Type": "response" if original is None else "revisit",
            "WARC-Record-ID": origin_id,
            **common_fields,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if original is not None:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": make_record_id(original),
            }
        block = build_http_response(payload if original is None else None, chunk_bytes)
        for segment_number, offset in enumerate(range(0, len(block), segment_bytes), 1):
            if segment_number > 1:
                is_last = offset + segment_bytes >= len(block)
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": make_record_id(page_id, segment_number),
                    **common_fields,
                    "WARC-Segment-Origin-ID": origin_id,
                    "WARC-Segment-Total-Length": len(block) if is_last else None,
                }
            fields["WARC-Segment-Number"] = (
                segment_number if len(block) > segment_bytes else None
            )
            yield serialize_record(fields, block[offset : offset + segment_bytes])

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in rebatch_by_size(batches, "payload")
            for row in batch.to_pylist()
        )
        members = (
            gzip.compress(record, 3, mtime=0)
            for row in rows
            for record in serialize_page(**row)
        )
        attempt_id = uuid.uuid4().hex
        for file_index, first_member in zip(count(), members):
            path = f"{output_dir}/{attempt_id}-{file_index:05d}.warc.gz"
            size = 0
            with files.create(path) as file:
                for member in chain([first_member], members):
                    size += file.write(member)
                    if size >= file_bytes:
                        break
            yield pa.record_batch({"path": [path], "size": [size]})

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    pages = _with_original_page_id(
        pages.where("page_id IS NOT NULL"), min_revisit_bytes
    )
    return materialize(pages.mapInArrow(write_partition, "path string, size long"))


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the path and size of externally written .warc and .warc.gz files, recursively."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(input_dir, "binaryFile").select(
        "path", F.col("length").alias("size")
    )


def _read_file_records(path: str) -> Iterator[dict]:
    with files.open_file(path) as raw_stream:
        stream = (
            gzip.open(raw_stream)
            if path.endswith(".gz")
            else io.BufferedReader(raw_stream)
        )
        try:
            for fields, block in parse_records(stream):
                row = {column: fields.get(name) for column, name in TEXT_FIELDS.items()}
                for column, name in NUMBER_FIELDS.items():
                    row[column] = parse_number(fields[name]) if name in fields else None
                yield row | {"path": path, "block": block}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {"path": path, "problem": "damaged file"}


def read_records(archives: DataFrame) -> DataFrame:
    """Read the files in the ``path`` column, returning one row per physical record or segment.

    If a file is corrupt, the rest of it is reported as a single row with ``problem`` set.
    """

    def read_partition(batches: Batches) -> Batches:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _batch_rows(
            chain.from_iterable(map(_read_file_records, paths)), _RECORDS
        )

    paths = archives.select("path").dropna()
    num_partitions = min(
        paths.count(), int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return paths.repartition(max(1, num_partitions)).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS)
    )


def _decode_payload(row: dict) -> dict:
    blocks = row.pop("blocks")
    if row["problem"] or row["record_type"] == "revisit":
        return row
    payload = b"".join(blocks)
    if (row["content_type"] or "").startswith("application/http"):
        try:
            payload = http_payload(payload)
        except ValueError:
            return row | {"problem": "broken framing"}
    digest = payload_digest(payload)
    expected_digest = (row["stated_digest"] or "").upper()
    if (
        re.fullmatch("SHA1:[A-Z2-7]{32}", expected_digest)
        and expected_digest != f"SHA1:{digest}"
    ):
        return row | {"problem": "wrong digest"}
    return row | {"payload_digest": digest, "payload": payload}


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Reassemble ``read_records`` output into logical records with a ``payload`` and its digest.

    Duplicate segments are dropped. A record that cannot be reassembled has a ``problem`` instead
    of a payload: missing segments, wrong length, broken framing or wrong digest. A revisit has
    neither. A task buffers one record's segments, which take no more memory than the output row.
    """
    header_cols = [field.name for field in _HEADER]
    segment_number = F.col("segment_number")
    segments = (
        records.where(segment_number.isNotNull())
        .withColumn("origin_id", F.coalesce("origin_id", "record_id"))
        .repartition("origin_id")
        .dropDuplicates(["origin_id", "segment_number"])
        .groupBy("origin_id")
        .agg(
            F.min_by(F.struct(*header_cols), segment_number).alias("head"),
            F.sort_array(F.collect_list(F.struct(segment_number, "block")))[
                "block"
            ].alias("blocks"),
            (
                (F.min(segment_number) == 1) & (F.max(segment_number) == F.count("*"))
            ).alias("is_gapless"),
            (F.max_by("total_length", segment_number) - F.sum(F.length("block"))).alias(
                "shortfall"
            ),
        )
    )
    problem = F.when(F.expr("NOT is_gapless OR shortfall IS NULL"), "missing segments")
    problem = problem.when(F.col("shortfall") != 0, "wrong length")
    header = (
        F.col("head")
        .withField("problem", problem)
        .withField("record_id", F.col("origin_id"))
    )
    reassembled = segments.withColumn("head", header).select("head.*", "blocks")
    unsegmented = records.where(segment_number.isNull()).select(
        *header_cols, F.array("block").alias("blocks")
    )

    def decode_partition(batches: Batches) -> Batches:
        chunks = (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, len(batch), 64)
        )
        return _batch_rows(
            (_decode_payload(row) for chunk in chunks for row in chunk.to_pylist()),
            _CAPTURES,
        )

    return unsegmented.union(reassembled).mapInArrow(
        decode_partition, from_arrow_schema(_CAPTURES)
    )


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its original, and set ``refers_to`` to that page_id.

    ``captures`` is scanned three times, so materialize it first with only the required columns. A
    revisit whose original is not in ``captures`` gets nulls.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = captures.where(~is_revisit).drop("refers_to")
    originals = non_revisits.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = captures.where(is_revisit).drop("refers_to", *columns)
    originals = materialize(originals.dropDuplicates(["original_id"]))
    revisits = revisits.join(originals, "original_id", "left")
    return non_revisits.unionByName(revisits, allowMissingColumns=True)
