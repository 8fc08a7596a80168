"""Read and write `.warc.zst` archives: a shared dictionary in a leading skippable frame, then one frame per record.

Compressing records individually allows random access by offset. The dictionary recovers most of the lost compression
ratio, because it contains the headers and markup that pages have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from airstrata.llm.frames import (
    named,
    scratch_tables,
    with_group_aggregates,
    with_lookup_columns,
)
from airstrata.llm.warc_format import (
    create_compressor,
    build_dictionary_frame,
    build_warcinfo_record,
    parse_page_id,
    build_page_record,
    iter_records,
    sha1_base32,
    split_message,
    split_record,
    train_dictionary,
)
from airstrata.sources.folders import Folder

_INDEX_SCHEMA = "page_id long, archive string, offset long, length long"
_RECORD_SCHEMA = """
    page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long,
    payload_digest string, archive string, offset long
"""
_MAX_SAMPLE_BYTES = 1 << 14
_ROWS_PER_BATCH = 128


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
    sample_records: int = 2000,
    dictionary_bytes: int = 110 << 10,
    archive_bytes: int = 64 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row to the new folder `path`, and return the index stored alongside the archives.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is written as a
    response and the others as revisits of it. Null HTML becomes an empty payload, a null ID sorts lowest, and a null or
    empty URL becomes `about:blank`; characters that are invalid in a URI are percent-encoded. Duplicate rows produce
    duplicate records. Empty input produces no archives.

    The dictionary is trained on prefixes of at most `sample_records` records; if there are too few, the prefixes are
    used as the dictionary. Executors write through PyArrow filesystems, which ignore the Hadoop configuration, so the
    call fails fast if the two resolve `path` differently. Task retries are idempotent: they write the same files under
    the same names.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.data_names():
        raise FileExistsError(f"{folder.path} is not empty")
    _create_folder_with_arrow(folder)
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    normalized_df = pages.select(
        named(id_column).cast("long").alias("page_id"),
        F.make_valid_utf8(named(url_column)).alias("url"),
        F.coalesce(named(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    training_records = [
        build_page_record(*row, None, date)
        for row in _sample_rows(normalized_df, sample_records)
    ]
    writer = _ArchiveWriter(
        folder.path,
        date,
        train_dictionary(training_records, dictionary_bytes),
        level,
        archive_bytes,
    )

    keyed_df = normalized_df.withColumns(
        {"page": F.struct("page_id", "url"), "digest": F.unhex(F.sha2("payload", 256))}
    )
    with scratch_tables() as store:
        dedup_candidates_df = store(
            keyed_df.where(F.length("payload") >= min_revisit_bytes).select(
                "page", "digest"
            )
        )
        originals_df = with_group_aggregates(
            dedup_candidates_df.distinct(),
            ["digest"],
            "page",
            {"original": (F.max, F.col("page"))},
        )
        record_key = F.struct("page", "digest")
        revisits_df = store(
            originals_df.where("page != original").select(
                record_key.alias("record"), "original"
            )
        )
        records_df = with_lookup_columns(
            keyed_df,
            record_key,
            revisits_df,
            "record",
            lambda match: {"original": match["original"]},
            sparse=True,
        )
        sorted_df = records_df.sortWithinPartitions("page", "digest")
        index_df = sorted_df.select("page_id", "url", "payload", "original").mapInArrow(
            writer.write, _INDEX_SCHEMA
        )
        index_df.write.parquet(f"{folder.path}/index")
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder.path}/index")


def _sample_rows(df: DataFrame, max_rows: int) -> list:
    """Collect up to `max_rows` truncated rows from across the table, sampling by hash before any shuffle."""
    row_hash = F.xxhash64("page_id", "url")
    sampled_df = df.where(F.pmod(row_hash, F.lit(max(df.count(), 1))) < max_rows)
    truncated_df = sampled_df.select(
        "page_id",
        F.left("url", F.lit(_MAX_SAMPLE_BYTES)),
        F.substring("payload", 1, _MAX_SAMPLE_BYTES),
    )
    return truncated_df.orderBy("page_id").limit(max_rows).collect()


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    dictionary: bytes
    level: int
    archive_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _resolve_filesystem(self.folder)
        task_context = TaskContext.get()
        compressor = create_compressor(self.dictionary, self.level)
        chunks = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)

        for archive_number, first_page in enumerate(pages):
            filename = (
                f"part-{task_context.partitionId():05d}-{archive_number:03d}.warc.zst"
            )
            index_rows = []
            # Write to a hidden temporary file, which readers skip, so a failed task never exposes partial output.
            temp_path = f"{folder}/.{filename}.{task_context.taskAttemptId()}"
            fs.create_dir(folder)
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as archive:
                offset = archive.write(build_dictionary_frame(self.dictionary))
                offset += archive.write(
                    compressor.compress(build_warcinfo_record(filename, self.date))
                )
                for page in chain([first_page], pages):
                    length = archive.write(
                        compressor.compress(build_page_record(**page, date=self.date))
                    )
                    index_rows.append((page["page_id"], filename, offset, length))
                    offset += length
                    if offset >= self.archive_bytes:
                        break
            fs.move(temp_path, f"{folder}/{filename}")
            page_ids, *location_columns = zip(*index_rows)
            yield pa.record_batch(
                [pa.array(page_ids, pa.int64()), *location_columns],
                ["page_id", "archive", "offset", "length"],
            )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop-style path to a PyArrow filesystem and path."""
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _create_folder_with_arrow(folder: Folder) -> None:
    try:
        fs, path = _resolve_filesystem(folder.path)
        fs.create_dir(path)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(f"PyArrow cannot write to {folder.path}") from error
    if not folder.exists():
        raise ValueError(
            f"PyArrow and Hadoop do not find the same folder at {folder.path}"
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the archives in a folder. Each archive is read by a single task.

    A revisit has a null `payload` and carries the size and digest of the payload it `refers_to`. A corrupt archive or a
    payload digest mismatch fails the job.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(_RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for rows in batched(
                    _iter_page_records(archive_path, content.as_buffer()),
                    _ROWS_PER_BATCH,
                ):
                    yield pa.record_batch(
                        [list(column) for column in zip(*rows)], schema=arrow_schema
                    )

    archives_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    return archives_df.select("path", "content").mapInArrow(
        parse_archives, _RECORD_SCHEMA
    )


def _iter_page_records(archive_path: str, archive: bytes) -> Iterator[tuple]:
    for offset, record in iter_records(archive):
        warc_headers, block = split_record(record)
        record_type = warc_headers["warc-type"]
        if record_type not in ("response", "revisit"):
            continue
        http_headers, payload = split_message(block)
        declared_digest = warc_headers.get("warc-payload-digest", "").removeprefix(
            "sha1:"
        )
        if record_type == "revisit":
            payload = None
            size = int(http_headers.get("content-length", 0))
            digest = declared_digest
        else:
            size, digest = len(payload), sha1_base32(payload)
            if declared_digest not in ("", digest):
                raise ValueError(
                    f"the payload at byte {offset} of {archive_path} does not match its digest"
                )
        page_id = parse_page_id(warc_headers.get("warc-record-id"))
        refers_to = parse_page_id(warc_headers.get("warc-refers-to"))
        yield page_id, warc_headers.get(
            "warc-target-uri"
        ), record_type, refers_to, payload, size, digest, archive_path, offset
