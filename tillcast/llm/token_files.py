"""Read and write a corpus's token ids as compact binary files, in document order.

A folder holds ``.pfor`` files and the Parquet table ``manifest``, which lists each file's ``name``,
``n_documents``, ``n_tokens`` and ``start``, the number of tokens in all preceding files. The file
layout is little-endian:

- magic number (8 bytes), document count (4 bytes) and CRC-32 of the body (4 bytes);
- per document: document id (8 bytes), token count (4 bytes) and ``has_id`` flag (4 bytes);
- the token ids of all documents, encoded with ``tillcast.llm.pfor``.

Each task attempt writes uniquely named files, which are committed only by writing the manifest at
the end. Orphaned files from a lost executor are therefore never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.execution import get_shuffle_partitions, make_task_function
from tillcast.llm import pfor
from tillcast.llm.corpus import Corpus, required_partitions, working_space
from tillcast.llm.offsets import with_offsets
from tillcast.llm.ragged import Ragged
from tillcast.llm.tokens import Encoding
from tillcast.sources.files import Folder
from tillcast.sources.scratch import stage

TOKENS_PER_FILE = 2_000_000
FILES_PER_TASK = 32

_MAGIC = b"TOKPFOR1"
_HEADER_FORMAT = "<8sII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "<u4")])
_MANIFEST_SCHEMA = (
    "name string, part int, first_key long, n_documents long, n_tokens long"
)


def write_token_files(
    docs: DataFrame, encoding: Encoding, path: str, file_tokens: int = TOKENS_PER_FILE
) -> None:
    """Tokenize all documents into a new folder, rolling over files after ``file_tokens`` tokens.

    Documents are never split across files. A null or empty text is encoded as just the end token,
    and duplicate rows are preserved. See ``tillcast.llm.corpus`` for other edge cases.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    write = make_task_function(
        _write_partition, encoding=encoding, uri=folder.uri(), limit=file_tokens
    )
    with working_space(docs.sparkSession):
        texts = Corpus.of(docs).rows.select("key", "doc_id", "text")
        ordered = texts.repartitionByRange("key").sortWithinPartitions("key")
        partitioned = ordered.withColumn("part", F.spark_partition_id())
        files = stage(partitioned.mapInArrow(write, _MANIFEST_SCHEMA), "token-files")
        manifest = with_offsets(
            files, "start", F.col("n_tokens"), "part", ["first_key"]
        )
        manifest.drop("part", "first_key").write.parquet(f"{folder.path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens in all preceding documents, and ``ids`` holds little-endian
    unsigned 32-bit integers. A corrupt file fails the job.
    """
    folder = Folder(spark, path)
    manifest = spark.read.parquet(f"{folder.path}/manifest").select("name", "start")
    n_files = manifest.count()
    n_tasks = max(
        required_partitions(n_files, FILES_PER_TASK),
        min(n_files, get_shuffle_partitions(spark)),
    )
    return manifest.repartition(n_tasks).mapInArrow(
        make_task_function(_read_files, uri=folder.uri()),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def parse_token_file(content: bytes) -> tuple[pa.Array, Ragged]:
    """Validate a token file and return its document ids and each document's token ids."""
    magic, n_documents, checksum = struct.unpack_from(_HEADER_FORMAT, content)
    body = memoryview(content)[struct.calcsize(_HEADER_FORMAT) :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("not an intact token file")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["has_id"] == 0)
    return doc_ids, Ragged.of_lengths(
        pfor.decode(body[documents.nbytes :]), documents["n_tokens"]
    )


def _serialize_token_file(doc_ids: pa.Array, token_ids: Ragged) -> bytes:
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["n_tokens"] = token_ids.lengths
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    body = documents.tobytes() + pfor.encode(token_ids.values)
    return struct.pack(_HEADER_FORMAT, _MAGIC, len(documents), zlib.crc32(body)) + body


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _group_batches_by_file(
    encoded: Iterable[tuple[pa.RecordBatch, Ragged]], limit: int
) -> Iterator[list[tuple[pa.RecordBatch, Ragged]]]:
    buffer, n_tokens = [], 0
    for batch, token_ids in encoded:
        buffer.append((batch.drop_columns("text"), token_ids))
        n_tokens += len(token_ids.values)
        if n_tokens >= limit:
            yield buffer
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer


def _write_partition(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, uri: str, limit: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for file_index, buffer in enumerate(
        _group_batches_by_file(encoding.encode(batches), limit)
    ):
        rows = pa.concat_batches([batch for batch, _ in buffer])
        values = np.concatenate([token_ids.values for _, token_ids in buffer])
        lengths = np.concatenate([token_ids.lengths for _, token_ids in buffer])
        name = f"{rows['part'][0].as_py():06d}-{file_index:06d}-{uuid.uuid4().hex[:12]}.pfor"
        with fs.open_output_stream(f"{folder}/{name}") as file:
            file.write(
                _serialize_token_file(
                    rows["doc_id"], Ragged.of_lengths(values, lengths)
                )
            )
        yield pa.record_batch(
            {
                "name": [name],
                "part": rows["part"][:1],
                "first_key": rows["key"][:1],
                "n_documents": [len(rows)],
                "n_tokens": [len(values)],
            }
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_stream(f"{folder}/{entry['name']}") as file:
            doc_ids, token_ids = parse_token_file(file.readall())
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": entry["start"] + token_ids.offsets[:-1],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }
        )
