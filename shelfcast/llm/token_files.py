"""Write a corpus as entropy-coded token files and read it back.

A folder contains files in the `shelfcast.llm.rans` format, whose names sort in document id order,
and a Parquet `manifest` that lists them. The manifest is written last and is the only source of
truth for readers. Writes are idempotent: a retried task writes the same bytes to the same names.
"""

import math
import os
import uuid
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from shelfcast.llm.corpus import documents, total_text_bytes
from shelfcast.llm.parcels import Batches
from shelfcast.llm.rans import TokenFile, encode_file
from shelfcast.llm.skew import with_prefix_sum
from shelfcast.llm.tokenizing import Encoder
from shelfcast.llm.words import iter_chunks, from_flat_bytes, counts_to_offsets
from shelfcast.sources.folder import Folder
from shelfcast.sources.scratch import materialize

MANIFEST = "manifest"
FILES_PER_READER = 4
DOCUMENTS_PER_BATCH = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_tokens: int = 2**22,
    task_bytes: int = 72 * 2**20,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order.

    `tokenizer_file` is a `tokenizers` library JSON file, read on the driver. `folder` must not
    already contain a completed corpus, and must be accessible to PyArrow on the executors. Each
    task processes about `task_bytes` of text and rolls over to a new file after the document that
    brings the current one to `file_tokens`. Returns the manifest: one row per `file`, with its
    `first_doc_id`, `n_documents`, `n_tokens` and `start` (the number of tokens before it).

    A null or empty text is stored as just `end_id`, and texts are never truncated or split.
    Duplicate ids and extra columns are handled as in `shelfcast.llm.corpus`, and empty input gives
    an empty manifest.
    """
    spark, docs = docs.sparkSession, documents(docs)
    target = Folder(spark, folder)
    if target.has(f"{MANIFEST}/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds token files")
    uri = target.uri()
    n_tasks = max(1, math.ceil(total_text_bytes(docs) / task_bytes))
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def write_partition(batches: Batches) -> Batches:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        partition_id = TaskContext.get().partitionId()
        encoder = Encoder(tokenizer_json.value)
        for file_index, (doc_ids, counts, ids) in enumerate(
            _tokenize_into_files(batches, encoder, end_id, file_tokens)
        ):
            name = f"tokens-{partition_id:07d}-{file_index:05d}.rans"
            _write_atomically(uri, name, encode_file(doc_ids, counts, ids))
            entry = {
                "first_doc_id": doc_ids[0],
                "n_documents": len(doc_ids),
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "file": name, **entry}]
            )

    sorted_docs = docs.repartitionByRange(n_tasks, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    files = sorted_docs.withColumn("text", make_valid_utf8("text")).mapInArrow(
        write_partition,
        "task long, file string, first_doc_id long, n_documents long, n_tokens long",
    )
    manifest = with_prefix_sum(
        materialize(files, "files"), [], "task", ["file"], "n_tokens"
    )
    manifest.withColumnRenamed("before", "start").drop("task").write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each stored document's `doc_id`, `start`, `n_tokens` and `ids`, verifying checksums.

    `ids` is an array or, with `as_bytes`, little-endian 32-bit integers for a data loader to map.
    """
    uri = Folder(spark, folder).uri()
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")

    def read_partition(batches: Batches) -> Batches:
        fs, path = _resolve_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{entry['file']}") as stream:
                table = _decode_documents(
                    TokenFile.parse(stream.read()), entry["start"], as_bytes
                )
            yield from table.to_batches(DOCUMENTS_PER_BATCH)

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return manifest.repartition(1 + manifest.count() // FILES_PER_READER).mapInArrow(
        read_partition, schema
    )


def _tokenize_into_files(
    batches: Batches, encoder: Encoder, end_id: int, file_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, token counts and token ids for each output file."""
    doc_ids = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    ids = np.empty(0, np.uint32)
    for chunk in iter_chunks(batches):
        new_ids, new_counts = encoder.encode(chunk["text"])
        doc_ids = np.append(doc_ids, chunk["doc_id"].to_numpy())
        counts = np.append(counts, new_counts + 1)
        ids = np.append(ids, np.insert(new_ids, new_counts.cumsum(), end_id))
        while len(ids) >= file_tokens:
            n_docs = np.searchsorted(counts.cumsum(), file_tokens) + 1
            n_tokens = counts[:n_docs].sum()
            yield doc_ids[:n_docs], counts[:n_docs], ids[:n_tokens]
            doc_ids = doc_ids[n_docs:]
            counts = counts[n_docs:]
            ids = ids[n_tokens:]
    if len(ids):
        yield doc_ids, counts, ids


def _decode_documents(token_file: TokenFile, start: int, as_bytes: bool) -> pa.Table:
    counts = token_file.documents["n_tokens"].copy()
    ids = token_file.ids()
    offsets = counts_to_offsets(counts)
    if as_bytes:
        ids_column = from_flat_bytes(ids.view(np.uint8), 4 * offsets).cast(pa.binary())
    else:
        ids_column = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.astype(np.int32)
        )
    doc_ids = token_file.documents["doc_id"].copy()
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": start + offsets[:-1],
            "n_tokens": counts,
            "ids": ids_column,
        }
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_atomically(uri: str, name: str, content: bytes) -> None:
    """Write a file atomically, even if two task attempts write it concurrently."""
    fs, path = _resolve_uri(uri)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{name}")
