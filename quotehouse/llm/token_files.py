"""Store token IDs as fixed-length sequences in Arrow files that a trainer can memory-map.

Files use the Arrow IPC file format: a stream of record batches, followed by a footer with the
offset of each batch. Each row is one sequence:

* ``input_ids``: a fixed-size list of unsigned token IDs, 16 bits wide if the vocabulary allows;
* ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
* ``doc_ids`` and ``doc_offsets``: the documents that start in the sequence, and their offsets.

A document can span multiple sequences, but never multiple files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotehouse.llm.batches import to_binary_array, split_batches
from quotehouse.llm.frames import select_texts_with_id
from quotehouse.llm.tokenizing import BATCH_BYTES, Encoder
from quotehouse.sources.files import HadoopFileSystem
from quotehouse.sources.scratch import materialize

MANIFEST = "manifest.parquet"
SEQUENCES_PER_BATCH = 256

_WRITTEN_FILE_SCHEMA = (
    "file string, task int, part int, n_documents long, n_tokens long, n_sequences long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    pad_id: int = 0,
    file_tokens: int = 64 << 20,
) -> DataFrame:
    """Tokenize ``text`` and write the IDs in ascending ``doc_id`` order, appending ``end_id`` to each document.

    Returns the manifest, which is also saved in ``folder``. It holds each file's counts, with the
    cumulative token and sequence counts of all preceding files in ``start`` and ``first_sequence``.
    Each task attempt writes to unique file names and the manifest lists only successful attempts,
    so files orphaned by a lost executor are never read. Raises ``FileExistsError`` if ``folder``
    already contains a manifest.

    A null or empty text is written as just ``end_id``, and long texts are never truncated. Rows with
    a null ``doc_id`` are dropped; rows with a duplicate ``doc_id`` are all written, ordered by text.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(spark, folder)
    if fs.exists(MANIFEST):
        raise FileExistsError(f"{folder} holds token files already")
    fs.make_folder()
    sorted_df = (
        select_texts_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_partition = partial(
        _write_files,
        folder=fs.uri(),
        encoder=Encoder(spark, tokenizer_path),
        end_id=end_id,
        layout=(sequence_length, pad_id),
        file_tokens=file_tokens,
    )
    files_df = materialize(
        sorted_df.withColumn("task", F.spark_partition_id()).mapInArrow(
            write_partition, _WRITTEN_FILE_SCHEMA
        )
    )
    # An unpartitioned window is safe here because there is only one row per file.
    cumulative_window = Window.orderBy("task", "part")
    files_df.select(
        "file",
        "n_documents",
        "n_tokens",
        "n_sequences",
        (F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")).alias("start"),
        (F.sum("n_sequences").over(cumulative_window) - F.col("n_sequences")).alias(
            "first_sequence"
        ),
    ).write.parquet(f"{fs.root}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{MANIFEST}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as ``doc_id, start, n_tokens, ids``, with ``ids`` packed as little-endian uint32."""
    files_df = read_manifest(spark, folder).select("file", "start", "n_tokens")
    read_partition = partial(_read_files, folder=HadoopFileSystem(spark, folder).uri())
    partitioned_df = files_df.repartition(max(files_df.count(), 1))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy ID reads."""

    def __init__(self, uri: str):
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
        self._reader = pa.ipc.open_file(
            pa.memory_map(path) if is_local else fs.open_input_file(path)
        )

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * SEQUENCES_PER_BATCH + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token IDs and attention mask of the sequence at ``index``."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_index, row_index = divmod(index, SEQUENCES_PER_BATCH)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


class _FileWriter:
    """Buffers tokenized documents and writes them as full batches of fixed-length sequences."""

    def __init__(
        self, folder: str, id_type: np.dtype, sequence_length: int, pad_id: int
    ):
        self.name = f"tokens-{uuid.uuid4().hex}.arrow"
        self.n_documents = self.n_tokens = self.n_sequences = 0
        self._length = sequence_length
        self._pad_id = pad_id
        self._ids = np.empty(0, id_type)
        self._doc_ids = np.empty(0, np.int64)
        self._starts = np.empty(0, np.int64)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_offsets": pa.list_(pa.int32()),
            }
        )
        fs, path = pyarrow.fs.FileSystem.from_uri(f"{folder}/{self.name}")
        self._sink = fs.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._sink, self._schema)

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._starts = np.concatenate([self._starts, offsets[:-1] + len(self._ids)])
        self._doc_ids, self._ids = np.concatenate(
            [self._doc_ids, doc_ids]
        ), np.concatenate([self._ids, token_ids])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        while len(self._ids) >= SEQUENCES_PER_BATCH * self._length:
            self._write(SEQUENCES_PER_BATCH * self._length)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()
        self._sink.close()

    def _write(self, n_tokens: int) -> None:
        n_sequences = -(-n_tokens // self._length)
        padded_ids = np.pad(
            self._ids[:n_tokens],
            (0, n_sequences * self._length - n_tokens),
            constant_values=self._pad_id,
        )
        list_offsets = np.searchsorted(
            self._starts, np.arange(n_sequences + 1) * self._length
        ).astype(np.int32)
        columns = [
            pa.FixedSizeListArray.from_arrays(padded_ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded_ids)) < n_tokens, self._length
            ),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[: list_offsets[-1]]),
            pa.ListArray.from_arrays(
                list_offsets,
                (self._starts[: list_offsets[-1]] % self._length).astype(np.int32),
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self.n_sequences += n_sequences
        self._ids, self._doc_ids = (
            self._ids[n_tokens:],
            self._doc_ids[list_offsets[-1] :],
        )
        self._starts = self._starts[list_offsets[-1] :] - n_tokens


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Encoder,
    end_id: int,
    layout: tuple[int, int],
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    slices = split_batches(batches, "text", min(BATCH_BYTES, file_tokens))
    for part, first_batch in enumerate(slices):
        writer = _FileWriter(folder, encoder.id_type, *layout)
        for batch in chain([first_batch], slices):
            writer.add(
                batch["doc_id"].to_numpy(), *encoder.encode(batch["text"], end_id)
            )
            if writer.n_tokens >= file_tokens:
                break
        writer.close()
        counts = {
            name: [getattr(writer, name)]
            for name in ("n_documents", "n_tokens", "n_sequences")
        }
        yield pa.record_batch(
            {
                "file": [writer.name],
                "task": first_batch["task"][:1],
                "part": np.int32([part]),
            }
            | counts
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        token_ids = np.empty(0, "<u4")
        doc_ids = np.empty(0, np.int64)
        starts = np.empty(0, np.int64)
        n_emitted_tokens = 0
        for batch in TokenFile(f"{folder}/{entry['file']}").batches():
            doc_offsets = batch["doc_offsets"]
            sequence_length = batch["input_ids"].type.list_size
            new_starts = (
                doc_offsets.value_parent_indices().to_numpy() * sequence_length
                + doc_offsets.flatten().to_numpy()
            )
            starts = np.concatenate([starts, new_starts + len(token_ids)])
            doc_ids = np.concatenate([doc_ids, batch["doc_ids"].flatten().to_numpy()])
            attention_mask = (
                batch["attention_mask"].flatten().to_numpy(zero_copy_only=False)
            )
            token_ids = np.concatenate(
                [token_ids, batch["input_ids"].flatten().to_numpy()[attention_mask]]
            )
            # Keep the last document buffered until the end of the file, since it may continue in the next batch.
            offsets = (
                np.append(starts, len(token_ids))
                if n_emitted_tokens + len(token_ids) == entry["n_tokens"]
                else starts
            )
            n_complete_docs = len(offsets) - 1
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[:n_complete_docs],
                    "start": entry["start"] + n_emitted_tokens + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets),
                }
            )
            token_ids = token_ids[offsets[-1] :]
            doc_ids = doc_ids[n_complete_docs:]
            starts = starts[n_complete_docs:] - offsets[-1]
            n_emitted_tokens += offsets[-1]
