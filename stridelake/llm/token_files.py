"""Tokenize a corpus into compressed binary files for training, and read them back."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridelake.llm import pfor
from stridelake.llm.arrays import binary_array, counts_to_offsets, list_array
from stridelake.llm.batches import Columns, map_partitions, iter_slices, sanitize_text
from stridelake.llm.ordering import with_exclusive_cumsum
from stridelake.llm.words import split_words
from stridelake.operators.joins import lookup
from stridelake.storage.files import Folder
from stridelake.storage.workspace import materialize

MANIFEST_DDL = (
    "file string, start bigint, n_tokens bigint, n_documents bigint, n_bytes bigint"
)

_BUNDLE_DDL = (
    "file string, n_tokens bigint, n_documents bigint, n_bytes bigint, content binary"
)

# Each bundle row holds megabytes of bit-packed data, so check the row group size after every row.
_BUNDLE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 4096
_SLICE_BYTES = 6 * 2**20


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that encodes text without adding special tokens.

    Set ``by_word`` if the tokenizer discards whitespace and tokenizes each word independently. Each distinct
    word is then encoded once and stored in a size-limited cache, which is several times faster.
    """

    def __init__(self, tokenizer_file: str, by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = by_word
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts into a ragged array of token ids, returned as values and offsets."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            token_ids = pa.array(
                [encoding.ids for encoding in encodings], self._ids.type
            )
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        words = split_words(texts)
        unique_words, codes = words.distinct()
        token_ids = self._encode_words(unique_words).take(codes)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[words.bounds]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        id_chunks = [self._ids[:0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_chunk = (
                words[start : start + _WORDS_PER_CALL]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            encoding = self._tokenizer.encode(
                word_chunk.tolist(), is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(word_chunk) + 1))
            id_chunks.append(list_array(np.array(encoding.ids, np.uint32), offsets))
        return pa.concat_arrays(id_chunks)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        input_positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_positions >= 0)
        cache_misses = np.delete(np.arange(len(words)), input_positions[cache_hits])
        new_words = words.take(cache_misses)
        new_ids = self._encode_new(new_words)
        token_ids = pa.concat_arrays([self._ids.take(cache_hits), new_ids])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return token_ids.take(
            np.argsort(np.concatenate([input_positions[cache_hits], cache_misses]))
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    percentile: float = 90,
    file_ids: int = 2**21,
) -> DataFrame:
    """Write each text's token ids, followed by ``end_id``, in ascending ``doc_id`` order and return the manifest.

    ``folder`` must be new. Files use the :mod:`~stridelake.llm.pfor` format and roll over once they reach
    ``file_ids`` tokens. The manifest is written last and records each file's global ``start`` offset. Each
    task attempt writes uniquely named files and only those in the manifest are committed, so retries after
    executor loss do not duplicate data. If ``pyarrow.fs`` cannot access the filesystem, Spark writes the
    same files as rows of a Parquet table in ``folder/bundles``.

    Null or empty text produces only ``end_id``. Null document ids sort first. Rows with a duplicate id are
    all written, ordered by text.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.count("manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    target.create()
    uri = target.qualified()
    use_bundles = not _is_pyarrow_accessible(uri)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex[:12]
        for file_idx, (documents, token_ids) in enumerate(
            _iter_file_contents(batches, broadcast_encoder.value, end_id, file_ids)
        ):
            file_name = f"ids-{partition_id:07d}-{file_idx:06d}-{attempt_id}.pfor"
            content = pfor.pack(documents, token_ids, percentile)
            yield [file_name], [len(token_ids)], [len(documents)], [len(content)], [
                content
            ]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = _resolve_filesystem(uri)
        for [file_name], *sizes, [content] in pack_partition(batches):
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                stream.write(content)
            yield [file_name], *sizes, [None]

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    if use_bundles:
        map_partitions(sorted_df, pack_partition, _BUNDLE_DDL).write.options(
            **_BUNDLE_OPTIONS
        ).parquet(f"{folder}/bundles")
        files_df = _read_bundles(spark, folder)
    else:
        files_df = materialize(map_partitions(sorted_df, write_partition, _BUNDLE_DDL))
    manifest_df = with_exclusive_cumsum(
        files_df.drop("content"), "start", F.col("n_tokens"), F.col("file")
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_DDL).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The end-of-document token is included. With ``as_bytes``, ``ids`` is a single binary value of
    little-endian unsigned 32-bit integers.
    """
    source = Folder(spark, folder)
    uri = source.qualified()
    use_bundles = source.has("bundles")

    def iter_file_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        if use_bundles:
            yield from ((start.as_py(), content.as_py()) for start, content in rows)
            return
        fs, path = _resolve_filesystem(uri)
        for start, file_name in rows:
            with fs.open_input_stream(f"{path}/{file_name.as_py()}") as stream:
                yield start.as_py(), stream.read()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for start, content in iter_file_bytes(batches):
            token_file = pfor.TokenFile(content)
            offsets = counts_to_offsets(token_file.documents["n_tokens"])
            doc_ids = pa.array(
                token_file.documents["doc_id"].copy(),
                mask=~token_file.documents["has_id"],
            )
            token_ids = (binary_array if as_bytes else list_array)(
                token_file.ids().astype("<u4", copy=False), offsets
            )
            yield doc_ids, start + offsets[:-1], np.diff(offsets), token_ids

    manifest_df = read_manifest(spark, folder).select("start", "file")
    if use_bundles:
        files_df = lookup(_read_bundles(spark, folder), manifest_df, "file").select(
            "start", "content"
        )
    else:
        # Set an explicit partition count so AQE does not coalesce partitions based on the manifest's small size.
        files_df = manifest_df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "file"
        )
    ids_type = "binary" if as_bytes else "array<bigint>"
    return map_partitions(
        files_df,
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def _read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BUNDLE_DDL).parquet(f"{folder}/bundles")


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, file_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    metadata_buffer, token_buffer = [], []
    for batch in iter_slices(batches, "text", min(_SLICE_BYTES, 4 * file_ids)):
        token_ids, offsets = encoder.encode(batch["text"])
        doc_metadata = np.zeros(len(batch), pfor.DOCUMENT_DTYPE)
        doc_metadata["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        doc_metadata["has_id"] = (
            batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        )
        doc_metadata["n_tokens"] = np.diff(offsets) + 1
        metadata_buffer.append(doc_metadata)
        token_buffer.append(np.insert(token_ids, offsets[1:], end_id))
        if sum(map(len, token_buffer)) >= file_ids:
            yield np.concatenate(metadata_buffer), np.concatenate(token_buffer)
            metadata_buffer, token_buffer = [], []
    if metadata_buffer:
        yield np.concatenate(metadata_buffer), np.concatenate(token_buffer)


def _is_pyarrow_accessible(uri: str) -> bool:
    """Check whether ``pyarrow.fs`` can access a directory.

    PyArrow may lack support for the URI scheme, a native library or Hadoop's credentials.
    """
    try:
        fs, path = _resolve_filesystem(uri)
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        {"file": location, "s3a": f"s3:{location}"}.get(scheme, uri)
    )
