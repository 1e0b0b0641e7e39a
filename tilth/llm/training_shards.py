"""Write and read shards of packed token sequences in training order.

Documents are concatenated in id order, each followed by the end-of-text token, and split into
fixed-length sequences. All second copies come after all first copies, and so on, because a
document packed into the same sequence as its duplicate would teach a model to repeat itself. A
keyed Feistel permutation assigns every sequence a global slot. Each range of slots is one
fixed-stride binary file, so a trainer reads sequentially and resumes from any step with one seek.
The output bytes depend on the documents and the layout, not on the cluster.

Text is tokenized once and the token ids are spooled to the shared folder. Only the token counts
are sorted; the ids themselves are shuffled once, directly to their shard.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import (
    make_list_array,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts_and_lengths,
)
from tilth.llm.batches import MB, map_chunks, map_groups
from tilth.llm.columns import text_column
from tilth.llm.feistel import FeistelPermutation
from tilth.llm.tokens import Tokenizer
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.ordering import with_row_numbers, with_running_totals
from tilth.sources.files import list_names, qualify_path, write_json
from tilth.sources.scratch import materialize, create_scratch_folder

MANIFEST, INDEX = "manifest.json", "index.parquet"

# Compresses intermediate token ids to about half size; the fastest level only reaches two thirds.
_ZSTD_LEVEL = 6

_DOCUMENT_KEYS = ["doc_id", "text_key"]
_SPOOLED_SCHEMA = "doc_id long, text_key long, spool string, start long, n_tokens long"
_SHARD_FRAGMENT_SCHEMA = "shard long, pieces array<struct<place: long, length: long, doc_id: long>>, ids binary"
_INDEX_SCHEMA = (
    "slot long, sequence_no long, file string, byte_offset long, n_tokens int, "
    "doc_ids array<long>, xxh64 string"
)


@dataclass(frozen=True)
class ShardLayout:
    """Sequence length, shard size and shuffle key. Changing ``key`` changes the sequence order."""

    sequence_length: int = 2048
    sequences_per_shard: int = 4096
    key: str = "epoch-0"

    def __post_init__(self):
        if min(self.sequence_length, self.sequences_per_shard) < 1:
            raise ValueError("sequences and shards cannot be empty")


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write the shards, their index and then a manifest to a new or empty shared ``folder``.

    Returns the index, which has one row per sequence: its ``slot``, its ``sequence_no`` before
    shuffling, ``file``, ``byte_offset``, ``n_tokens`` excluding padding, its ``doc_ids`` and the
    ``xxh64`` checksum of its bytes. Only the last sequence is padded, with end-of-text tokens.

    Null and empty texts are skipped; long texts span multiple sequences. Duplicate rows are all
    written, in successive passes over the document ids. Rows with a null id come first, and rows
    sharing an id are ordered by text hash. Other columns are ignored. Empty input produces a
    manifest and no shards.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    spool_folder = qualify_path(spark, create_scratch_folder(spark, "tokens"))
    texts = docs.select(F.col("doc_id").cast("long"), text_column()).filter(
        "text != ''"
    )
    write_spool = partial(_write_spool_file, tokenizer=tokenizer, spools=spool_folder)
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    spooled = materialize(
        map_chunks(keyed, write_spool, _SPOOLED_SCHEMA, chunk_bytes=8 * MB)
    )
    n_tokens = spooled.agg(F.sum("n_tokens")).first()[0] or 0
    permutation = FeistelPermutation(-(-n_tokens // layout.sequence_length), layout.key)

    running_totals = {"end": F.col("n_tokens")}
    doc_offsets = with_running_totals(
        _with_copy_numbers(spooled), running_totals, ["copy", *_DOCUMENT_KEYS]
    )
    doc_offsets = doc_offsets.drop("copy", "text_key")
    shard_kwargs = {"layout": layout, "order": permutation, "dtype": tokenizer.dtype}
    fragments = map_groups(
        doc_offsets,
        ["spool"],
        partial(_build_shard_fragments, spools=spool_folder, **shard_kwargs),
        _SHARD_FRAGMENT_SCHEMA,
    )
    output_uri = qualify_path(spark, folder)
    write_shard = partial(
        _write_shard, folder=output_uri, pad=tokenizer.end_of_text, **shard_kwargs
    )
    map_groups(fragments, ["shard"], write_shard, _INDEX_SCHEMA).write.parquet(
        f"{folder}/{INDEX}"
    )

    counts = {"n_sequences": permutation.size, "n_tokens": n_tokens}
    token_metadata = {
        "dtype": tokenizer.dtype.str,
        "end_of_text": tokenizer.end_of_text,
    }
    write_json(spark, f"{folder}/{MANIFEST}", asdict(layout) | counts | token_metadata)
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/{INDEX}")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Needs no Spark session."""
    file_system, root = _resolve_filesystem(folder)
    with file_system.open_input_stream(f"{root}/{MANIFEST}") as stream:
        manifest = json.loads(stream.read())
    dtype = np.dtype(manifest["dtype"])
    per_shard = manifest["sequences_per_shard"]
    stride = manifest["sequence_length"] * dtype.itemsize
    slot = first_slot
    while slot < manifest["n_sequences"]:
        shard, row = divmod(slot, per_shard)
        end_slot = min(slot - row + per_shard, manifest["n_sequences"])
        with file_system.open_input_file(f"{root}/{_shard_name(shard)}") as file:
            file.seek(row * stride)
            for _ in range(slot, end_slot):
                yield np.frombuffer(
                    file.read(stride), dtype, manifest["sequence_length"]
                )
        slot = end_slot


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _compress_ids(ids: np.ndarray) -> bytes:
    return pa.Codec("zstd", _ZSTD_LEVEL).compress(ids, asbytes=True)


def _write_spool_file(
    chunk: pa.RecordBatch, tokenizer: Tokenizer, spools: str
) -> pa.Table:
    """Tokenize a chunk into a uniquely named file, so task retries never overwrite earlier ones."""
    ids, offsets = tokenizer.encode(chunk["text"])
    (file_system, root), name = _resolve_filesystem(spools), uuid.uuid4().hex
    with file_system.open_output_stream(f"{root}/{name}") as stream:
        stream.write(_compress_ids(np.insert(ids, offsets[1:], tokenizer.end_of_text)))
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "text_key": chunk["text_key"],
            "spool": pa.repeat(name, len(chunk)),
            "start": offsets[:-1] + np.arange(len(chunk)),
            "n_tokens": np.diff(offsets) + 1,
        }
    )


def _with_copy_numbers(spooled: DataFrame) -> DataFrame:
    """Add ``copy``, a 1-based row number per document. Only duplicated documents are sorted."""
    duplicate_keys = materialize(
        spooled.groupBy(*_DOCUMENT_KEYS).count().filter("count > 1").drop("count")
    )
    as_first_copy = spooled.withColumn("copy", F.lit(1))
    n_duplicate_keys = duplicate_keys.count()
    if not n_duplicate_keys:
        return as_first_copy
    duplicate_keys = broadcast_if_small(duplicate_keys, n_duplicate_keys)
    duplicates = lookup_join(
        spooled, duplicate_keys, _DOCUMENT_KEYS, "left_semi", match_nulls=True
    )
    duplicates = with_row_numbers(
        duplicates, "copy", ["spool", "start"], _DOCUMENT_KEYS
    )
    return lookup_join(
        as_first_copy, duplicate_keys, _DOCUMENT_KEYS, "left_anti", match_nulls=True
    ).unionByName(duplicates)


def _build_shard_fragments(
    docs: pa.Table,
    spools: str,
    layout: ShardLayout,
    order: FeistelPermutation,
    dtype: np.dtype,
) -> pa.Table:
    """Split a spool file's documents at sequence boundaries and group the pieces by shard."""
    file_system, root = _resolve_filesystem(spools)
    with file_system.open_input_stream(
        f"{root}/{docs['spool'][0]}", compression="zstd"
    ) as stream:
        ids = np.frombuffer(stream.read(), dtype)
    stride = layout.sequence_length
    doc_end = docs["end"].to_numpy()
    doc_start = doc_end - docs["n_tokens"].to_numpy()
    n_pieces = (doc_end - 1) // stride - doc_start // stride + 1
    doc_idx = lengths_to_row_indices(n_pieces)
    sequence_no = concat_ranges(doc_start // stride, n_pieces)
    piece_start = np.maximum(doc_start[doc_idx], sequence_no * stride)
    length = np.minimum(doc_end[doc_idx], (sequence_no + 1) * stride) - piece_start
    spool_offset = docs["start"].to_numpy()[doc_idx] + piece_start - doc_start[doc_idx]
    shard, row = np.divmod(order.slots(sequence_no), layout.sequences_per_shard)

    by_shard = np.argsort(shard, kind="stable")
    starts, _ = run_starts_and_lengths(is_run_start(shard[by_shard]))
    shard_offset = row * stride + piece_start % stride
    pieces = pa.table(
        {
            "place": shard_offset,
            "length": length,
            "doc_id": docs["doc_id"].take(doc_idx),
        }
    )
    pieces = pieces.take(by_shard).to_struct_array().combine_chunks()
    ids_per_shard = (
        ids[concat_ranges(spool_offset[group], length[group])]
        for group in np.split(by_shard, starts[1:])
    )
    return pa.table(
        {
            "shard": shard[by_shard[starts]],
            "pieces": make_list_array(pieces, np.append(starts, len(shard))),
            "ids": list(map(_compress_ids, ids_per_shard)),
        }
    )


def _write_shard(
    parcels: pa.Table,
    folder: str,
    pad: int,
    layout: ShardLayout,
    order: FeistelPermutation,
    dtype: np.dtype,
) -> pa.Table:
    """Assemble one shard from its fragments, write the file and return its index rows."""
    shard = parcels["shard"][0].as_py()
    stride = layout.sequence_length
    first_slot = shard * layout.sequences_per_shard
    slots = np.arange(
        first_slot, min(first_slot + layout.sequences_per_shard, order.size)
    )
    sequences = np.full((len(slots), stride), pad, dtype)
    for pieces, compressed in zip(parcels["pieces"], parcels["ids"]):
        positions = concat_ranges(
            *(pieces.values.field(name).to_numpy() for name in ("place", "length"))
        )
        ids = pa.decompress(
            compressed.as_buffer(), len(positions) * dtype.itemsize, "zstd"
        )
        sequences.reshape(-1)[positions] = np.frombuffer(ids, dtype)
    _write_atomically(folder, _shard_name(shard), sequences)

    pieces = parcels["pieces"].combine_chunks().flatten().sort(by="place")
    offsets = np.searchsorted(
        pieces.field("place").to_numpy(), np.arange(len(slots) + 1) * stride
    )
    return pa.table(
        {
            "slot": slots,
            "sequence_no": order.numbers(slots),
            "file": pa.repeat(_shard_name(shard), len(slots)),
            "byte_offset": (slots - first_slot) * stride * dtype.itemsize,
            "n_tokens": row_sums(pieces.field("length").to_numpy(), offsets),
            "doc_ids": make_list_array(pieces.field("doc_id"), offsets),
            "xxh64": [xxhash.xxh64_hexdigest(sequence) for sequence in sequences],
        }
    )


def _write_atomically(folder: str, name: str, content: np.ndarray) -> None:
    """Write a file atomically. Skip it if it exists, as a retried task writes the same bytes."""
    file_system, root = _resolve_filesystem(folder)
    if file_system.get_file_info(f"{root}/{name}").type != FileType.NotFound:
        return
    file_system.create_dir(root)
    temp_path = f"{root}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content.reshape(-1))
    file_system.move(temp_path, f"{root}/{name}")
