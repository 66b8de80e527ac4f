"""Store a corpus as one stream of token ids, bit-packed at the minimum width for its vocabulary.

A token folder consists of two Parquet tables, so it works on any storage that Spark can write to:

- `blocks`: one row per block of whole documents, with its stream partition `part`, its `offset` in that
  partition, `n_ids`, its `doc_ids` and their `lengths`, and the `payload`. Id `i` of a block occupies
  `width` bits starting at bit `i * width` of the payload, least significant bit first.
- `parts`: one row per partition, with its `start` offset in the stream, its id count `n_ids`, and the bit
  `width`. This table is written last, so it also serves as the folder's completion marker.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfshift.cluster import get_num_partitions
from shelfshift.llm.arrays import sizes_to_offsets, slices_by_size
from shelfshift.llm.encoder import Encoder
from shelfshift.llm.frames import (
    make_batch_builder,
    document_key,
    cache_per_worker,
    project,
    running_totals,
    valid_text,
)
from shelfshift.llm.text import split_batches, unflatten
from shelfshift.sources.files import child

_BLOCK_SCHEMA = "part int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"
_PART_SCHEMA = "part int, start long, n_ids long, width int"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_CHUNK_BYTES = 1 << 22

# Small row groups let readers skip to a block. Payloads are already packed, so compression and statistics are off.
_BLOCK_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 1 << 23,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#payload": False,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 17,
) -> "TokenFolder":
    """Tokenize documents in id order, append `end_id` to each, and write them to a new token folder.

    The tokenizer's JSON file is only needed on the submitting machine. Special token strings are encoded
    as their token ids, matching the `tokenizers` default. A block holds up to `block_ids` ids, or a single
    document that exceeds that limit.

    Null or empty text is encoded as just `end_id`. Duplicate rows are kept and written consecutively.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must fit 32 bits without a sign.")
    bit_width = max(
        1, end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    ).bit_length()
    get_encoder = cache_per_worker(spark, Encoder, tokenizer_json)
    make_batch = make_batch_builder(_BLOCK_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_offset = 0
        for batch in split_batches(batches, _CHUNK_BYTES):
            ids, doc_offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id)
            lengths = np.diff(doc_offsets) + 1
            doc_offsets = sizes_to_offsets(lengths)
            for rows in slices_by_size(lengths, block_ids):
                block = ids[doc_offsets[rows.start] : doc_offsets[rows.stop]]
                doc_ids = batch["doc_id"][rows]
                yield make_batch(
                    part=batch["part"][:1],
                    offset=[block_offset],
                    n_ids=[len(block)],
                    doc_ids=pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    lengths=[lengths[rows]],
                    payload=[pack_ids(block, bit_width)],
                )
                block_offset += len(block)

    texts = project(
        docs, **document_key(), doc_id=F.col("doc_id").cast("long"), text=valid_text()
    )
    sorted_texts = texts.repartitionByRange(
        get_num_partitions(spark), "doc", "version"
    ).sortWithinPartitions("doc", "version")
    blocks = project(
        sorted_texts, "doc_id", "text", part=F.spark_partition_id()
    ).mapInArrow(encode_partition, _BLOCK_SCHEMA)
    blocks.write.options(**_BLOCK_OPTIONS).parquet(child(path, "blocks"))

    part_sizes = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(child(path, "blocks"))
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    parts = running_totals(part_sizes, ["part"], start=F.col("n_ids")).withColumn(
        "width", F.lit(bit_width)
    )
    parts.coalesce(1).write.parquet(child(path, "parts"))
    return TokenFolder(spark, path)


class TokenFolder:
    """Reader for the output of `write_tokens`. `len` returns the number of token ids in the stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(child(path, "blocks"))
        self.parts = (
            spark.read.schema(_PART_SCHEMA).parquet(child(path, "parts")).collect()
        )

    def __len__(self) -> int:
        return sum(part.n_ids for part in self.parts)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, stream offset `start`, `n_tokens`, and `ids` as little-endian uint32."""
        part_metadata = {part.part: (part.start, part.width) for part in self.parts}
        make_batch = make_batch_builder(_DOCUMENT_SCHEMA)

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_struct_array():
                    part_start, bit_width = part_metadata[block["part"].as_py()]
                    doc_offsets = sizes_to_offsets(block["lengths"].values.to_numpy())
                    ids = unpack_ids(
                        block["payload"].as_py(), bit_width, np.arange(doc_offsets[-1])
                    )
                    yield make_batch(
                        doc_id=block["doc_ids"].values,
                        start=part_start + block["offset"].as_py() + doc_offsets[:-1],
                        n_tokens=np.diff(doc_offsets),
                        ids=unflatten(ids.view(np.uint8), 4 * doc_offsets).view(
                            pa.large_binary()
                        ),
                    )

        return self.blocks.mapInArrow(decode_partition, _DOCUMENT_SCHEMA)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return ids `start:stop` of the stream, such as one training sequence. Only overlapping blocks are read."""
        chunks = [np.empty(0, "<u4")]
        for part in sorted(
            part
            for part in self.parts
            if part.start < stop and start < part.start + part.n_ids
        ):
            rel_start = start - part.start
            rel_stop = stop - part.start
            part_blocks = self.blocks.filter(F.col("part") == part.part)
            (offset,) = (
                part_blocks.filter(F.col("offset") <= max(rel_start, 0))
                .agg(F.max("offset"))
                .first()
            )
            overlapping_blocks = part_blocks.filter(
                F.col("offset").between(offset, rel_stop - 1)
            ).select("offset", "n_ids", "payload")
            for offset, n_ids, payload in sorted(overlapping_blocks.collect()):
                chunks.append(
                    unpack_ids(
                        payload,
                        part.width,
                        np.arange(
                            max(rel_start - offset, 0), min(rel_stop - offset, n_ids)
                        ),
                    )
                )
        return np.concatenate(chunks)


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack ids at `bit_width` bits each, up to 32. Each group of 64 ids fills `bit_width` 64-bit words."""
    lanes = (
        np.append(ids, np.zeros(-len(ids) % 64, ids.dtype))
        .reshape(-1, 64)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bit_width, 64)
        words[word_idx] |= lane << np.uint64(shift)
        if shift + bit_width > 64:
            words[word_idx + 1] |= lane >> np.uint64(64 - shift)
    return words.T.tobytes()[: (len(ids) * bit_width + 7) // 8]


def unpack_ids(payload: bytes, bit_width: int, indices: np.ndarray) -> np.ndarray:
    """Unpack the ids at `indices`, reading each from the 64-bit word that starts at its first byte."""
    unaligned_words = np.ndarray(len(payload), "<i8", payload + bytes(7), strides=1)
    bit_offsets = indices * bit_width
    return (
        unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bit_width) - 1
    ).astype("<u4")
