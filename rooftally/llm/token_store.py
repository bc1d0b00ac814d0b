"""On-disk storage for a tokenised corpus, as grammar-compressed shards sorted by ``doc_id``.

The folder holds two Parquet tables. ``shards`` has one row per shard, keyed by its first
``doc_id``, with ``doc_ids``, ``doc_lengths`` and the four arrays of a Re-Pair ``Grammar`` as binary
columns. Each binary value is a width byte (1, 2 or 4) followed by unsigned little-endian integers
of that width. ``manifest`` records the global token offset of each shard and is written last.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftally.llm.arrays import (
    to_binary_array,
    coalesce_batches,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from rooftally.llm.frames import select_unique_texts, with_exclusive_prefix_sum
from rooftally.llm.grammar import Grammar, compress
from rooftally.llm.tokenizing import ID_TYPE, broadcast_encoder, get_worker_encoder
from rooftally.llm.words import split_batches
from rooftally.operators.joins import broadcast_if_small

SHARD_TOKENS = 1 << 19
_SHARD_SCHEMA = (
    "shard long, last_doc_id long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "terminals binary, rules binary, lengths binary, sequence binary"
)
_DOCUMENT_SCHEMA = (
    "doc_id long, shard long, shard_offset long, n_tokens long, ids binary"
)
# Rows are large, so Parquet must check its page and row-group sizes after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes token shards in ``folder``, on any filesystem that Spark supports."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenise each text, append ``end_id`` and write the shards. The folder must be new.

        Texts are range-partitioned by ``doc_id`` once, and each task splits its partition into
        shards of whole documents with about ``shard_tokens`` tokens. A null or empty text encodes
        to just ``end_id``. A very long text produces an oversized shard, which is compressed in
        chunks. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``
        (see ``deduplicate_by_key``). Empty input gives an empty store. Other columns are not read.
        """
        encoder_broadcast = broadcast_encoder(self.spark, tokenizer_path)

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = to_binary_array(
                *get_worker_encoder(encoder_broadcast).encode_documents(
                    batch["text"], end_id
                )
            )
            return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

        def make_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded = map(encode, split_batches(batches))
            return map(
                _encode_shard,
                coalesce_batches(encoded, shard_tokens * ID_TYPE.itemsize),
            )

        sorted_texts = (
            select_unique_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        shards = sorted_texts.mapInArrow(make_shards, _SHARD_SCHEMA)
        shards.write.options(**_WRITE_OPTIONS).parquet(f"{self.folder}/shards")

        shard_sizes = self._shards().select("shard", "n_tokens")
        manifest = with_exclusive_prefix_sum(
            shard_sizes, col("n_tokens"), "shard_start", order=["shard"]
        )
        manifest.write.parquet(f"{self.folder}/manifest")
        return self

    def documents(
        self, min_doc_id: int | None = None, max_doc_id: int | None = None
    ) -> DataFrame:
        """Read ``doc_id, shard, shard_offset, n_tokens, ids`` for an inclusive ``doc_id`` range.

        ``ids`` holds little-endian unsigned 32-bit integers. Predicate pushdown skips shards
        outside the range, and only the requested part of each shard is decompressed.
        """
        shards = self._shards()
        if min_doc_id is not None:
            shards = shards.filter(col("last_doc_id") >= min_doc_id)
        if max_doc_id is not None:
            shards = shards.filter(col("shard") <= max_doc_id)

        def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_struct_array():
                    yield _decode_shard(shard, min_doc_id, max_doc_id)

        return shards.mapInArrow(decode, _DOCUMENT_SCHEMA)

    def with_starts(self, documents: DataFrame) -> DataFrame:
        """Replace ``shard`` and ``shard_offset`` with ``start``, the global token offset."""
        manifest = self.spark.read.schema("shard long, shard_start long").parquet(
            f"{self.folder}/manifest"
        )
        return (
            documents.join(broadcast_if_small(manifest), "shard")
            .withColumn("start", col("shard_start") + col("shard_offset"))
            .drop("shard", "shard_start", "shard_offset")
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")


def _encode_shard(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Compress consecutive tokenised documents into a single shard row."""
    data, offsets = get_bytes_and_offsets(documents["ids"])
    ids = data.view(ID_TYPE)
    doc_ids = np.asarray(documents["doc_id"])
    index_columns = {
        "shard": doc_ids[:1],
        "last_doc_id": doc_ids[-1:],
        "n_tokens": [len(ids)],
        "doc_ids": [doc_ids],
        "doc_lengths": [np.diff(offsets) // ID_TYPE.itemsize],
    }
    grammar_columns = {
        name: [_pack_ints(values)] for name, values in compress(ids)._asdict().items()
    }
    return pa.record_batch(index_columns | grammar_columns)


def _decode_shard(
    shard: pa.StructScalar, min_doc_id: int | None, max_doc_id: int | None
) -> pa.RecordBatch:
    terminals, rules, lengths, sequence = (
        _unpack_ints(shard[name]) for name in Grammar._fields
    )
    grammar = Grammar(
        terminals.astype(ID_TYPE), rules.reshape(-1, 2), lengths, sequence
    )
    doc_ids = np.asarray(shard["doc_ids"].values)
    low = 0 if min_doc_id is None else np.searchsorted(doc_ids, min_doc_id)
    high = (
        len(doc_ids)
        if max_doc_id is None
        else max(low, np.searchsorted(doc_ids, max_doc_id, "right"))
    )
    offsets = lengths_to_offsets(np.asarray(shard["doc_lengths"].values))[
        low : high + 1
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids[low:high],
            "shard": np.full(high - low, doc_ids[0]),
            "shard_offset": offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                grammar.decode(offsets[0], offsets[-1]), offsets - offsets[0]
            ),
        }
    )


def _pack_ints(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpack_ints(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    return np.frombuffer(data[1:], f"<u{data[0]}")
