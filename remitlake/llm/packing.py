"""Pack documents into training sequences with balanced compute cost.

With attention masked at document boundaries, a piece of ``n`` tokens costs ``n`` in the dense layers and
a multiple of ``n * n`` in attention. Sequences of equal length thus differ in cost, and a training step
waits for the slowest. Pieces are assigned greedily, longest first, to the lowest-cost sequence they fit in.

Documents are hash-partitioned into pools, each a random sample of the corpus, and a task encodes and packs
one pool at a time. The result is independent of input row order and partitioning.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from remitlake.llm.batches import limit_arrow_batch_size
from remitlake.llm.columns import document_id, valid_utf8_text, text_or_empty
from remitlake.llm.tokens import broadcast_encoder
from remitlake.session import get_shuffle_partitions

# Attention takes 2 * n * n * d operations and the dense layers 24 * n * d * d; this assumes d = 2048.
ATTENTION_WEIGHT = 1 / (12 * 2048)

_SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens bigint, cost double, ids binary,
    pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>
"""


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    offset: int


def balance_sequences(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> list[tuple[float, list[Piece]]]:
    """Pack documents of the given ``lengths`` into the fewest sequences, as ``(cost, pieces)`` pairs.

    If a document does not fit, it fills the sequence with the most free space and the remainder is requeued.
    """
    n_sequences = math.ceil(sum(lengths) / capacity)
    costs = [0.0] * n_sequences
    free_space = [capacity] * n_sequences
    pieces = [[] for _ in range(n_sequences)]
    queue = sorted((-length, doc_index, 0) for doc_index, length in enumerate(lengths))
    # Piece lengths never increase, so a sequence moves from the free-space heap to the cost heap once one fits.
    space_heap = [(-capacity, seq_index) for seq_index in range(n_sequences)]
    cost_heap = []
    while queue:
        neg_length, doc_index, start = heapq.heappop(queue)
        while space_heap and space_heap[0][0] <= neg_length:
            _, seq_index = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[seq_index], seq_index))
        _, seq_index = heapq.heappop(cost_heap or space_heap)
        length = min(-neg_length, free_space[seq_index])
        pieces[seq_index].append(
            Piece(doc_index, start, length, capacity - free_space[seq_index])
        )
        costs[seq_index] += length + attention_weight * length**2
        free_space[seq_index] -= length
        if free_space[seq_index]:
            heapq.heappush(space_heap, (-free_space[seq_index], seq_index))
        if length < -neg_length:
            heapq.heappush(queue, (neg_length + length, doc_index, start + length))
    return list(zip(costs, pieces))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(batch["text"].nbytes for batch in buffer) >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Encode each text, append ``end_id``, and return one row per packed sequence.

    ``ids`` holds ``capacity`` little-endian 32-bit integers: ``n_tokens`` token ids, padded with ``pad_id``.
    ``pieces`` maps each document slice to its ``offset`` in the sequence. ``sequence_id`` is unique,
    with the pool id in its upper 32 bits. A pool holds about ``pool_bytes`` of text and less than
    one sequence of padding.

    Null or empty text encodes to just ``end_id``, and long texts are split. Every row is packed, including
    duplicates and rows with a null ``doc_id``. Documents of equal length are ordered by id and text.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_sequences(pool: pa.Table) -> Iterator[dict]:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoded = get_encoder().encode(pool["text"].combine_chunks(), end_id)
        ids = encoded.values.to_numpy()
        doc_offsets = encoded.offsets.to_pylist()
        doc_ids = pool["doc_id"].to_pylist()
        lengths = encoded.value_lengths().to_pylist()
        for cost, pieces in balance_sequences(lengths, capacity, attention_weight):
            padded = np.full(capacity, pad_id, "<u4")
            piece_metadata = []
            for doc_index, start, length, offset in pieces:
                padded[offset : offset + length] = ids[
                    doc_offsets[doc_index] + start :
                ][:length]
                piece_metadata.append(
                    (doc_ids[doc_index], start, length, lengths[doc_index], offset)
                )
            n_tokens = sum(piece.length for piece in pieces)
            yield {
                "n_tokens": n_tokens,
                "cost": cost,
                "ids": padded.tobytes(),
                "pieces": piece_metadata,
            }

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_ids = iter(range(key[0].as_py() << 32, 2**63))
        # Only rows with duplicate id and text can skew a pool; oversized pools are packed in chunks.
        for pool in _coalesce_batches(batches, 4 * pool_bytes):
            rows = [
                {"sequence_id": next(sequence_ids), **sequence}
                for sequence in build_sequences(pool)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    corpus_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 1
    pool_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(corpus_bytes / pool_bytes))
    )
    return (
        limit_arrow_batch_size(docs)
        .select(document_id(), valid_utf8_text().alias("text"))
        .withColumn("pool", pool_id.cast("int"))
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with a CRC-32 checksum of its token ids."""
    piece_ids = F.substring(
        "ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int")
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
