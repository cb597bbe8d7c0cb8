"""Byte-level BPE tokenization that encodes duplicate chunks only once per corpus.

1. Split each text with content-defined chunking. The rolling hash depends only on the preceding
   32 bytes, so a repeated passage produces the same chunks regardless of its offset.
2. Find duplicate chunks by hash and encode each of them once.
3. Build a draft encoding of each document from the token ids of its shared chunks and the gaps between them.
4. A chunk boundary may fall inside a word, so re-encode an expanding window around each boundary
   until the new token ids match the draft.

Texts are compressed and shuffled once; steps 2 and 3 reuse that shuffle.
"""

import json
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.batches import flatten_to_bytes, limit_arrow_batch_size
from remitlake.llm.columns import document_id, valid_utf8_text, expand_struct
from remitlake.llm.tokens import Encoder, broadcast_encoder
from remitlake.operators.joins import skew_lookup_join
from remitlake.session import stage_as_parquet

_TEXT_BATCH_BYTES = 2**20
_WINDOW_BYTES = 32
# Gear hash lookup table: each byte adds its random value while older values are shifted out.
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def chunk_bounds(
    data: np.ndarray, text_bounds: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return ``text_bounds`` merged with content-defined cut points about ``chunk_bytes`` apart."""
    hashes, width = _GEAR[data], 1
    while width < _WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    cut_points = np.flatnonzero(hashes[:-1] < 2**32 // chunk_bytes) + 1
    text_starts = text_bounds[np.searchsorted(text_bounds, cut_points, "right") - 1]
    is_char_boundary = data[cut_points] & 0xC0 != 0x80
    cut_points = cut_points[
        is_char_boundary & (cut_points - text_starts >= _WINDOW_BYTES)
    ]
    return np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= _WINDOW_BYTES], text_bounds
    )


def shared_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return ``chunk, key, begin, end`` for every occurrence of a duplicate chunk in ``key, text`` rows.

    ``chunk`` is a hash of the bytes from ``begin`` to ``end``.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, text_bounds = flatten_to_bytes(batch["text"])
            bounds = chunk_bounds(data, text_bounds, chunk_bytes)
            row_indices = np.searchsorted(text_bounds, bounds[:-1], "right") - 1
            view = memoryview(data)
            hashes = [
                xxhash.xxh3_64_intdigest(view[begin:end])
                for begin, end in pairwise(bounds.tolist())
            ]
            yield pa.record_batch(
                {
                    "chunk": np.array(hashes, np.uint64).view(np.int64),
                    "key": batch["key"].take(row_indices),
                    "begin": bounds[:-1] - text_bounds[row_indices],
                    "end": bounds[1:] - text_bounds[row_indices],
                }
            )

    chunks_df = stage_as_parquet(
        texts.mapInArrow(
            split_into_chunks, "chunk bigint, key bigint, begin bigint, end bigint"
        )
    )
    duplicates_df = chunks_df.groupBy("chunk").count().filter(F.col("count") > 1)
    return stage_as_parquet(
        skew_lookup_join(
            chunks_df, duplicates_df.select("chunk"), ["chunk"], "left_semi"
        )
    )


def repair_chunk_boundaries(
    encoder: Encoder, text: bytes, draft_ids: np.ndarray, boundaries: list[int]
) -> np.ndarray:
    """Return the correct token ids of ``text``, given ``draft_ids`` encoded in chunks split at ``boundaries``.

    Tokens never cross a word boundary, so words that no chunk boundary splits are already correct.
    """
    _, token_bounds = encoder.spell(draft_ids)
    word_bounds = encoder.word_bounds(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    segments, repaired_end = [], 0

    def slice_draft(begin: int, end: int) -> np.ndarray:
        return draft_ids[slice(*token_bounds.searchsorted([begin, end]))]

    for boundary, word_index in zip(
        boundaries, word_bounds.searchsorted(boundaries, "right") - 1
    ):
        begin, num_words = word_bounds[word_index], 2
        if boundary <= max(begin, repaired_end):
            continue
        while True:
            last_word_start, end = word_bounds[word_index : word_index + num_words + 1][
                -2:
            ]
            reencoded_ids = encoder.encode_text(text[begin:end].decode())
            draft_suffix = slice_draft(last_word_start, end).tolist()
            if end == len(text) or reencoded_ids[-len(draft_suffix) :] == draft_suffix:
                break
            num_words *= 2
        segments += [
            slice_draft(repaired_end, begin),
            np.array(reencoded_ids, np.int32),
        ]
        repaired_end = end
    return np.concatenate([*segments, slice_draft(repaired_end, len(text))])


def _split_into_spans(
    encoder: Encoder, text: bytes, chunks: list[dict]
) -> list[tuple[int, int, np.ndarray | None]]:
    """Split ``text`` into ``(begin, end, ids)`` spans, where ``ids`` is None for gaps between shared chunks."""
    spans, offset = [], 0
    for chunk in sorted(chunks, key=lambda chunk: chunk["begin"]):
        begin = chunk["begin"]
        ids = np.frombuffer(chunk["ids"], encoder.id_type)
        decoded = encoder.spell(ids)[0].tobytes()
        # Hashes can collide, so reuse the ids only if they decode to the text at this offset.
        if decoded and begin >= offset and text.startswith(decoded, begin):
            spans += [(offset, begin, None), (begin, begin + len(decoded), ids)]
            offset = begin + len(decoded)
    return [*spans, (offset, len(text), None)]


def _assembled(
    encoder: Encoder, texts: list[bytes], chunks: list[list[dict] | None]
) -> Iterator[np.ndarray]:
    text_spans = [
        (text, _split_into_spans(encoder, text, doc_chunks or []))
        for text, doc_chunks in zip(texts, chunks)
    ]
    gaps = [
        text[begin:end]
        for text, spans in text_spans
        for begin, end, ids in spans
        if ids is None
    ]
    gap_ids = iter(encoder.encode(pa.array(gaps, pa.large_binary())).to_numpy(False))
    for text, spans in text_spans:
        draft_ids = np.concatenate(
            [next(gap_ids) if ids is None else ids for *_, ids in spans]
        ).astype(np.int32)
        boundaries = [begin for begin, end, _ in spans if 0 < begin < end]
        yield (
            repair_chunk_boundaries(encoder, text, draft_ids, boundaries)
            if boundaries
            else draft_ids
        )


def _compress_text(text: Column) -> Column:
    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return pa.array(
            [compressor.compress(text) for text in texts.to_pylist()], pa.binary()
        )

    return compress(text.cast("binary"))


def _decompress_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batch slices with their decompressed texts, ending each once it reaches ``_TEXT_BATCH_BYTES``."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        texts, buffered_bytes = [], 0
        for rows_read, text in enumerate(batch["text"].to_pylist(), start=1):
            texts.append(decompressor.decompress(text))
            buffered_bytes += len(texts[-1])
            if buffered_bytes >= _TEXT_BATCH_BYTES or rows_read == len(batch):
                yield batch[rows_read - len(texts) : rows_read], texts
                texts, buffered_bytes = [], 0


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first row for each ``key``. The input must be sorted by ``key``."""
    previous_key = None
    for batch in batches:
        keys = batch["key"].to_numpy()
        yield batch.filter(np.r_[keys[0] != previous_key, keys[1:] != keys[:-1]])
        previous_key = keys[-1]


def _require_byte_level(tokenizer_path: str) -> None:
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    is_byte_level = pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
    if not is_byte_level or config["normalizer"] or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            f"{tokenizer_path} is not a byte-level BPE that leaves texts unchanged"
        )


def _decode_ids(encoder: Encoder, ids: pa.Array) -> pa.Array:
    data, token_bounds = encoder.spell(ids.flatten().fill_null(-1).to_numpy())
    bounds = token_bounds[np.r_[0, np.cumsum(ids.value_lengths().fill_null(0))]]
    texts = [
        str(data[begin:end], "utf-8", "replace") for begin, end in pairwise(bounds)
    ]
    return pa.array(texts, pa.string())


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    chunk_bytes: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id, ids`` for each row, matching the tokenizers library without special tokens.

    Null or empty text produces an empty list. Duplicate rows and rows with a null ``doc_id`` are all encoded.
    If ``round_trip`` is set, the same task also adds the ``text`` that :func:`decode_documents` would return.
    """
    _require_byte_level(tokenizer_path)
    get_encoder = broadcast_encoder(docs_df.sparkSession, tokenizer_path)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Deduplicate first: otherwise every copy of a row would emit the same chunks and fan out the join.
        for batch, texts in _decompress_batches(_deduplicate_sorted_batches(batches)):
            text_spans = zip(texts, batch["spans"].to_pylist())
            raw_chunks = [
                text[span["begin"] : span["end"]]
                for text, spans in text_spans
                for span in spans
            ]
            # On a key collision, a span belongs to another text and may split a UTF-8 character.
            chunks = pa.array(
                [chunk.decode(errors="ignore") for chunk in raw_chunks],
                pa.large_string(),
            )
            token_ids = get_encoder().encode(chunks).to_numpy(False)
            packed_ids = [
                ids.astype(get_encoder().id_type).tobytes() for ids in token_ids
            ]
            yield pa.record_batch(
                {"chunk": batch["spans"].flatten().field("chunk"), "ids": packed_ids}
            )

    def assemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in _decompress_batches(batches):
            ids = _assembled(get_encoder(), texts, batch["chunks"].to_pylist())
            result = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))}
            )
            yield (
                result.append_column("text", _decode_ids(get_encoder(), result["ids"]))
                if round_trip
                else result
            )

    texts_df = (
        limit_arrow_batch_size(docs_df)
        .select(document_id(), valid_utf8_text().alias("text"))
        .withColumn("key", F.xxhash64("doc_id", "text"))
    )
    occurrences_df = shared_chunks(texts_df.select("key", "text"), chunk_bytes)
    # Use a sort-merge join: a broadcast join would compress and encode in one task, requiring two Python workers.
    compressed_df = texts_df.withColumn("text", _compress_text(F.col("text"))).hint(
        "merge"
    )
    first_spans_df = (
        occurrences_df.groupBy("chunk")
        .agg(F.min(F.struct("key", "begin", "end")).alias("first"))
        .groupBy(F.col("first.key").alias("key"))
        .agg(
            F.collect_list(F.struct("chunk", "first.begin", "first.end")).alias("spans")
        )
    )
    encoded_df = compressed_df.join(first_spans_df, "key").mapInArrow(
        encode_chunks, "chunk bigint, ids binary"
    )
    doc_chunks_df = (
        occurrences_df.select("chunk", "key", "begin")
        .distinct()
        .join(encoded_df, "chunk")
        .groupBy("key")
        .agg(F.collect_list(F.struct("begin", "ids")).alias("chunks"))
    )
    schema = "doc_id bigint, ids array<int>" + ", text string" * round_trip
    return compressed_df.join(doc_chunks_df, "key", "left").mapInArrow(
        assemble_documents, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``, including special tokens.

    As in the tokenizers library, unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD.
    Null ids are also skipped, and a null list decodes to an empty string.
    """
    _require_byte_level(tokenizer_path)
    get_encoder = broadcast_encoder(encoded_df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_ids(get_encoder(), ids)

    return expand_struct(
        limit_arrow_batch_size(encoded_df), F.struct(decode("ids").alias("text"))
    )
