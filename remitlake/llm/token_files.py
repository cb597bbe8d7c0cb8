"""Store token ids in ORC files, for trainers that read stripes in parallel or look up documents by id.

An output directory contains ``shards``, ORC files in ascending ``doc_id`` order, and ``manifest``, with
one row per shard. The manifest is written last, so its presence marks the directory as complete.

ORC stores the ids of a stripe as one run-length encoded integer stream. Min/max statistics and a
Bloom filter on ``doc_id`` let readers skip row groups through predicate pushdown.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.llm.batches import limit_arrow_batch_size
from remitlake.llm.columns import document_id, valid_utf8_text
from remitlake.llm.tokens import broadcast_encoder

# ``offset`` is the number of tokens that precede a document within its shard.
_SHARD_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    *,
    end_id: int,
    stripe_bytes: int = 32 * 2**20,
    index_stride: int = 1_000,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to ``output_dir``.

    The directory must not already contain token files. A null or empty text yields only ``end_id``.
    Every row is written, including duplicates. Rows with the same ``doc_id`` are ordered by text hash,
    and null ids sort last. There is one shard per shuffle partition and one row index entry per
    ``index_stride`` documents (minimum 1,000).
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            ids = get_encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": pc.add(ids.offsets[:-1].cast(pa.int64()), tokens_written),
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids": ids,
                }
            )
            tokens_written += len(ids.values)

    # Sort before tokenizing: a range shuffle computes its input twice, and text is smaller than ids.
    sort_order = [F.asc_nulls_last("doc_id"), F.col("text_hash")]
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.rows.between.memory.checks": 1_000,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    (
        limit_arrow_batch_size(docs)
        .select(
            document_id(),
            valid_utf8_text().alias("text"),
            F.xxhash64("text").alias("text_hash"),
        )
        .orderBy(*sort_order)
        .select("doc_id", F.spark_partition_id().alias("shard"), "text")
        .mapInArrow(encode_shard, _SHARD_SCHEMA)
        .write.options(**orc_options)
        .orc(f"{output_dir}/shards")
    )
    (
        _read_shards(spark, output_dir)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .withColumn(
            "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        )
        .write.orc(f"{output_dir}/manifest")
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files as ``doc_id, start, n_tokens, ids``, where ``start`` is the global token offset.

    Tasks read whole stripes, and filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    # Small enough to broadcast: 12 bytes per partition of the shuffle that wrote the files.
    shard_offsets = F.broadcast(
        spark.read.orc(f"{input_dir}/manifest").select("shard", "start")
    )
    return (
        _read_shards(spark, input_dir)
        .join(shard_offsets, "shard")
        .select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )
    )


def _read_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{input_dir}/shards")
