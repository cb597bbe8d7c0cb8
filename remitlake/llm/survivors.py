"""Apply deduplication decisions to documents while shuffling as few of them as possible."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.llm.batches import limit_arrow_batch_size
from remitlake.llm.columns import document_id, named, text_digest
from remitlake.session import stage_as_parquet

# Bloom filter size in 64-bit words: 16 MiB, regardless of the number of entries.
SIEVE_WORDS = 2**21


def might_contain_doc_id(doc_ids: DataFrame) -> Column:
    """Return a single-hash Bloom filter predicate that is true for every ``doc_id`` in ``doc_ids``.

    False positives are rare until there are many millions of ids. Applied before an exact join,
    the filter keeps most non-matching documents out of the shuffle.
    """
    bit_index = F.pmod(F.xxhash64(document_id()), F.lit(64 * SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    words = (
        doc_ids.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitset = np.zeros(SIEVE_WORDS, np.int64)
    bitset[words[0].to_numpy()] = words[1].to_numpy()
    broadcast_bitset = doc_ids.sparkSession.sparkContext.broadcast(bitset)

    @F.arrow_udf("boolean")
    def is_bit_set(bit_indices: pa.Array) -> pa.Array:
        word_index, shift = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array(broadcast_bitset.value[word_index] >> shift & 1 == 1)

    return is_bit_set(bit_index)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that are marked as kept in ``decisions``.

    ``decisions`` holds ``doc_id, text_sha256, kept`` for each document. Among rows with the same id
    and text, at most one is kept: the first when ordered by the row cast to a string.
    """
    keys_with_drops = stage_as_parquet(
        decisions.groupBy(
            F.struct("doc_id", F.unhex("text_sha256").alias("digest")).alias("key")
        )
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
    )
    is_candidate = might_contain_doc_id(keys_with_drops.select("key.doc_id"))
    dedup_window = Window.partitionBy("key").orderBy(F.col("document").cast("string"))
    kept_candidates = (
        limit_arrow_batch_size(docs)
        .filter(is_candidate)
        .select(
            F.struct(document_id(), text_digest().alias("digest")).alias("key"),
            F.struct(*map(named, docs.columns)).alias("document"),
        )
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
        .join(keys_with_drops.filter(~F.col("one_stays")), "key", "left_anti")
        .select("document.*")
    )
    return docs.filter(~is_candidate).union(kept_candidates)
