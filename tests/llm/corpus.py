"""Synthetic documents and reference implementations for testing the corpus operators."""

import hashlib
import random
import zlib
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from remitlake import definitions

# Column names that collide with the operators' own columns, plus one that requires quoting.
COLLIDING_COLUMNS = """chunk copies digest document fingerprint fold group_size ids kept key label licenses n_words
    offset place pool row Score shard start toxic words a.b`c""".split()

# Text fragments that trigger tokenizer edge cases.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　᠎.,;:!?'\"-_0éÉßİΣ×字😀́\x00",
    *"'s 'll n't <|endoftext|> <|startoftext|> <| word Word WORD 1234 ...".split(),
    *[" ", " ", " the", "\n\n", "  "],
]


def generate_prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo be du fa go"
) -> str:
    """Generate sentences of synthetic words. The output is deterministic for the given arguments."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    punctuated_words = [
        word + rng.choice(["."] + [","] + [""] * 10) for word in words[:-1]
    ]
    return " ".join([*punctuated_words, words[-1] + "."]).capitalize()


def generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(11)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (5, generate_prose(5, 60)),
    (5, generate_prose(5, 60)),
    (6, generate_prose(5, 60)),
    (7, generate_prose(7, 40)),
    (7, generate_prose(8, 40)),
    (None, generate_prose(5, 60)),
    (None, generate_prose(9, 50)),
    (None, generate_prose(9, 50)),
    (None, None),
    (-(2**63), "Ünï\xa0cödé 字😀 <|endoftext|>"),
    (2**63 - 1, "Ünï\xa0cödé 字😀 <|endoftext|>"),
    (10, generate_prose(10, 100_000)),
    (11, "x" * 30_000),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from ``(doc_id, text)`` rows, adding all ``COLLIDING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [F.lit("extra").alias(name) for name in COLLIDING_COLUMNS]
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .select("*", *extra_columns)
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, keeping duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


@cache
def library(tokenizer: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer)


@cache
def library_ids(tokenizer: str, text: str | None) -> list[int]:
    return library(tokenizer).encode(text or "", add_special_tokens=False).ids


def crc32(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def run_reference_sql_on_documents(lake: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query on a lake's documents table using DuckDB."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{lake}/documents.parquet"))
        return connection.sql(definitions.sql(query_name)).to_arrow_table()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
