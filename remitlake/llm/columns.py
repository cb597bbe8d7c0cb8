"""Column expressions shared by all corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty(name))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the ``text`` column."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if lambdas reference it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns of the same name.

    Using a generator prevents Spark from duplicating the expensive expression in downstream filters.
    """
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *[named(name) for name in df.columns if name.lower() not in field_names], fields
    )
