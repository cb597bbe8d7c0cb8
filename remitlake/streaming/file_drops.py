"""Backfill from files that the legacy ERP system drops into a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from remitlake import tracing
from remitlake.operators.joins import union_all
from remitlake.schemas import STRING, TRANSACTION_FACT
from remitlake.sources.streams import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_checkpoint_location,
    run_batches,
)
from remitlake.sources.tables import BatchTable, resolve_target_folder

# Input columns, in CSV column order.
FILE_DROP_COLUMNS = (
    "transaction_sk",
    "transaction_id",
    "remit_reference",
    "amount_eur",
    "fx_rate",
    "tax_withheld_eur",
    "fraud_score",
    "kyc_verified",
    "ingestion_timestamp",
)

# Reader options for each format's landing subdirectory: RFC 4180 CSV and JSON Lines.
_FORMAT_OPTIONS = {
    "csv": {"header": True, "multiLine": True, "escape": '"'},
    "json": {"allowSingleQuotes": False},
}


def load_file_drops(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load each file under ``<source>/csv`` and ``<source>/json`` once into ``erp_transfers``.

    Records that do not match the schema or have no ``transaction_sk`` are written to
    ``erp_transfers_errors`` with their source file path.
    """
    target = resolve_target_folder(spark, target)
    schema = StructType(
        [
            *(TRANSACTION_FACT[name] for name in FILE_DROP_COLUMNS),
            StructField("misfit", STRING),
        ]
    )
    raw_df = union_all(
        pace.reader(spark, schema)
        .options(columnNameOfCorruptRecord="misfit", timeZone="UTC", **options)
        .load(f"{source}/{file_format}/*", format=file_format)
        .select("*", F.lit(file_format).alias("file_format"), "_metadata.file_path")
        for file_format, options in _FORMAT_OPTIONS.items()
    )
    raw_df = tracing.read("erp_files", raw_df)
    is_valid = F.col("misfit").isNull() & F.col("transaction_sk").isNotNull()

    def select_valid_records(df: DataFrame) -> DataFrame:
        # CSV cannot distinguish empty strings from nulls, so normalize JSON values to match.
        return (
            df.filter(is_valid)
            .select(FILE_DROP_COLUMNS[0], "file_format", *FILE_DROP_COLUMNS[1:])
            .withColumn("remit_reference", F.nullif("remit_reference", F.lit("")))
        )

    transfers_table = BatchTable(
        spark, target, "erp_transfers", select_valid_records(raw_df).schema
    )
    errors_table = BatchTable(spark, target, "erp_transfers_errors")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transfers_table.append(select_valid_records(batch_df), batch_id)
        raw_record = F.coalesce(
            "misfit", F.to_json(F.struct(*FILE_DROP_COLUMNS))
        ).alias("line")
        errors_table.append(
            batch_df.filter(~is_valid).select("file_path", "file_format", raw_record),
            batch_id,
        )

    run_batches(
        raw_df, write_batch, get_checkpoint_location(target, transfers_table.name), pace
    )
    return transfers_table.read()
