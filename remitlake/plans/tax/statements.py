"""Yearly tax statements for customers who are taxed in two countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.measures import money_sum
from remitlake.sources import star
from remitlake.sources.tables import Table, read_table, resolve_target_folder

# Maps each statement total to the fact column it sums.
TRANSFER_TOTALS = {
    "amount_eur": "amount_eur",
    "amount_brl": "amount_brl",
    "withheld_eur": "tax_withheld_eur",
    "withheld_brl": "tax_withheld_brl",
}


def fiscal_statements(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each customer's transfers, tax withheld and relief claimed, by country and tax year.

    Replayed transfers are deduplicated. Each run overwrites the ``fiscal_statements`` table.
    """
    statement_key = ["customer_id", "tax_year", "country_cd"]
    amount_columns = TRANSFER_TOTALS.values()
    transfers = (
        star.deduplicate_transactions(
            star.read_facts(spark, source), "customer_sk", "date_sk", *amount_columns
        )
        .join(read_table(spark, source, "date_dim"), "date_sk")
        .join(star.read_customers(spark, source).rows, "customer_sk")
        .withColumnsRenamed(
            {"fiscal_year_ie": "tax_year", "residency_cd": "country_cd"}
        )
        .select(*statement_key, *amount_columns)
    )
    claims = read_table(spark, source, "treaty_claims").select(
        *statement_key, "claim_id", "claimed_eur"
    )
    statements = (
        transfers.unionByName(claims, allowMissingColumns=True)
        .dropna(subset=["tax_year", "country_cd"])
        .groupBy(statement_key)
        .agg(
            F.count_if(F.col("claim_id").isNull()).alias("transfers"),
            *[
                money_sum(column).alias(total_name)
                for total_name, column in TRANSFER_TOTALS.items()
            ],
            F.count("claim_id").alias("claims"),
            money_sum("claimed_eur").alias("claimed_eur"),
        )
    )
    # Partition by a copy of the country column, because an empty partition value reads back as null.
    partition_columns = ["filed_in", "tax_year"]
    table = Table(
        spark,
        resolve_target_folder(spark, target),
        "fiscal_statements",
        partition_by=partition_columns,
    )
    table.replace(
        statements.withColumn("filed_in", F.col("country_cd")).hint(
            "rebalance", *partition_columns
        )
    )
    return table.read().drop("filed_in")
