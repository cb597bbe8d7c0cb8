"""Explicit schemas for the lake's tables, which avoid schema inference from Parquet footers on read."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
FX_RATE = DecimalType(10, 6)
TAX_RATE = DecimalType(5, 4)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRANSACTION_FACT = build_struct(
    transaction_sk=BIGINT,
    customer_sk=BIGINT,
    date_sk=BIGINT,
    tax_period_sk=BIGINT,
    residency_sk=BIGINT,
    transaction_id=STRING,
    remit_reference=STRING,
    amount_eur=MONEY,
    amount_brl=MONEY,
    fx_rate=FX_RATE,
    tax_withheld_eur=MONEY,
    tax_withheld_brl=MONEY,
    expected_tax_rate=TAX_RATE,
    fraud_score=DOUBLE,
    fraud_flag=BOOLEAN,
    fraud_reason=STRING,
    processing_latency_ms=BIGINT,
    transaction_type=STRING,
    channel=STRING,
    origin_country=STRING,
    destination_country=STRING,
    compliance_status=STRING,
    kyc_verified=BOOLEAN,
    pci_compliant=BOOLEAN,
    ingestion_timestamp=TIMESTAMP,
    last_updated_timestamp=TIMESTAMP,
    data_quality_score=DOUBLE,
    source_system=STRING,
)

CUSTOMER_DIM = build_struct(
    customer_sk=BIGINT,
    customer_id=STRING,
    cpf_token=STRING,
    pps_token=STRING,
    residency_cd=STRING,
    current_residency_cd=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)

KYC_PROFILES = build_struct(
    customer_id=STRING,
    identifiers=ArrayType(build_struct(type=STRING, value_token=STRING)),
    residency=ArrayType(build_struct(country=STRING, startDate=STRING)),
    onboarding_date=STRING,
    kyc_status=STRING,
    verification_level=STRING,
    ingestion_timestamp=TIMESTAMP,
    dq_completeness_score=DOUBLE,
    source_system=STRING,
    pipeline_version=STRING,
    channel=STRING,
    publish_time=TIMESTAMP,
)

TREATY_CLAIMS = build_struct(
    claim_id=BIGINT,
    customer_id=STRING,
    filed_at=TIMESTAMP,
    tax_year=INT,
    country_cd=STRING,
    claimed_eur=MONEY,
    cpf=STRING,
    pps=STRING,
    email=STRING,
    statement=STRING,
)

TABLES = {
    "transaction_fact": TRANSACTION_FACT,
    "customer_dim": CUSTOMER_DIM,
    "taxrate_dim": build_struct(
        tax_period_sk=BIGINT, country_cd=STRING, rate_pct=TAX_RATE, effective_date=DATE
    ),
    "date_dim": build_struct(
        date_sk=BIGINT, calendar_date=DATE, fiscal_year_ie=INT, quarter=INT
    ),
    "kyc_messages": build_struct(
        message_id=BIGINT, publish_time=TIMESTAMP, channel=STRING, payload=BinaryType()
    ),
    "kyc_profiles": KYC_PROFILES,
    "remit_messages": build_struct(
        message_id=BIGINT, arrived_at=TIMESTAMP, content_type=STRING, payload=STRING
    ),
    "regulatory_feeds": build_struct(
        feed_id=BIGINT, received_at=TIMESTAMP, content_type=STRING, body=STRING
    ),
    "fraud_reviews": build_struct(
        review_id=BIGINT,
        transaction_sk=BIGINT,
        reviewed_at=TIMESTAMP,
        verdict=STRING,
        note=STRING,
    ),
    "treaty_claims": TREATY_CLAIMS,
    "erasure_requests": build_struct(
        request_id=BIGINT, requested_at=TIMESTAMP, id_type=STRING, id_token=STRING
    ),
    "corridor_fees": build_struct(
        fee_id=BIGINT,
        origin_country=STRING,
        destination_country=STRING,
        effective_from=TIMESTAMP,
        base_fee_bps=INT,
        max_fee_bps=INT,
    ),
    "fraud_losses": build_struct(
        loss_id=BIGINT, transaction_sk=BIGINT, booked_at=TIMESTAMP, loss_eur=MONEY
    ),
    "access_grants": build_struct(
        grant_id=BIGINT,
        viewer=STRING,
        residency_cd=STRING,
        channel=STRING,
        expires_at=TIMESTAMP,
    ),
}
