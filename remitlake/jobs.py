"""Registry of all reports and jobs by name, used by the CLI and schedulers."""

from remitlake.plans.fraud import (
    alerts,
    concentration,
    identity,
    investigation,
    pricing,
    rates,
    weekends,
)
from remitlake.plans.model import features, logistic, monitoring, selection
from remitlake.plans.privacy import (
    access,
    audit,
    hard_delete,
    lifecycle,
    lineage,
    masking,
    synthetic,
)
from remitlake.plans.quality import completeness, integrity, iso20022, rules
from remitlake.plans.service import latency, uptime
from remitlake.plans.tax import leakage, residency, statements
from remitlake.plans.warehouse import (
    customers,
    daily,
    dates,
    facts,
    rollup,
    tax_rates,
    zones,
)
from remitlake.streaming import (
    dashboards,
    file_drops,
    kyc,
    late_events,
    reviews,
    transfers,
    velocity,
)

JOBS = {
    job.__name__: job
    for job in (
        alerts.high_risk_transactions,
        alerts.customer_velocity_history,
        concentration.top_fraud_customers,
        concentration.fraud_pareto,
        concentration.alert_concentration,
        identity.linked_identity_clusters,
        identity.fraud_link_distance,
        investigation.customer_fraud_history,
        investigation.residency_red_flags,
        investigation.fraud_around_residency_moves,
        pricing.corridor_risk_pricing,
        rates.fraud_rate_by_corridor,
        rates.daily_fraud_rate_by_country,
        rates.fraud_rate_by_residency_hour,
        rates.fraud_rate_kpi,
        rates.active_customers_rolling,
        weekends.weekend_spikes,
        weekends.weekend_laundering_suspects,
        features.fraud_model_features,
        features.fraud_features_point_in_time,
        logistic.fraud_model_train,
        logistic.fraud_model_evaluate,
        logistic.fraud_model_batch_score,
        logistic.fraud_model_monthly_retrain,
        monitoring.fraud_score_monitor,
        monitoring.fraud_threshold_curve,
        monitoring.fraud_feature_drift,
        selection.fraud_model_selection,
        access.row_level_view,
        access.access_review,
        audit.processing_audit_trail,
        lifecycle.subject_erasure,
        lifecycle.retention_purge,
        hard_delete.lake_hard_delete,
        lineage.lineage_graph,
        masking.pii_tokenize,
        masking.pii_encrypt_columns,
        masking.pii_scan,
        masking.pii_redact,
        masking.pseudonymized_export,
        synthetic.synthetic_test_transfers,
        completeness.dq_column_profile,
        completeness.kyc_completeness_report,
        integrity.dq_orphan_keys,
        integrity.dq_duplicate_transactions,
        integrity.dq_currency_consistency,
        integrity.customer_dim_integrity,
        integrity.fact_customer_rekey,
        integrity.remit_fact_reconciliation,
        iso20022.kyc_iso20022_conformance,
        rules.dq_expectation_report,
        rules.dq_quarantine_split,
        rules.dq_completeness_daily,
        rules.dq_daily_gates,
        latency.sla_latency_daily,
        latency.p99_latency_today,
        latency.kyc_latency_sla,
        latency.latency_quantile_rollup,
        uptime.data_freshness,
        uptime.ingest_availability,
        leakage.tax_leakage_quarterly,
        leakage.tax_leakage_kpi,
        leakage.tax_under_withholding,
        leakage.tax_rate_restatement,
        residency.residency_periods_rebuild,
        residency.residency_days_by_year,
        residency.residency_moves_vs_claims,
        statements.fiscal_statements,
        customers.customer_dim_scd2_merge,
        customers.customer_key_assign,
        customers.kyc_current_profiles,
        dates.date_dim_extend,
        facts.transaction_fact_create,
        facts.transaction_fact_load,
        rollup.daily_rollup_refresh,
        tax_rates.regulatory_feed_parse,
        tax_rates.regulatory_rate_sync,
        zones.raw_zone_landing,
        zones.zone_promotion_run,
        daily.warehouse_daily_run,
        dashboards.fraud_rate_stream,
        dashboards.sla_latency_stream,
        dashboards.client_growth_stream,
        file_drops.load_file_drops,
        kyc.kyc_ingest_stream,
        kyc.kyc_dead_letters,
        late_events.late_event_stream,
        transfers.remit_ingest_stream,
        transfers.remit_dead_letters,
        transfers.transfer_enrichment_stream,
        reviews.review_backlog_stream,
        transfers.high_risk_alert_stream,
        transfers.fraud_model_stream_score,
        velocity.velocity_stream,
    )
}
