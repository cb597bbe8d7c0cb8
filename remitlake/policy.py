"""Business rules shared across jobs. Each is the default value of a job parameter."""

from decimal import Decimal

# Countries served and identity documents accepted at onboarding.
COUNTRIES = ("IE", "BR")
IDENTIFIER_TYPES = ("CPF", "PPS", "PASSPORT")

# Fraud rules: score thresholds, hourly transfer limit, and large-amount threshold.
ALERT_SCORE = 0.8
HIGH_SCORE = 0.9
CRITICAL_SCORE = 0.95
VELOCITY_LIMIT = 10
LARGE_AMOUNT_EUR = 10_000

# Maximum difference between amounts that is attributable to rounding.
CENT = Decimal("0.01")
ROUNDING_TOLERANCE = CENT

# Service-level and quality targets.
LATENCY_TARGET_MS = 1_000
COMPLETENESS_TARGET = 0.98
VALIDITY_TARGET = 0.995
AUC_TARGET = 0.85
