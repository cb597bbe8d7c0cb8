"""Tax leakage, fiscal statements and tax residency."""
