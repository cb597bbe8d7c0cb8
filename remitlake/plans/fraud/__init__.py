"""Fraud dashboards, review lists and investigations."""
