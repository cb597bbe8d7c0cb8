"""Data protection: masking, access control, erasure, retention and records of processing."""
