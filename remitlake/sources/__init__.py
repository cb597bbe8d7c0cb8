"""Table readers and writers, and message parsers for the three source systems."""
