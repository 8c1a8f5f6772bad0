"""Parse CSV exports into typed transactions.

Each file is held in a single row, so file-level properties (header, readability and date format)
are resolved within that row. Any mix of layouts is therefore read in one pass, without a
shuffle.
"""
