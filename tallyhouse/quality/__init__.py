"""Data quality tests for built tables, and audits of raw data lost during transformation."""
