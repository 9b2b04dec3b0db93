"""Readers for raw inputs: ingested logs, captured responses, the plan sheet and legacy files."""
