"""Ingestion safeguards: delivery audits, strict validation and header-based column mapping."""
