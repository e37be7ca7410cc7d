"""Core pipeline: ingest the monthly files, enrich the readings, publish the reports."""
