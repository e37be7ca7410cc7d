"""Data sources and sinks: tables, monthly files, landing directories and scratch storage."""
