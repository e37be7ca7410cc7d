"""Handle duplicates, corrections and late-arriving data in stored readings and reports."""
