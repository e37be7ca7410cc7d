"""Data quality: profiling, validation and repair of readings."""
