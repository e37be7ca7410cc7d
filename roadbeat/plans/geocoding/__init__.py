"""Reverse geocoding, storage and parsing of site addresses."""
