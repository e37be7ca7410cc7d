"""Operators that prepare text for training language models.

Operators take DataFrames with the schemas in `tables.py`. Extra columns are ignored or passed
through unchanged, regardless of name. Most operators scan their input more than once, so it should
be materialized or cheap to recompute. The rest of the library does not depend on this package.
"""
