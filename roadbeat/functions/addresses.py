"""Extract addresses from geocoder responses and normalize them for matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_MARKS_AND_WHITESPACE_PATTERN = r"[\p{M}\p{Z}\t-\r\x{85}]+"


def first_address(results: str = "results") -> Column:
    """Return the address of the first (most precise) geocoder result, or null if there is none."""
    return F.expr(f"get({results}.formatted_address, 0)")


def normalize_text(text: str) -> Column:
    """Lowercase a string, remove accents and whitespace, and map the dotless i to ASCII i.

    Uses an Arrow UDF because Spark has no built-in Unicode normalization.
    """
    return F.arrow_udf(_normalize_text_batch, StringType())(text)


def _normalize_text_batch(texts: pa.Array) -> pa.Array:
    decomposed = pc.utf8_normalize(texts, "NFD")
    stripped = pc.replace_substring_regex(decomposed, _MARKS_AND_WHITESPACE_PATTERN, "")
    return pc.replace_substring(pc.utf8_lower(stripped), "ı", "i")
