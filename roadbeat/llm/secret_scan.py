"""Secret detection in plain text and in nested URL, Unicode, base64 and compressed encodings.

The raw text is scanned first, followed by every layer that can be decoded from it. A match in a
decoded layer is reported at its source span in the original text. The scan is a single pass with
no shuffle.

Edge cases: a null text is treated as empty. Every row is scanned and returned regardless of its id.
Spans of different kinds may overlap. Malformed encodings are decoded as far as possible. A segment
that exceeds the decode budget is reported in full with kind `opaque`, so that unscanned content is
always flagged.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.unwrapping import MAYBE_ENCODED_PATTERN, decode_layers

# Maximum number of decoded characters per encoded segment, summed over all its layers.
DECODE_BUDGET = 1 << 23

OPAQUE = "opaque"

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "encodings": pa.list_(pa.string()),
}


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports matches of `pattern` whose `group` has at least `min_length` characters.

    Matches are leftmost and non-overlapping, and the reported span covers the whole match. The
    pattern must be valid in both Python and RE2.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)


def secret_spans(
    text: Column | str, rules: Sequence[SecretRule] = RULES, budget: int = DECODE_BUDGET
) -> Column:
    """Return an array column of the secrets in `text`, sorted by start offset, then rule order.

    Each span has a `kind`, a `start` and an `end` (code points, end exclusive), and the `encodings`
    applied to it, outermost first. `encodings` is empty for a plaintext secret.
    """
    prefilter_pattern = "|".join(
        [*(rule.pattern for rule in rules), MAYBE_ENCODED_PATTERN]
    )

    def scan(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, prefilter_pattern).fill_null(False)
        ):
            spans[row_idx] = _scan_layers(texts[row_idx].as_py(), rules, budget)
        return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

    span_ddl = "struct<kind: string, start: int, end: int, encodings: array<string>>"
    return F.arrow_udf(scan, f"array<{span_ddl}>")(text)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, budget: int = DECODE_BUDGET
) -> DataFrame:
    """Return `doc_id` and `secrets` for each row. See `secret_spans` for the span format."""
    return docs.select("doc_id", secret_spans("text", rules, budget).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    rules: Sequence[SecretRule] = RULES,
    budget: int = DECODE_BUDGET,
) -> DataFrame:
    """Replace each secret in the `text` column with `mask`, merging overlapping spans."""
    text = F.col("row.text")

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        masked_text = F.when(
            span["start"] >= acc["end"], F.concat(acc["text"], gap_text, F.lit(mask))
        )
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            masked_text.otherwise(acc["text"]).alias("text"), end.alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], text.substr(acc["end"] + 1, F.length(text)))

    redacted = F.aggregate(
        "secrets", F.expr("struct('' AS text, 0 AS end)"), redact_span, append_remainder
    )
    scanned_docs = docs.select(
        F.struct("*").alias("row"), secret_spans("text", rules, budget).alias("secrets")
    )
    return scanned_docs.select(
        F.inline(F.array(F.col("row").withField("text", redacted)))
    )


def _match_rules(
    text: str, rules: Sequence[SecretRule]
) -> Iterator[tuple[int, int, int]]:
    for rule_idx, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if len(match[rule.group]) >= rule.min_length:
                yield rule_idx, *match.span()


def _scan_layers(text: str, rules: Sequence[SecretRule], budget: int) -> list[tuple]:
    findings = {
        (start, rule_idx, end): () for rule_idx, start, end in _match_rules(text, rules)
    }
    for layer, within_budget in decode_layers(text, budget):
        spans = (
            _match_rules(layer.text, rules)
            if within_budget
            else [(len(rules), 0, len(layer.text))]
        )
        for rule_idx, *span in spans:
            start, end = layer.origin(*span)
            findings.setdefault((start, rule_idx, end), layer.encodings)
    kinds = [*(rule.kind for rule in rules), OPAQUE]
    return [
        (kinds[rule_idx], start, end, list(encodings))
        for (start, rule_idx, end), encodings in sorted(findings.items())
    ]
