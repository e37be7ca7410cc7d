"""Layer-by-layer decoding of nested encodings, with offsets mapped back to the source text."""

import base64
import bz2
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Prefilter that matches anything potentially encoded, so most texts skip decoding (RE2 syntax).
MAYBE_ENCODED_PATTERN = (
    r"%[0-9A-Fa-f]{2}|\\[uUx/]|&#|[A-Za-z0-9+/_-]{22}"
    r"|[\x{AD}\x{200B}-\x{200D}\x{2060}\x{FEFF}\x{FF01}-\x{FF5E}]"
)

_PERCENT_ESCAPE_PATTERN = re.compile("%([0-9A-Fa-f]{2})")
_UNICODE_ESCAPE_PATTERN = re.compile(
    r"\\u(?P<u>[0-9A-Fa-f]{4})|\\U(?P<U>[0-9A-Fa-f]{8})|\\x(?P<x>[0-9A-Fa-f]{2})|\\(?P<slash>/)"
    r"|&#[xX](?P<hex>[0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
    r"|(?P<wide>[\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}])"
    r"|(?P<invisible>[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
    r"\N{ZERO WIDTH NO-BREAK SPACE}])"
)
# 22 characters encode 16 bytes, the shortest secret. MIME and PEM wrap lines at 76 and 64.
_BASE64_PATTERN = re.compile(
    r"(?:(?:[A-Za-z0-9+/]{76}|[A-Za-z0-9+/]{64})\r?\n)++[A-Za-z0-9+/]*|[A-Za-z0-9+/_-]{22,}"
)
_URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/", "\r\n")
_PRINTABLE_RUN_PATTERN = re.compile(rb"[\t\n\r -~]{16}|(?:[\t\n\r -~]\x00){16}")

# Keyed by the magic bytes of gzip, zlib, bzip2 and xz streams.
_DECOMPRESSORS = {
    (b"\x1f\x8b",): lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"): zlib.decompressobj,
    (b"BZh",): bz2.BZ2Decompressor,
    (b"\xfd7zXZ\x00",): lambda: lzma.LZMADecompressor(memlimit=1 << 27),
}


class DecodedLayer(NamedTuple):
    """Decoded text with its `encodings` and each character's source span in the document."""

    text: str
    encodings: tuple[str, ...]
    starts: np.ndarray
    ends: np.ndarray

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Return the span of the original document that `text[start:end]` was decoded from."""
        return int(self.starts[start]), int(self.ends[end - 1])


def decode_layers(text: str, budget: int) -> Iterator[tuple[DecodedLayer, bool]]:
    """Yield each decoded layer of `text`, outermost first, and whether it fit within the budget.

    Decoding stops when no new layers are found. A layer already seen at the same source span, such
    as one from a self-containing archive, is skipped. To guard against decompression bombs, each
    encoded segment may expand to at most `budget` characters.
    """
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    seen = set()
    for outermost in _decode_one_level(
        DecodedLayer(text, (), offsets[:-1], offsets[1:]), budget
    ):
        remaining_budget = budget
        queue = deque([outermost])
        while queue:
            layer = queue.popleft()
            layer_key = (hash(layer.text), layer.origin(0, len(layer.text)))
            if layer_key in seen:
                continue
            seen.add(layer_key)
            remaining_budget -= len(layer.text)
            if remaining_budget < 0:
                yield outermost, False
                break
            yield layer, True
            queue.extend(_decode_one_level(layer, remaining_budget))


def _decode_one_level(layer: DecodedLayer, budget: int) -> Iterator[DecodedLayer]:
    yield from _unescape(
        layer, "url", _PERCENT_ESCAPE_PATTERN, lambda escape: chr(int(escape[1], 16))
    )
    yield from _unescape(layer, "unicode", _UNICODE_ESCAPE_PATTERN, _decode_escape)
    for match in _BASE64_PATTERN.finditer(layer.text):
        yield from _decode_base64(layer, match, budget)


def _decode_escape(escape: re.Match) -> str:
    kind = escape.lastgroup
    if kind in ("slash", "wide", "invisible"):
        return (
            "" if kind == "invisible" else unicodedata.normalize("NFKC", escape[kind])
        )
    return chr(min(int(escape[kind], 10 if kind == "decimal" else 16), 0x10FFFF))


def _unescape(
    layer: DecodedLayer,
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[re.Match], str],
) -> Iterator[DecodedLayer]:
    """Decode and yield each whole line with escapes, since a secret may be only partly escaped."""
    end = 0
    while first_match := pattern.search(layer.text, end):
        start = layer.text.rfind("\n", 0, first_match.start()) + 1
        end = layer.text.find("\n", first_match.end()) % (len(layer.text) + 1)
        line = layer.text[start:end]
        ends = layer.ends[start:end].copy()
        keep_mask = np.ones(len(line), bool)
        for escape in pattern.finditer(line):
            keep_mask[escape.start() + len(decode(escape)) : escape.end()] = False
            ends[escape.start()] = ends[escape.end() - 1]
        if text := pattern.sub(decode, line):
            starts = layer.starts[start:end][keep_mask]
            yield DecodedLayer(
                text, (*layer.encodings, encoding), starts, ends[keep_mask]
            )


def _decode_base64(
    layer: DecodedLayer, match: re.Match, budget: int
) -> Iterator[DecodedLayer]:
    """Decode a base64 match at all four alignments, since it may be prefixed by a word or path."""
    encoded = match[0].translate(_URL_SAFE_TO_STANDARD)
    positions = match.start() + np.flatnonzero(
        np.frombuffer(match[0].encode(), np.uint8) > ord(" ")
    )
    for alignment in range(4):
        num_bytes = (len(encoded) - alignment) * 3 // 4
        data = base64.b64decode(
            encoded[alignment:] + "A" * ((alignment - len(encoded)) % 4)
        )[:num_bytes]
        decompressed, compression_depth = _decompress(data, budget)
        if (
            not _PRINTABLE_RUN_PATTERN.search(decompressed)
            and len(decompressed) <= budget
        ):
            continue
        text, byte_offsets = _decode_bytes(decompressed)
        if compression_depth:
            first = np.full(1, alignment)
            last = np.full(1, len(encoded) - 1)
        else:
            first = alignment + byte_offsets[:-1] * 4 // 3
            last = alignment + (byte_offsets[1:] * 4 - 1) // 3
        spans = layer.starts[positions[first]], layer.ends[positions[last]]
        encodings = (*layer.encodings, "base64", *["compressed"] * compression_depth)
        yield DecodedLayer(
            text, encodings, *(np.broadcast_to(offsets, len(text)) for offsets in spans)
        )


def _decompress(data: bytes, budget: int) -> tuple[bytes, int]:
    """Decompress nested streams, truncating once over `budget`; return the data and the depth."""
    seen = set()
    while hash(data) not in seen and len(data) <= budget:
        magic = next(filter(data.startswith, _DECOMPRESSORS), None)
        try:
            decompressed = magic and _DECOMPRESSORS[magic]().decompress(
                data, budget + 1
            )
        except (OSError, zlib.error, lzma.LZMAError):
            break
        if not decompressed:
            break
        seen.add(hash(data))
        data = decompressed
    return data, len(seen)


def _decode_bytes(data: bytes) -> tuple[str, np.ndarray]:
    """Decode as UTF-16, UTF-8 or else Latin-1; return the text and its characters' byte offsets."""
    if len(data) > 1 and not data[1::2].strip(b"\0"):
        return data[:-1:2].decode("latin-1"), np.arange(0, len(data) + 1, 2)
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1"), np.arange(len(data) + 1)
    return text, np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
