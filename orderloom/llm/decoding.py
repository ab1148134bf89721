"""Decode one layer of encoding in a text, mapping each decoded character back to its source offsets.

Decoded bytes are stored as Latin-1 text (one character per byte), so any layer can be searched and decoded again.
"""

import base64
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

MIN_SECRET_LENGTH = 16
"""Encoded sequences too short to hold this many bytes are skipped."""

# Invisible characters and ASCII lookalikes: fixed-width spaces, full-width forms and mathematical alphanumerics.
_INVISIBLE = "\xad\u200b\u200c\u200d\u2060\ufeff"
_ASCII_FORMS = r"\xa0\u2000-\u200a\u202f\u3000\uff01-\uff5e\U0001d400-\U0001d7ff"

_ESCAPE = re.compile(
    # "+" is also a base64 character, so treat it as a form-encoded space only next to an escaped ":" or "=".
    r"%[0-9a-fA-F]{2}|%u[0-9a-fA-F]{4}|\+(?=%3[aAdD])|\+(?<=%3[aAdD]\+)"
    r"""|\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U000[0-9a-fA-F]{5}|u\{[0-9a-fA-F]{1,5}\}|["'/\\nr])"""
    r"|&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|amp|quot|apos|equals|colon|sol|plus|nbsp|shy);"
    # Invisible characters and ASCII lookalikes, both as raw UTF-8 bytes and as code points.
    r"|\xc2[\xa0\xad]|\xe2\x80[\x80-\x8d\xaf]|\xef[\xbc\xbd][\x80-\xbf]|\xf0\x9d[\x90-\x9f][\x80-\xbf]"
    rf"|[{_INVISIBLE}{_ASCII_FORMS}]"
)
_MAY_ESCAPE = re.compile(rf"[%\\&\x80\x9d\xbc\xbd{_INVISIBLE}{_ASCII_FORMS}]")
_LINE_BREAKS = {r"\n": "\n", r"\r": "\r"}
_BASE64 = re.compile(
    r"(?<![\w+/-])[\w+/-]{22,}(?:(?<=[\w+/-]{60})\r?\n[ \t]*[\w+/-]+)*={0,2}", re.ASCII
)
_HEX = re.compile(rf"[0-9a-fA-F]{{{2 * MIN_SECRET_LENGTH},}}")
_UTF16 = re.compile(rf"(?:[ -~]\x00){{{MIN_SECRET_LENGTH - 1},}}[ -~]?")
# The magic numbers of compressed streams.
_COMPRESSION_HEADER = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
# Local file header of a deflated ZIP entry. It ends with the lengths of the file name and extra field that follow.
_ZIP_ENTRY = re.compile(rb"PK\x03\x04.{4}\x08\x00.{16}(.{4})", re.DOTALL)
_DECOMPRESSION_ERRORS = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)
_DECOMPRESS_CHUNK_BYTES = 256


class Decoded(NamedTuple):
    encoding: str
    text: str
    source_range: Callable[[int, int], tuple[int, int]]
    """Maps a range in ``text`` to the source range it was decoded from."""


def _unescape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape == "+":
        return " "
    if escape[0] == "\\" and len(escape) == 2:
        return _LINE_BREAKS.get(escape, escape[1])
    if escape[0] in "%\\":
        return chr(int(escape.strip("%\\xuU{}"), 16))
    if len(escape) > 1:
        return escape.encode("latin-1").decode()
    return "" if escape in _INVISIBLE else unicodedata.normalize("NFKC", escape)


def _unescape_line(text: str, start: int, end: int) -> Decoded:
    segments = []
    decoded_offsets = [0]
    source_offsets = [start]
    encoding = "unicode"
    for match in _ESCAPE.finditer(text, start, end):
        encoding = "url" if match[0][0] == "%" else encoding
        for segment, source_end in (
            (text[source_offsets[-1] : match.start()], match.start()),
            (_unescape(match[0]), match.end()),
        ):
            segments.append(segment)
            decoded_offsets.append(decoded_offsets[-1] + len(segment))
            source_offsets.append(source_end)

    def get_source_range(position: int) -> tuple[int, int]:
        segment_index = bisect_right(decoded_offsets, position) - 1
        source_start = (
            source_offsets[segment_index] + position - decoded_offsets[segment_index]
        )
        return source_start, (
            source_offsets[segment_index + 1] if segment_index % 2 else source_start + 1
        )

    line = "".join(segments) + text[source_offsets[-1] : end]
    return Decoded(
        encoding,
        line,
        lambda span_start, span_end: (
            get_source_range(span_start)[0],
            get_source_range(span_end - 1)[1],
        ),
    )


def _decode_escaped_lines(text: str) -> Iterator[Decoded]:
    """Decode each line containing URL, backslash or HTML escapes, invisible characters or ASCII lookalikes."""
    end = 0 if _MAY_ESCAPE.search(text) else len(text)
    while match := _ESCAPE.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield _unescape_line(text, start, end)


def _decode_base64(match: re.Match, skip_chars: int) -> Decoded:
    """Decode a base64 match, skipping its first ``skip_chars`` characters. It may wrap across indented lines."""
    lines = list(re.finditer(r"[^\s=]+", match[0]))
    encoded = "".join(line[0] for line in lines)[skip_chars:]
    data = base64.urlsafe_b64decode(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
    )
    line_offsets = [-skip_chars]
    for line in lines[:-1]:
        line_offsets.append(line_offsets[-1] + len(line[0]))

    def get_source_offset(position: int) -> int:
        line_index = bisect_right(line_offsets, position) - 1
        return (
            match.start()
            + lines[line_index].start()
            + position
            - line_offsets[line_index]
        )

    def get_source_range(start: int, end: int) -> tuple[int, int]:
        return get_source_offset(4 * start // 3), (
            match.end()
            if end == len(data)
            else get_source_offset((4 * end - 1) // 3) + 1
        )

    return Decoded("base64", data.decode("latin-1"), get_source_range)


def _map_double_width_offsets(
    encoding: str, decoded: str, start: int, end: int
) -> Decoded:
    return Decoded(
        encoding,
        decoded,
        lambda span_start, span_end: (
            start + 2 * span_start,
            min(start + 2 * span_end, end),
        ),
    )


def _decode_runs(text: str) -> Iterator[Decoded]:
    """Decode base64, hex and UTF-16 sequences. Every alignment is tried, as a sequence may directly follow a word."""
    for match in _BASE64.finditer(text):
        yield from (_decode_base64(match, skip_chars) for skip_chars in range(4))
        for hex_match in _HEX.finditer(text, *match.span()):
            for start in (hex_match.start(), hex_match.start() + 1):
                end = hex_match.end() - (hex_match.end() - start) % 2
                yield _map_double_width_offsets(
                    "hex", bytes.fromhex(text[start:end]).decode("latin-1"), start, end
                )
    if "\x00" in text:
        yield from (
            _map_double_width_offsets("utf16", match[0][::2], *match.span())
            for match in _UTF16.finditer(text)
        )


def _decompress(encoding: str, data: bytes, start: int, max_bytes: int) -> Decoded:
    """Decompress a stream, keeping partial output if it is truncated or corrupt.

    If the output exceeds ``max_bytes``, stop and assume the stream spans the rest of ``data``.
    """
    decompressor = {
        "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
        "zlib": zlib.decompressobj,
        "zip": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
        "bzip2": bz2.BZ2Decompressor,
        "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    }[encoding]()
    decompressed, end = bytearray(), start
    while end < len(data) and not decompressor.eof and len(decompressed) <= max_bytes:
        chunk = data[end : end + _DECOMPRESS_CHUNK_BYTES]
        end += len(chunk)
        try:
            # Zstandard does not accept an output limit, but one chunk expands to at most 8 MB.
            decompressed += (
                decompressor.decompress(chunk)
                if encoding == "zstd"
                else decompressor.decompress(chunk, max_bytes + 1)
            )
        except _DECOMPRESSION_ERRORS:
            break
    end = (
        len(data)
        if len(decompressed) > max_bytes
        else end - len(decompressor.unused_data)
    )
    return Decoded(
        encoding,
        decompressed.decode("latin-1"),
        lambda span_start, span_end: (start, end),
    )


def unwrap(text: str, is_binary: bool, max_bytes: int) -> Iterator[Decoded]:
    """Yield every single-layer decoding of ``text``. Only binary (decoded) input can contain a compressed stream."""
    if is_binary:
        data = text.encode("latin-1", "replace")
        yield from (
            _decompress(header.lastgroup, data, header.start(), max_bytes)
            for header in _COMPRESSION_HEADER.finditer(data)
        )
        for entry in _ZIP_ENTRY.finditer(data):
            yield _decompress(
                "zip",
                data,
                entry.end() + sum(struct.unpack("<HH", entry[1])),
                max_bytes,
            )
    yield from _decode_escaped_lines(text)
    yield from _decode_runs(text)
