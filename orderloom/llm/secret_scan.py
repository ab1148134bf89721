"""Detect secrets in text, including inside encoded content nested to any depth.

A queue holds the layers still to be scanned. Each layer is searched for secrets and decoded into further layers, until
no new ones are found. Every layer maps its offsets back to its source, so all spans refer to the original text.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame

from orderloom.llm.decoding import MIN_SECRET_LENGTH, Decoded, unwrap
from orderloom.llm.spans import mark_spans

PLAIN_KINDS = ("assign", "access", "hex")
"""A value of 12 or more characters assigned to a password, token or key; a cloud access key; 16 or more hex digits."""
KINDS = (*PLAIN_KINDS, *(f"encoded_{kind}" for kind in PLAIN_KINDS), "undecoded")

EXPANSION_FACTOR = 64
EXPANSION_CHARS = 16 << 20

_KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(
    rf"""(?:{"|".join(_KEYWORDS)})["']? *[:=] *["']?([a-z0-9+/_.=-]+)""".encode()
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX_MASK_TABLE = bytes(
    ord("h") if code in b"0123456789abcdef" else ord(" ") for code in range(256)
)
_HEX_MASK_RUN = re.compile(b"h" * MIN_SECRET_LENGTH + b"h*")


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


@dataclass(frozen=True)
class _DecodedLayer:
    """A text and the decoding steps that produced it from the original."""

    text: str
    steps: tuple[Decoded, ...] = ()

    def secret(self, kind: str, start: int, end: int) -> Secret:
        for step in reversed(self.steps):
            start, end = step.source_range(start, end)
        return Secret(kind, start, end, tuple(step.encoding for step in self.steps))


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    # Replace each non-ASCII character with a single "?" so that byte offsets equal code point offsets.
    ascii_text = text.encode("ascii", "replace")
    lowered = ascii_text.lower()
    if any(keyword.encode() in lowered for keyword in _KEYWORDS):
        yield from (
            ("assign", *match.span())
            for match in _ASSIGN.finditer(lowered)
            if len(match[1]) >= 12
        )
    yield from (("access", *match.span()) for match in _ACCESS.finditer(ascii_text))
    yield from (
        ("hex", *match.span())
        for match in _HEX_MASK_RUN.finditer(ascii_text.translate(_HEX_MASK_TABLE))
    )


def _drop_nested_secrets(secrets: Iterable[Secret]) -> list[Secret]:
    """Sort spans and drop those nested in another of the same kind, as a stream may also hold its secret verbatim."""
    outermost = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for secret in sorted(
        secrets,
        key=lambda secret: (secret.start, KINDS.index(secret.kind), -secret.end),
    ):
        if secret.end > max_end_by_kind[secret.kind]:
            max_end_by_kind[secret.kind] = secret.end
            outermost.append(secret)
    return outermost


def scan_text(text: str, expansion_chars: int = EXPANSION_CHARS) -> list[Secret]:
    """Return the secrets found in a single text. See :func:`find_secrets` for details."""
    found: dict[tuple, Secret] = {}
    queue = deque([_DecodedLayer(text)])
    seen = set()
    char_budget = expansion_chars + EXPANSION_FACTOR * len(text)
    while queue:
        layer = queue.popleft()
        for match in _find_matches(layer.text):
            secret = layer.secret(*match)
            found.setdefault(
                secret[:3],
                (
                    secret._replace(kind=f"encoded_{secret.kind}")
                    if layer.steps
                    else secret
                ),
            )
        for decoded in unwrap(
            layer.text, bool(layer.steps), max(char_budget, MIN_SECRET_LENGTH)
        ):
            if len(decoded.text) < MIN_SECRET_LENGTH:
                continue
            child = _DecodedLayer(decoded.text, (*layer.steps, decoded))
            span = child.secret("undecoded", 0, len(child.text))
            # The same content from the same source span means a cycle, or another path to a visited layer.
            layer_key = (
                span.start,
                span.end,
                xxhash.xxh3_128_digest(child.text.encode(errors="surrogatepass")),
            )
            if layer_key not in seen:
                seen.add(layer_key)
                if len(child.text) <= char_budget:
                    char_budget -= len(child.text)
                    queue.append(child)
                else:
                    # Halving leaves budget for other layers while bounding the work from many decompression bombs.
                    char_budget //= 2
                    found.setdefault(span[:3], span)
    return _drop_nested_secrets(found.values())


def find_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    expansion_chars: int = EXPANSION_CHARS,
) -> DataFrame:
    """Add secret ``spans`` ``(kind, start, end, encodings)`` in code points, and ``redacted_text`` with them masked.

    Spans are sorted by start, then by kind in ``KINDS`` order. ``PLAIN_KINDS`` spans are leftmost matches in the raw
    text and don't overlap within a kind. The ``encoded_`` kinds are found only after decoding, and list their
    ``encodings`` outermost first. A secret in a compressed stream marks the whole stream.

    Nesting depth is unlimited. To guard against decompression bombs, the total size of a text's decoded layers is
    capped at ``EXPANSION_FACTOR`` times its length plus ``expansion_chars``. Content over that budget is marked
    ``undecoded`` and redacted rather than treated as clean.

    Texts are never truncated; a null text has no spans and stays null. Each row is scanned using only its text, so
    ids may be duplicated or null. Empty input gives empty output. No shuffle is required.
    """
    scan = partial(scan_text, expansion_chars=expansion_chars)
    return mark_spans(
        docs,
        scan,
        "kind: string, start: long, end: long, encodings: array<string>",
        placeholder,
    )
