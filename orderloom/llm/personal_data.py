"""Detect personal data (PII) by expanding matches around anchors.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, plus signs, URI schemes and keywords such as
"iban". Each anchor triggers small matchers that locate and validate the surrounding value. Text without anchors is
never parsed, and no shuffle is required.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from orderloom.llm.spans import mark_spans

BASIC_KINDS = ("email", "ip", "card", "phone")
"""Kinds detected by format alone."""
CONTEXTUAL_KINDS = (
    "unicode_email",
    "spelled_email",
    "ipv6",
    "cued_phone",
    "dated_card",
    "login",
    "iban",
    "ssn",
    "account",
    "street",
    "post_box",
)
"""Kinds detected using a URI scheme or context keyword, or written in a less common format."""

# IBAN length by country code for the Single Euro Payments Area (SEPA).
IBAN_LENGTHS = {
    "ad": 24,
    "at": 20,
    "be": 16,
    "bg": 22,
    "ch": 21,
    "cy": 28,
    "cz": 24,
    "de": 22,
    "dk": 18,
    "ee": 20,
    "es": 24,
    "fi": 18,
    "fr": 27,
    "gb": 22,
    "gi": 23,
    "gr": 27,
    "hr": 21,
    "hu": 28,
    "ie": 22,
    "is": 26,
    "it": 27,
    "li": 21,
    "lt": 20,
    "lu": 20,
    "lv": 21,
    "mc": 27,
    "mt": 31,
    "nl": 18,
    "no": 15,
    "pl": 28,
    "pt": 25,
    "ro": 24,
    "se": 24,
    "si": 19,
    "sk": 24,
    "sm": 27,
    "va": 22,
}

_LOCAL_PART = string.ascii_lowercase + string.digits + "._%+-"
# Accented Latin, Greek and Cyrillic. In scripts without spaces, an address can't be separated from the text around it.
_NON_ASCII_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x530))))
_UNICODE_LABEL = f"[a-z0-9{_NON_ASCII_LETTERS}-]+"
_OBFUSCATED_AT_SIGNS = (
    "[at]",
    "(at)",
    " [at]",
    " (at)",
    "%40",
    "&#64;",
    "&#x40;",
    "\N{FULLWIDTH COMMERCIAL AT}",
)
_OBFUSCATED_DOT = r" ?[\[(]dot[\])] ?"
# Matches the text between a keyword and its value in prose, JSON, YAML or a query string.
_KEYWORD_SUFFIX = r"""(?:[ _-]?(?:number|no\.?|id))?(?: is)?[ :#="']{1,6}"""


class Finding(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _inside_word(text: str, position: int) -> bool:
    """Return whether the characters on both sides of a position are ASCII alphanumeric."""
    neighbours = text[position - 1 : position + 1]
    return len(neighbours) == 2 and neighbours.isascii() and neighbours.isalnum()


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(value) >= 7 and bool(_digits(value))


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


@dataclass(frozen=True)
class _AnchorMatcher:
    """Matches a value containing its anchor: a run of ``left`` characters, then the ``right`` pattern at the anchor."""

    right: re.Pattern
    left: str = ""
    is_valid: Callable[[str], bool] = bool
    needs_left: bool = False

    def parse(
        self, text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[int | None, int]:
        """Return the start of a valid match (at least ``min_start``) or None, and the offset to resume scanning at."""
        start = anchor_start
        match = self.right.match(text, anchor_start)
        while match and start > min_start and text[start - 1] in self.left:
            start -= 1
        if not match or self.needs_left and start == anchor_start:
            return None, anchor_start
        return (
            start if self.is_valid(text[start : match.end()]) else None
        ), match.end()


@dataclass(frozen=True)
class _KeywordMatcher:
    """Matches a value after its anchor as capture group 1, dropping trailing words until it passes validation."""

    pattern: re.Pattern
    is_valid: Callable[[str], bool] = bool

    def parse(
        self, text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[int | None, int]:
        if not _inside_word(text, anchor_start) and (
            match := self.pattern.match(text, anchor_end)
        ):
            value = match[1]
            while value and not self.is_valid(value):
                value = value.rpartition(" ")[0]
            if value:
                return match.start(1), match.start(1) + len(value)
        return None, min_start


class _Ipv4Matcher:
    """Matches four dot-separated octets. If no address starts at a number's first digit, the number is skipped."""

    numbers = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")

    def parse(
        self, text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[int | None, int]:
        match = self.numbers.match(text, anchor_start)
        return (anchor_start if match[1] and _is_ipv4(match[0]) else None), match.end()


class _ObfuscatedEmailMatcher:
    """Matches an email address with an obfuscated at-sign and, optionally, obfuscated dots on either side."""

    address = _AnchorMatcher(
        re.compile(
            rf"(?:{'|'.join(map(re.escape, _OBFUSCATED_AT_SIGNS))}) ?[a-z0-9-]+(?:(?:\.|{_OBFUSCATED_DOT})[a-z0-9-]+)+"
        ),
        _LOCAL_PART,
        needs_left=True,
    )
    first_names = re.compile(rf"(?:[a-z0-9._+-]+{_OBFUSCATED_DOT})+\Z")

    def parse(
        self, text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[int | None, int]:
        start, end = self.address.parse(text, anchor_start, anchor_end, min_start)
        prefix_match = start and self.first_names.search(
            text, max(min_start, start - 100), start
        )
        return (prefix_match.start() if prefix_match else start), end


class _IbanMatcher:
    """Matches an IBAN with valid check digits that follows the keyword "iban" or starts with a known country code."""

    cued = _KeywordMatcher(
        re.compile(_KEYWORD_SUFFIX + r"([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})"),
        _is_iban,
    )
    by_country = {
        country: re.compile(
            rf"\b{country}[0-9]{{2}}(?: ?[a-z0-9]){{{length - 4}}}\b", re.ASCII
        )
        for country, length in IBAN_LENGTHS.items()
    }

    def parse(
        self, text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[int | None, int]:
        if text[anchor_start:anchor_end] == "iban":
            return self.cued.parse(text, anchor_start, anchor_end, min_start)
        match = self.by_country[text[anchor_start : anchor_start + 2]].match(
            text, anchor_start
        )
        return match.span() if match and _is_iban(match[0]) else (None, min_start)


class _StreetAddressMatcher:
    """Matches a house number and short name before a suffix such as " street", plus any unit, city and ZIP code."""

    house = re.compile(
        r"(?<![a-z0-9_])[0-9]{1,5}[a-z]?(?: (?!(?:a|an|at|in|of|on|the|to)\b)[\w.'’-]{1,20}){1,3}\Z"
    )
    rest = re.compile(
        r"(?:,? (?:apt\.?|suite|unit) #?[0-9]{1,5}[a-z]?\b)?"
        r"(?:,(?: [\w.'’-]{1,20}){1,3}, [a-z]{2} [0-9]{5}(?:-[0-9]{4})?\b)?"
    )

    def parse(
        self, text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[int | None, int]:
        match = not _inside_word(text, anchor_end) and self.house.search(
            text, max(min_start, anchor_start - 70), anchor_start
        )
        return (
            (match.start(), self.rest.match(text, anchor_end).end())
            if match
            else (None, min_start)
        )


# (kind, anchors, matcher) tuples. Rules run on text with ASCII letters lowercased.
_RULES = (
    (
        "email",
        "@",
        _AnchorMatcher(
            re.compile(r"@[a-z0-9-]+(?:\.[a-z0-9-]+)+"), _LOCAL_PART, needs_left=True
        ),
    ),
    ("ip", string.digits, _Ipv4Matcher()),
    (
        "card",
        string.digits,
        _AnchorMatcher(re.compile(r"[0-9]+(?:[ -][0-9]+)*"), is_valid=_is_card),
    ),
    (
        "phone",
        "+",
        _AnchorMatcher(
            re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
            is_valid=lambda v: 9 <= len(_digits(v)) <= 15,
        ),
    ),
    (
        "unicode_email",
        "@",
        _AnchorMatcher(
            re.compile(rf"@{_UNICODE_LABEL}(?:\.{_UNICODE_LABEL})+"),
            _LOCAL_PART + _NON_ASCII_LETTERS,
            needs_left=True,
        ),
    ),
    ("spelled_email", _OBFUSCATED_AT_SIGNS, _ObfuscatedEmailMatcher()),
    (
        "ipv6",
        ":",
        _AnchorMatcher(
            re.compile(r"[0-9a-f:]*[0-9a-f][a-z]*|:+"), string.hexdigits, _is_ipv6
        ),
    ),
    (
        "cued_phone",
        ("tel", "sms", "phone", "telephone", "mobile", "fax"),
        _KeywordMatcher(
            re.compile(_KEYWORD_SUFFIX + r"([+(]?[0-9][ ().0-9-]{5,20}[0-9])"),
            lambda v: 7 <= len(_digits(v)) <= 15,
        ),
    ),
    (
        # The basic card rule would consume the expiry month as part of the number and fail validation.
        "dated_card",
        ("card", "amex", "mastercard", "visa"),
        _KeywordMatcher(
            re.compile(
                _KEYWORD_SUFFIX
                + r"((?:[0-9][ -]?){12,18}[0-9]) (?:0[1-9]|1[0-2])[/-][0-9]{2}"
            ),
            _is_card,
        ),
    ),
    (
        "login",
        ("://",),
        _KeywordMatcher(re.compile(r"([a-z0-9._~%+-]+(?::[^\s/@]*)?)@")),
    ),
    (
        "iban",
        (
            "iban",
            *(country + digit for country in IBAN_LENGTHS for digit in string.digits),
        ),
        _IbanMatcher(),
    ),
    (
        "ssn",
        ("ssn", "social security"),
        _KeywordMatcher(
            re.compile(
                _KEYWORD_SUFFIX
                + r"((?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4})(?a:\b)"
            )
        ),
    ),
    (
        "account",
        ("account", "acct", "passport", "routing"),
        _KeywordMatcher(
            re.compile(_KEYWORD_SUFFIX + r"([a-z]{0,3}[0-9][0-9-]{4,30}[0-9])(?a:\b)")
        ),
    ),
    (
        "street",
        (
            " street",
            " avenue",
            " road",
            " boulevard",
            " lane",
            " st.",
            " ave.",
            " rd.",
            " blvd",
        ),
        _StreetAddressMatcher(),
    ),
    (
        "post_box",
        ("po box", "p.o. box"),
        _KeywordMatcher(re.compile(_KEYWORD_SUFFIX + r"([0-9]{1,8})(?a:\b)")),
    ),
)


class PersonalDataScanner:
    """Reusable scanner that returns the personal data spans in a text."""

    def __init__(self) -> None:
        matchers_by_anchor = defaultdict(list)
        for kind, anchors, matcher in _RULES:
            for anchor in anchors:
                matchers_by_anchor[anchor].append((kind, matcher))
        self.anchors = ahocorasick.Automaton()
        for anchor, matchers in matchers_by_anchor.items():
            self.anchors.add_word(anchor, (len(anchor), matchers))
        self.anchors.make_automaton()

    def __call__(self, text: str) -> list[Finding]:
        # Lowercasing bytes only affects A-Z, so offsets still match the original text.
        lowercased = text.encode(errors="replace").lower().decode()
        findings = {kind: [] for kind in BASIC_KINDS + CONTEXTUAL_KINDS}
        resume_at = dict.fromkeys(findings, 0)
        for last_idx, (length, matchers) in self.anchors.iter(lowercased):
            for kind, matcher in matchers:
                if last_idx + 1 - length >= resume_at[kind]:
                    start, resume_at[kind] = matcher.parse(
                        lowercased, last_idx + 1 - length, last_idx + 1, resume_at[kind]
                    )
                    if start is not None:
                        findings[kind].append(Finding(kind, start, resume_at[kind]))
        spans = [span for kind in BASIC_KINDS for span in findings[kind]]
        for kind in filter(findings.get, CONTEXTUAL_KINDS):
            seen_ranges = {span[1:] for span in spans}
            spans += [span for span in findings[kind] if span[1:] not in seen_ranges]
        return spans


def find_personal_data(docs: DataFrame, placeholder: str = "[PERSONAL]") -> DataFrame:
    """Add ``spans`` (``kind, start, end``, in code points) and ``redacted_text``, with spans masked by a placeholder.

    Spans are ordered by kind, following ``BASIC_KINDS`` and ``CONTEXTUAL_KINDS``, then by start offset. Within a kind,
    matches are leftmost and non-overlapping. A value that fails validation (IPv4: octets up to 255; card: 13 to 19
    digits passing the Luhn check; phone: 9 to 15 digits) is skipped entirely. A contextual span with the same offsets
    as an earlier span is dropped as a duplicate.

    Text is never truncated; null text has no spans and stays null. Rows are scanned independently using only their
    text, so IDs may be duplicated or null. Empty input produces empty output.
    """
    return mark_spans(
        docs, PersonalDataScanner(), "kind: string, start: long, end: long", placeholder
    )
