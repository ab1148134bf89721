"""Tests for secret and PII scanning. All credentials, addresses and numbers here are synthetic."""

import base64
import bz2
import gzip
import hashlib
import io
import json
import lzma
import re
import textwrap
import time
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import personal_data, reports, secret_scan
from orderloom.llm.decoding import Decoded
from orderloom.llm.personal_data import PersonalDataScanner, find_personal_data
from orderloom.llm.secret_scan import find_secrets, scan_text
from tests.llm.corpora import LONG_TEXT

SECRET = "Token: 'Made.Up_Value-123"
scan_personal = PersonalDataScanner()


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn_check(match):
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(extract_digits(match)))
        )
        % 10
        == 0
    )


PERSONAL_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def personal_by_patterns(text, patterns=PERSONAL_PATTERNS):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in filter(is_valid, re.finditer(pattern, text))
    ]


def secrets_by_patterns(text):
    return sorted(personal_by_patterns(text, SECRET_PATTERNS), key=lambda span: span[1])


def text_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), min_size=4, max_size=30).map("".join)


@settings(deadline=None, database=None, max_examples=1500)
@given(
    text_strategy(
        *"@.+- ()aZé😀İ01:%",
        "a@b.c",
        ".1",
        "1.2.3.4",
        "256",
        "0000",
        "4111111111111111",
        "+49 30 ",
        "tel:",
    )
)
def test_basic_pii_spans_match_reference_regexes(text):
    spans = scan_personal(text)
    assert [
        span for span in spans if span.kind in personal_data.BASIC_KINDS
    ] == personal_by_patterns(text)


@settings(deadline=None, database=None, max_examples=1500)
@given(
    text_strategy(
        *"=:'\" \né😀%\\Ａ\0",
        *"ToKen api_key= ſecret AKIA ABCD1234 abcdef01 %3D &#65; \\x41".split(),
    )
)
def test_plaintext_secret_spans_match_reference_regexes(text):
    spans = scan_text(text)
    assert [
        span[:3] for span in spans if span.kind in secret_scan.PLAIN_KINDS
    ] == secrets_by_patterns(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "write jo.doe [at] example [dot] org now",
            [("spelled_email", "jo.doe [at] example [dot] org")],
        ),
        (
            "host 2001:db8::8a2e:7334, at 12:30:45, std::vector",
            [("ipv6", "2001:db8::8a2e:7334")],
        ),
        ("Tel: (030) 555-0100; hotel 1234567", [("cued_phone", "(030) 555-0100")]),
        ("ftp://jo:pw@localhost/x", [("login", "jo:pw")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is it",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83 WEST 1234 5698 7654 32, SSN 000-12-3456", []),
        ("Social Security Number: 123-45-6789", [("ssn", "123-45-6789")]),
        ("passport no. X1234567.", [("account", "X1234567")]),
        (
            "to 12 Müller Park Road, not 3 on the road",
            [("street", "12 Müller Park Road")],
        ),
        ("phone: +1 202 555 0100", [("phone", "+1 202 555 0100")]),
        (
            "«josé.müller@bücher.example»",
            [("unicode_email", "josé.müller@bücher.example")],
        ),
        (
            "zoë.x@example.org",
            [("email", ".x@example.org"), ("unicode_email", "zoë.x@example.org")],
        ),
        (
            "请联系jo@example.org谢谢ssn 123-45-6789号",
            [("email", "jo@example.org"), ("ssn", "123-45-6789")],
        ),
        (
            "ask jo [dot] doe (at) example.org",
            [("spelled_email", "jo [dot] doe (at) example.org")],
        ),
        ("<b>jo&#64;example.org</b>", [("spelled_email", "jo&#64;example.org")]),
        (
            '{"ssn": "123-45-6789", "phone_number": "555 0100"}',
            [("cued_phone", "555 0100"), ("ssn", "123-45-6789")],
        ),
        ("my account number is 12345678, the account is 12", [("account", "12345678")]),
        (
            "pay DE89 3704 0044 0532 0130 00 by 5",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("account DE89370400440532013000", [("iban", "DE89370400440532013000")]),
        (
            "DE88370400440532013000, CODE89370400440532013000, DE89370400440532013000X",
            [],
        ),
        ("Visa 4111 1111 1111 1111 12/29", [("dated_card", "4111 1111 1111 1111")]),
        ("Visa 4111 1111 1111 1112 12/29", []),
        (
            "at 12 Elm St., Apt 4, Any Town, IL 00000.",
            [("street", "12 Elm St., Apt 4, Any Town, IL 00000")],
        ),
        ("12 Elm Streets and P.O. Box 77", [("post_box", "77")]),
    ],
)
def test_detects_validated_pii_by_format_and_context_keyword(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in scan_personal(text)
    ] == expected


ENCODERS = {
    "url": lambda data: quote(data, safe="").encode(),
    "unicode": lambda data: "".join(
        f"\\u{byte:04x}" if byte % 2 else f"&#{byte};" for byte in data
    ).encode(),
    "base64": base64.b64encode,
    "hex": lambda data: data.hex().upper().encode(),
    "utf16": lambda data: data.decode().encode("utf-16-le"),
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}


@pytest.mark.parametrize(
    "layers",
    [
        *[(name,) for name in ("url", "unicode", "base64", "hex")],
        *[
            ("base64", name)
            for name in ("utf16", "gzip", "zlib", "bzip2", "xz", "zstd")
        ],
        ("unicode", "base64", "zlib", "gzip", "hex", "url"),
        ("url",) * 40,
        ("base64",) * 15,
    ],
    ids="-".join,
)
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(layers):
    encoded = SECRET.encode()
    for name in reversed(layers):
        encoded = ENCODERS[name](encoded)
    (secret,) = [
        span
        for span in scan_text(f"é😀 {encoded.decode()} end")
        if span.kind == "encoded_assign"
    ]
    assert secret[1:] == (3, 3 + len(encoded), layers)


def test_span_covers_only_the_secret_in_prefixed_line_wrapped_base64():
    text = (
        "x/y"
        + base64.encodebytes(f"{'. ' * 27}{SECRET}  {', ' * 40}".encode()).decode()
    )
    (secret,) = scan_text(text)
    assert "\n" in text[secret.start : secret.end]
    assert base64.b64decode(text[secret.start : secret.end] + "==").decode() == SECRET


def test_detects_full_width_and_zero_width_obfuscation_and_reports_plaintext_secrets_once():
    assert [span[:3] for span in scan_text("ｔｏ\u200bken＝MadeUpValue123")] == [
        ("encoded_assign", 0, 21)
    ]
    assert [span.kind for span in scan_text(f"%41 {SECRET} %42")] == ["assign"]


LINE_WRAPPED_BASE64 = base64.encodebytes(f"{'. ' * 24}{SECRET}".encode()).decode()


@pytest.mark.parametrize(
    ("hidden", "encodings"),
    [
        (json.dumps(LINE_WRAPPED_BASE64), ("unicode", "base64")),
        (json.dumps(LINE_WRAPPED_BASE64.replace("\n", "\r\n")), ("unicode", "base64")),
        ("data: |\n" + textwrap.indent(LINE_WRAPPED_BASE64, "    "), ("base64",)),
        (quote_plus("token = MadeUp+Value123"), ("url",)),
        ("token&nbsp;=&nbsp;MadeUpValue123", ("unicode", "unicode")),
        ("\U0001d42do\xadken\xa0=\u3000MadeUpValue123", ("unicode",)),
        (
            quote("\U0001d42do\xadken\u2009=MadeUpValue123"),
            ("url", "unicode", "unicode"),
        ),
    ],
)
def test_detects_secrets_despite_line_breaks_whitespace_and_unicode_variants(
    hidden, encodings
):
    assert [(span.kind, span.encodings) for span in scan_text(hidden)] == [
        ("encoded_assign", encodings)
    ]


def test_zip_entries_are_scanned_separately():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in {
            "a.env": SECRET,
            "notes.txt": "nothing here " * 9,
            "b/c.env": SECRET,
        }.items():
            archive.writestr(name, content)
    first, second = scan_text(base64.b64encode(buffer.getvalue()).decode())
    assert (
        first.encodings == second.encodings == ("base64", "zip")
        and first.end < second.start
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sampled_from(
        [b"\x78\x9c", b"\xf0\x9d", b"\xe2\x80", b"PK\x03\x04\0\0\0\0\x08\0"]
    ),
    st.binary(min_size=20),
)
def test_corrupt_payloads_yield_only_in_bounds_spans(prefix, random_bytes):
    text = base64.b64encode(prefix + random_bytes + f" {SECRET}".encode()).decode()
    spans = scan_text(text)
    assert spans and all(0 <= span.start < span.end <= len(text) for span in spans)


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def decode_reversed(text, *_):
        return [Decoded("mirror", text[::-1], lambda *_: (0, len(text)))]

    monkeypatch.setattr(secret_scan, "unwrap", decode_reversed)
    assert [span[:3] for span in scan_text(SECRET[::-1])] == [
        ("encoded_assign", 0, len(SECRET))
    ]


@pytest.mark.parametrize("name", ["gzip", "bzip2", "zstd"])
def test_flags_decompression_bomb_and_still_detects_adjacent_secret(name):
    bomb, adjacent_secret = (
        base64.b64encode(data).decode()
        for data in (ENCODERS[name](bytes(30_000_000)), SECRET.encode())
    )
    spans = scan_text(f"{bomb} {adjacent_secret}", expansion_chars=10_000)
    assert [span.kind for span in spans] == ["undecoded", "encoded_assign"]
    assert spans[0][1:3] == (0, len(bomb))


@pytest.mark.parametrize(
    "unit",
    [
        *"a1@:",
        "1.",
        "a@",
        "é@",
        "+1(",
        "%41 ",
        "token",
        "://a:",
        "A" * 70 + "\n",
        "%40",
        "de11 ",
        "a%40a.a ",
    ],
)
def test_repetitive_text_is_scanned_in_linear_time(unit):
    text = unit * (200_000 // len(unit))
    start_time = time.process_time()
    scan_text(text)
    scan_personal(text)
    assert time.process_time() - start_time < 15


def test_redacts_matches_at_end_of_long_text(corpus):
    docs_df = corpus(
        [f"{LONG_TEXT} password=0123456789abcdef jo@example.org.", None, "clean"]
    )
    redacted = [
        [row.redacted_text for row in scanner(docs_df).orderBy("doc_id").collect()]
        for scanner in (find_secrets, find_personal_data)
    ]
    assert redacted[0] == [f"{LONG_TEXT} [SECRET] jo@example.org.", None, "clean"]
    assert redacted[1] == [
        f"{LONG_TEXT} password=0123456789abcdef [PERSONAL].",
        None,
        "clean",
    ]


@pytest.mark.parametrize(
    ("report", "kinds", "by_patterns"),
    [
        (reports.secret_findings, SECRET_PATTERNS, secrets_by_patterns),
        (reports.personal_data_findings, PERSONAL_PATTERNS, personal_by_patterns),
    ],
)
def test_report_hashes_and_counts_match_reference_spans(
    spark, sample_dir, report, kinds, by_patterns
):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = report(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in by_patterns(texts[row.doc_id] or "")
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span.startswith(kind) for span in spans) for kind in kinds
        ]
        assert set(spans) <= set(row.spans.split(","))
