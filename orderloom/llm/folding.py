"""Normalize text so that obfuscated spellings of a word map to the same canonical form."""

import re
import unicodedata
from collections.abc import Callable

# Cyrillic, Greek and other lookalike characters, keyed by the Latin letter they resemble. The digit 1 resembles
# both "i" and "l", so those two fold to the same letter.
HOMOGLYPHS = {
    "a": "4аαɑ",
    "b": "8вьβ",
    "c": "сϲ¢",
    "d": "ԁđ",
    "e": "3еєε€",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1lіιıłӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "0оοσø",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Symbols treated as letters, except at the end of a word.
SYMBOL_LETTERS = {"@": "a", "$": "s"}

_HOMOGLYPH_TO_LETTER = {
    character: letter
    for letter, characters in HOMOGLYPHS.items()
    for character in characters
}
_SYMBOL = re.compile(r"[@$](?=[@$]?[^\W_])")


def _strip_diacritics(character: str) -> str:
    parts = unicodedata.normalize("NFD", character)
    return "".join(
        _HOMOGLYPH_TO_LETTER.get(part, part)
        for part in parts
        if not unicodedata.combining(part)
    )


def _skeleton(character: str) -> str:
    parts = unicodedata.normalize("NFKC", character.casefold())
    visible = [
        part for part in parts if unicodedata.category(part) not in ("Mn", "Me", "Cf")
    ]
    return "".join(
        _HOMOGLYPH_TO_LETTER.get(part) or (part if part.isalnum() else " ")
        for part in visible
    )


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __init__(self, rule: Callable[[str], str]):
        self.rule = rule

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self.rule(chr(code_point)))


_SKELETONS = _LazyTranslationTable(_skeleton)
_WITHOUT_MARKS = _LazyTranslationTable(_strip_diacritics)


def fold(text: str) -> str:
    """Normalize case, homoglyphs and leetspeak, drop invisible characters, and join words with single spaces."""
    text = unicodedata.normalize("NFKC", text)
    if "@" in text or "$" in text:
        text = _SYMBOL.sub(lambda match: SYMBOL_LETTERS[match[0]], text)
    return " ".join(text.translate(_SKELETONS).split())


def spelling_variants(folded: str) -> set[str]:
    """Return folded text with and without diacritics, since they can either distinguish or obfuscate words."""
    return {folded} if folded.isascii() else {folded, folded.translate(_WITHOUT_MARKS)}
