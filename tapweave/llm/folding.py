"""Normalise text so that common obfuscations of a word compare equal: ``ID10T``, ``ｉｄｉｏｔ`` and ``idiot``."""

from __future__ import annotations

import re
import sys
import unicodedata

import numpy as np

# Maps each Latin letter to its Cyrillic, Greek and other homoglyphs. Lowercase "l", capital "I" and the digit "1"
# are visually confusable, so all three normalise to "i".
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еєε",
    "g": "ɡ",
    "h": "нһ",
    "i": "lіӏιı",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}

# Greek capitals that resemble a different Latin letter than their lowercase forms do.
CAPITAL_HOMOGLYPHS = {"h": "Η", "m": "Μ", "n": "Ν", "y": "Υ"}

# Leetspeak substitutions for the digits 0 to 9 within a word.
DIGIT_LETTERS = "oizeasgtbg"

# These symbols are replaced only in the middle of a word, as in "id!ot". A dollar sign becomes "s" anywhere in a word.
_INNER_SYMBOL_LETTERS = {"@": "a", "!": "i", "|": "i"}
_INNER_SYMBOL_PATTERN = re.compile(r"[@!|](?<=\w.)(?=[\w$])")

_DROPPED, _SPACE, _DOLLAR = 0, ord(" "), ord("$")
_CODE_POINT_LIMIT = 0x20000


def _normalise_character(character: str, homoglyph_map: dict[str, str]) -> int:
    if unicodedata.category(character) == "Cf" or 0x300 <= ord(character) < 0x370:
        return _DROPPED
    if (
        character not in homoglyph_map
        and len(nfkc_form := unicodedata.normalize("NFKC", character)) == 1
    ):
        character = nfkc_form
    lower = homoglyph_map.get(character, character).lower()[0]
    normalised = homoglyph_map.get(lower, lower)
    return (
        ord(normalised)
        if unicodedata.category(normalised)[0] in "LMN" or normalised == "$"
        else _SPACE
    )


class TextNormaliser:
    """Converts text to normalised words, separated and surrounded by single spaces.

    Normalises case, compatibility forms and homoglyphs, and removes invisible characters and uncomposed accents. Digits
    are replaced only in words that contain a letter, so numbers are preserved. Normalisation is idempotent.
    """

    def __init__(self) -> None:
        tables = (HOMOGLYPHS, CAPITAL_HOMOGLYPHS)
        homoglyph_map = {
            glyph: letter
            for table in tables
            for letter, glyphs in table.items()
            for glyph in glyphs
        }
        self._table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._table[:_CODE_POINT_LIMIT] = [
            _normalise_character(chr(code), homoglyph_map)
            for code in range(_CODE_POINT_LIMIT)
        ]
        self._substitutes = np.zeros(128, np.uint32)
        self._substitutes[list(b"0123456789$")] = list(f"{DIGIT_LETTERS}s".encode())

    def __call__(self, text: str) -> str:
        if any(symbol in text for symbol in _INNER_SYMBOL_LETTERS):
            text = _INNER_SYMBOL_PATTERN.sub(
                lambda match: _INNER_SYMBOL_LETTERS[match[0]], text
            )
        composed = unicodedata.normalize("NFC", f" {text} ")
        code_points = self._table.take(
            np.frombuffer(composed.encode("utf-32-le"), np.uint32)
        )
        if not code_points.all():
            code_points = code_points[code_points != _DROPPED]
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        code_points = code_points[keep_mask]
        if (is_digit := (code_points >= _DOLLAR) & (code_points <= ord("9"))).any():
            word_starts = np.flatnonzero(code_points == _SPACE)
            digit_indices = np.flatnonzero(is_digit)
            has_letter = np.maximum.reduceat(code_points, word_starts) > ord("9")
            digit_indices = digit_indices[
                has_letter[np.searchsorted(word_starts, digit_indices) - 1]
            ]
            code_points[digit_indices] = self._substitutes[code_points[digit_indices]]
        return code_points.tobytes().decode("utf-32-le")
