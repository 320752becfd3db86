"""Transducers that normalize obfuscated identifiers and track offsets into the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from html import unescape
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

# Digits 0 to 9 in English, German, French and Spanish. A slash separates alternative spellings.
DIGIT_WORDS = (
    "zero/oh one two three four five six seven eight nine",
    "null eins zwei/zwo drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_AMBIGUOUS_DIGIT_WORDS = ("oh", "un")
_REPEAT_COUNTS = {"double": 2, "triple": 3}

# Words for "@" and "." in the same languages.
_AT_WORDS = ("at", "arobase", "arroba")
_DOT_WORDS = ("dot", "punkt", "point", "punto")

# Cyrillic, Greek and other homoglyphs of ASCII characters not covered by Unicode normalization.
_CONFUSABLES = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
    ".": "。｡",
    "-": "‐‑‒–−",
}

# Offsets of one replacement: (output start, output end, input start, input end).
Edit = tuple[int, int, int, int]


class Transducer(NamedTuple):
    """A regex substitution that records the offsets of each replacement."""

    pattern: re.Pattern[str]
    replacement: Callable[[re.Match[str]], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace(match: re.Match[str]) -> str:
            output = self.replacement(match)
            start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
            edits.append((start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(replace, text), edits


class DeobfuscatedText(NamedTuple):
    """Lowercased, deobfuscated text together with the edits made by each transducer."""

    text: str
    trail: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text back to its span in the original text."""
        for edits in reversed(self.trail):
            start = _get_source_span(start, edits)[0]
            end = _get_source_span(end - 1, edits)[1]
        return start, end


def deobfuscate(text: str) -> DeobfuscatedText:
    # Homoglyph and case normalization map one character to one, so offsets are unchanged.
    text = _NON_LATIN1_PATTERN.sub(
        lambda run: run[0].translate(_HOMOGLYPHS), text
    ).lower()
    edit_history = []
    for transducer in TRANSDUCERS:
        text, edits = transducer.apply(text)
        edit_history.append(edits)
    return DeobfuscatedText(text, edit_history)


def _get_source_span(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    num_prior_edits = bisect_right(edits, position, key=itemgetter(0))
    _, end, source_start, source_end = (
        edits[num_prior_edits - 1] if num_prior_edits else (0, 0, 0, 0)
    )
    if position < end:
        return source_start, source_end
    return position - end + source_end, position - end + source_end + 1


def _build_homoglyph_table() -> dict[int, str]:
    """Map fullwidth, styled and circled forms, digits of any script and `_CONFUSABLES` to ASCII."""
    table = {}
    for character in map(chr, range(0x80, 0x20000)):
        normalized = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
    return table | {
        ord(homoglyph): normalized
        for normalized, homoglyphs in _CONFUSABLES.items()
        for homoglyph in homoglyphs
    }


def _build_spelled_digits_pattern(words: str) -> str:
    """Build a regex for one language's spelled-out digits. Commas only join groups of two or more."""
    digit_pattern = (
        rf"(?:(?:{'|'.join(_REPEAT_COUNTS)}) )?(?:{re.sub('[ /]', '|', words)})\b"
    )
    return rf"{digit_pattern}(?:[ -]{digit_pattern}|, {digit_pattern}[ -]{digit_pattern})*+"


def _parse_spelled_digits(run: re.Match[str]) -> str:
    if run[0] in _AMBIGUOUS_DIGIT_WORDS:
        return run[0]
    words = re.split("[ ,-]+", run[0])
    repeat_counts = [
        _REPEAT_COUNTS.get(previous_word, 1) for previous_word in ["", *words]
    ]
    return "".join(
        _WORD_TO_DIGIT.get(word, "") * count
        for word, count in zip(words, repeat_counts)
    )


_HOMOGLYPHS = _build_homoglyph_table()
_NON_LATIN1_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\xff][^\x00-\x7f]*")
_EMAIL_SYMBOLS = dict.fromkeys(["@", *_AT_WORDS], "@") | dict.fromkeys(
    [".", *_DOT_WORDS], "."
)
_EMAIL_SYMBOL_PATTERN = "|".join(map(re.escape, _EMAIL_SYMBOLS))
_AT_PATTERN = f"(?:@|{'|'.join(_AT_WORDS)})"
# To avoid matching prose like "at some point in", a bare "point" must precede a common French TLD.
_DOT_PATTERN = rf"(?!point(?!.(?:com|fr|org)\b))(?:\.(?= )|{'|'.join(_DOT_WORDS)})"
_WORD_TO_DIGIT = {
    word: str(digit)
    for words in DIGIT_WORDS
    for digit, spellings in enumerate(words.split())
    for word in spellings.split("/")
}
_DOMAIN_PATTERN = r"[a-z0-9-]{1,63}\.[a-z0-9][\w.%+-]{0,255}+"
_LETTER_TO_DIGIT = str.maketrans("ol", "01")

# Applied in order: invisible characters, escapes, bracketed symbols, spelled-out digits, letters
# used as digits, then bare "dot", "at" and "plus". In "me at jo.doe at example.com", only the
# second "at" becomes "@".
TRANSDUCERS = [
    Transducer(re.compile(pattern), replacement)
    for pattern, replacement in [
        (r"[\xad\u200b-\u200f\u2060-\u2064\ufeff]", lambda match: ""),
        (
            r"&(?:#[0-9]{2,3}|#x[0-9a-f]{2}|commat|period|plus);",
            lambda match: unescape(match[0]),
        ),
        (r"%(?:40|2b|2e)", lambda match: unquote(match[0])),
        (
            rf" ?[\[({{<] ?({_EMAIL_SYMBOL_PATTERN}) ?[\])}}>] ?",
            lambda match: _EMAIL_SYMBOLS[match[1]],
        ),
        (
            rf"\b(?=\w{{2,6}}+\b)(?:{'|'.join(map(_build_spelled_digits_pattern, DIGIT_WORDS))})",
            _parse_spelled_digits,
        ),
        (
            r"[0-9][ .-]?[ol]++(?![a-z])",
            lambda match: match[0].translate(_LETTER_TO_DIGIT),
        ),
        (rf"([ _-]){_DOT_PATTERN}\1(?=[a-z0-9])", lambda match: "."),
        (
            rf"([ _-]){_AT_PATTERN}\1(?={_DOMAIN_PATTERN}(?!@| {_AT_PATTERN} {_DOMAIN_PATTERN}))",
            lambda match: "@",
        ),
        (r"plus(?<!\wplus) ?(?=[0-9])", lambda match: "+"),
    ]
]
