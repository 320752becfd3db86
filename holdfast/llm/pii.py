"""PII detection and redaction: email addresses, IP addresses, card numbers and phone numbers.

Detection runs on the original text and again after deobfuscation. Matches found only in the second
pass are mapped back to their offsets in the original text.
"""

import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.deobfuscation import deobfuscate
from holdfast.llm.documents import text_or_empty
from holdfast.llm.spans import redact_spans
from holdfast.llm.tasks import map_elements

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Avoid false positives such as "Look at example.com". If a bare "at" is the only obfuscation,
# require a local part that is not purely alphabetic and one of these common top-level domains.
_BARE_AT_WORD_PATTERN = re.compile(r"[\w.%+-]++ at [\w.-]++")
_COMMON_TLDS = ("com", "org", "net", "edu", "gov", "info", "io")


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column locating the PII in each row's text.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``base`` flag
    that is true for unobfuscated matches. Spans are sorted by start, then in `PII_KINDS` order.
    Spans of different kinds may overlap, as may an obfuscated match and its unobfuscated part. Null
    or empty texts have no spans. Duplicate rows get the same spans, and empty input returns no
    rows. Runtime is linear in the text length.
    """
    return docs.withColumn(
        "spans",
        map_elements(F.make_valid_utf8(text_or_empty()), spans_in, _SPANS_SCHEMA),
    )


def redact_pii(docs: DataFrame, replacement: str = "[PII]") -> DataFrame:
    """Run `find_pii` and redact with ``replacement``. Spans still refer to the original text."""
    return find_pii(docs).withColumn(
        "text", redact_spans(F.col("text"), F.col("spans"), replacement)
    )


def spans_in(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single text, as described in `find_pii`."""
    is_base = dict.fromkeys(_detect_pii(text), True)
    deobfuscated = deobfuscate(text)
    if deobfuscated.text != text.lower():
        for kind, start, end in _detect_pii(deobfuscated.text):
            source_start, source_end = deobfuscated.source_span(start, end)
            if kind != "email" or _is_plausible_email(
                deobfuscated.text[start:end], text[source_start:source_end]
            ):
                is_base.setdefault((kind, source_start, source_end), False)
    sorted_spans = sorted(
        is_base, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
    )
    return [(*span, is_base[span]) for span in sorted_spans]


def _detect_pii(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    yield from _find_emails(text)
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            yield from (
                (kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Match each ``@domain``, then scan backwards for the local part.

    A forward scan would take quadratic time on long words.
    """
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = match.start()
        if start < match.start():
            yield "email", start, match.end()
            min_start = match.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _is_plausible_email(address: str, source_text: str) -> bool:
    local_part = address.partition("@")[0]
    tld = address.rpartition(".")[2]
    if _BARE_AT_WORD_PATTERN.fullmatch(source_text):
        return not local_part.isalpha() and tld in _COMMON_TLDS
    return tld.isalpha() and len(tld) > 1
