"""Rule-based matching of certain PII spans, candidate span generation, and features for classifying candidates.

Every search is linear in the length of the text. Offsets are in code points, and end offsets are exclusive.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id")

# Keywords near a span that indicate each PII kind, and keywords that indicate a number is not PII.
CONTEXT_KEYWORDS = {
    "email": "contact contacto correo courriel email kontakt mail mailto reach write",
    "ip": "address addr client connected host ip ipv6 login server",
    "card": "amex card carte credit debit karte kreditkarte mastercard paid tarjeta visa",
    "phone": "appelez call cell fax handy llame mobile móvil phone tel telefon telephone teléfono tél téléphone",
    "iban": "account bank compte cuenta iban konto transfer",
    "national_id": "security social ssn taxpayer",
}
NON_PII_KEYWORDS = "build code doi id invoice isbn order part price ref reference section serial sku total tracking version"
CONTEXT_CHARS = 32

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_WORD_START = re.compile(rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r"@|[\[({ ](?:at|AT)[\])} ]")
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) )"
_DOMAIN = re.compile(rf" ?[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}")
_MAILBOX = re.compile(rf"(?<![\w%+-])[\w%+-]++(?:{_DOT}[\w%+-]++)*+ ?\Z")
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)")
_IBAN = re.compile(
    r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
)
_NUMBER = re.compile(r"[0-9]++(?:(?:\)[ .-]?| ?\(|[ ./-])[0-9]++)*+")
_DIGITS = re.compile(r"[0-9]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])[01]?\d\1[0-3]?\d(?!\d)|(?<!\d)[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d"
)
_WORD = re.compile(r"\w+")
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_MAX_DIGIT_GROUPS = 7


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_certain_spans(text: str) -> list[Span]:
    """Find well-formed emails, IPv4 addresses, Luhn-valid cards of 16 to 19 digits, and ``+``-prefixed phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, not shortened.
    """
    spans, position = [], 0
    # An email starts at the end of the previous one or at a word start. Trying every offset would take quadratic time.
    while text.find("@", position) >= 0 and (
        match := _EMAIL.match(text, position)
        or _EMAIL_AT_WORD_START.search(text, position)
    ):
        spans.append(Span("email", *match.span()))
        position = match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _has_valid_octets),
        (
            "card",
            _CARD,
            lambda value: 16 <= len(_extract_digits(value)) <= 19
            and passes_luhn(_extract_digits(value)),
        ),
        ("phone", _PHONE, lambda value: 8 <= len(_extract_digits(value)) <= 15),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans that loosely match one of the ``PII_KINDS``. Spans may overlap, and most are false positives."""
    for at_sign in _AT.finditer(text):
        if domain := _DOMAIN.match(text, at_sign.end()):
            if mailbox := _MAILBOX.search(
                text, max(0, at_sign.start() - 80), at_sign.start()
            ):
                yield Span("email", mailbox.start(), domain.end())
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in _IPV6.finditer(text))
    yield from (Span("iban", *match.span()) for match in _IBAN.finditer(text))
    for number in _NUMBER.finditer(text):
        if number.end() - number.start() >= 7:
            yield from _find_number_candidates(
                text, [group.span() for group in _DIGITS.finditer(text, *number.span())]
            )


def features(text: str, span: Span) -> list[float]:
    """Return a span's feature vector: format features followed by context features."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    group_lengths = list(map(len, groups))
    words_before = _WORD.findall(before.lower())[::-1]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        _is_well_formed(span.kind, value, digits),
        len(value),
        len(digits),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[:1] or -1),
        len(set(digits)),
        *(value.count(char) for char in "+(.-/ @["),
        value.count("(") != value.count(")"),
        "dot" in value.lower(),
        bool(_DATE.search(value)),
        _attachment_score(before[:-3:-1]),
        _attachment_score(after[:2]),
        _keyword_proximity(words_before, _CONTEXT_KEYWORD_SETS[span.kind]),
        _keyword_proximity(words_before, _NON_PII_KEYWORD_SET),
        _keyword_proximity(
            _WORD.findall(after.lower()), _CONTEXT_KEYWORD_SETS[span.kind]
        ),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN without spaces, which is 1 if the checksum is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_number_candidates(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """For each run of consecutive digit groups, yield one candidate per PII kind that allows its digit count."""
    for i, (start, _) in enumerate(groups):
        digit_count = 0
        for group_start, end in groups[i : i + _MAX_DIGIT_GROUPS]:
            digit_count += end - group_start
            if 13 <= digit_count <= 19:
                yield Span("card", start, end)
            if 7 <= digit_count <= 15:
                yield Span("phone", start - text.endswith(("+", "("), 0, start), end)
            if digit_count == 9:
                yield Span("national_id", start, end)


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _has_valid_octets(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    if kind == "card":
        return passes_luhn(digits)
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "national_id":
        return (
            "001" <= digits[:3] < "900"
            and digits[:3] != "666"
            and digits[3:5] != "00"
            and digits[5:] != "0000"
        )
    if kind == "email":
        tld = _WORD.findall(value)[-1]
        return tld.isalpha() and 2 <= len(tld) <= 7
    if kind == "ip":
        try:
            return not ipaddress.IPv6Address(value).is_loopback
        except ValueError:
            return False
    return value[0] in "+(0"


def _attachment_score(adjacent_chars: str) -> int:
    """Score from 0 to 3 how strongly two adjacent characters (nearest first) suggest a span is part of a longer token."""
    nearest = adjacent_chars[:1]
    second_nearest = adjacent_chars[1:]
    if nearest.isalnum():
        return 3
    if nearest.isspace():
        return int(second_nearest.isdigit())
    return 2 * second_nearest.isalnum()


def _keyword_proximity(words: list[str], keywords: frozenset[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords),
        0.0,
    )
