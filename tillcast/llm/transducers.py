"""Text rewrites that reverse common identifier obfuscations while tracking source character offsets."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

# Cyrillic and Greek letters and typographic punctuation, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = dict(
    zip(
        "авекмнорстухіјѕԁԛԝАВЕКМНОРСТУХІЈЅ" "αικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—−。｡",
        "abekmhopctyxijsdqwABEKMHOPCTYXIJS" "aikvoptuxABEZHIKMNOPTYX" "------..",
        strict=True,
    )
)

# The digits 0 to 9 in English, Spanish, French and German.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_REPEAT_COUNTS = {"double": 2, "triple": 3}
_LETTER_TO_DIGIT = str.maketrans("OolI", "0011")
_NUMERALS = tuple("0123456789")
# Grouped by first letter, so that most words are rejected after one comparison.
_DIGIT = "(?:{})".format(
    "|".join(
        f"[{initial}{initial.upper()}](?i:{'|'.join(name[1:] for name in names)})"
        for initial, names in groupby(sorted(_DIGITS, reverse=True), itemgetter(0))
    )
)

_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punto|point|punkt)"
_OPEN = r"(?:  {0,2}[\[({<]|[\[({<]) ?"
_CLOSE = r" ?[\])}>] {0,3}"
_OBFUSCATED_AT = rf"(?:{_OPEN}(?:{_AT}|@){_CLOSE}| @ |@ |%40|[ _-](?P<bare>{_AT})[ _-])"
_OBFUSCATED_DOT = rf"(?:{_OPEN}(?:{_DOT}|\.){_CLOSE}| {_DOT} |_dot_|-dot-| \. )"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
# Common generic top-level domains, plus any two-letter country code.
_TOP_LEVEL_DOMAIN = "(?:com|org|net|edu|gov|mil|int|info|biz|dev|app|[a-z]{2})"
_DOMAIN = re.compile(
    rf"(?:{_DOMAIN_LABEL}(?:\.|(?P<hidden>{_OBFUSCATED_DOT}))){{1,8}}{_TOP_LEVEL_DOMAIN}\b",
    re.IGNORECASE,
)
_LOCAL_PART_END = re.compile(r"(?:[A-Za-z][._][A-Za-z0-9]|[A-Za-z][0-9])[A-Za-z0-9]*\Z")
_MAX_LOCAL_PART_LENGTH = 64
_CHARACTER_REFERENCE = re.compile(
    "&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus);"
)
_SPACED_OUT = re.compile(r"(?<!\S)\w(?: [\w.@+-](?!\w)){5,}")
_NUMBER_WITH_LETTERS = re.compile(
    r"[0-9OolI](?<!\w.)(?:\.?[0-9OolI])++(?P<goes_on>[\w@])?"
)
_ODDLY_GROUPED_CARD = re.compile(
    r"[0-9](?<![0-9].)[0-9]{3}([./_*]| - |  )[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
)


class Edit(NamedTuple):
    """A span of the rewritten text and the source span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class RewriteResult:
    """Rewritten text and the ordered edits that produced it."""

    text: str
    edits: list[Edit]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that corresponds to ``text[start:end]``."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        next_edit_idx = bisect_right(self.edits, position, key=attrgetter("start"))
        edit = self.edits[next_edit_idx - 1] if next_edit_idx else Edit(0, 0, 0, 0)
        if position < edit.end:
            return edit.source_start, edit.source_end
        source_position = edit.source_end + position - edit.end
        return source_position, source_position + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces pattern matches in one left-to-right pass, skipping texts with none of the ``telltales`` substrings."""

    pattern: re.Pattern
    replacement: Callable[[re.Match], str]
    telltales: tuple[str, ...] = ("",)

    def apply(self, text: str) -> RewriteResult:
        """Rewrite ``text``, recording an edit only for matches that change."""
        if not any(trigger in text for trigger in self.telltales):
            return RewriteResult(text, [])
        parts, edits, cursor, offset = [], [], 0, 0
        for match in self.pattern.finditer(text):
            if (replacement := self.replacement(match)) != match[0]:
                parts += text[cursor : match.start()], replacement
                edits.append(
                    Edit(
                        match.start() + offset,
                        match.start() + offset + len(replacement),
                        *match.span(),
                    )
                )
                cursor = match.end()
                offset = offset + len(replacement) - len(match[0])
        return RewriteResult("".join(parts) + text[cursor:], edits)


def _normalize_character(match: re.Match) -> str:
    """Convert homoglyphs, full-width or styled forms and non-Latin digits to ASCII, and remove invisible characters."""
    char = match[0]
    if unicodedata.category(char) == "Cf":
        return ""
    normalized = (
        _HOMOGLYPHS.get(char)
        or str(unicodedata.decimal(char, ""))
        or unicodedata.normalize("NFKC", char)
    )
    return normalized if normalized.isascii() else char


def _normalize_spelled_digits(match: re.Match) -> str:
    """Convert a run of spelled-out digits to a number. A single word is converted only in a numeric context."""
    digit_words = re.findall(_DIGIT, match[0].lower())
    context = match.string[max(match.start() - 7, 0) : match.end() + 7]
    if len(digit_words) > 1 or re.search(
        rf"[0-9]|\b(?:{_DOT}|plus|double|triple)\b", context, re.IGNORECASE
    ):
        return "".join(_DIGITS.get(word, word) for word in digit_words)
    return match[0]


def _normalize_digit_homoglyphs(match: re.Match) -> str:
    """Convert O, o, l and I to digits if the token has at least one real digit and no other letters."""
    is_number = not match["goes_on"] and any(map(str.isdigit, match[0]))
    return match[0].translate(_LETTER_TO_DIGIT) if is_number else match[0]


def _join_spaced_characters(match: re.Match) -> str:
    """Join space-separated characters if they look like an email address."""
    return match[0].replace(" ", "") if "@" in match[0] else match[0]


def _normalize_at_sign(match: re.Match) -> str:
    """Replace an obfuscated at sign with ``@``.

    A bare "at" is treated as prose unless a domain follows and there is further evidence: obfuscated dots, an
    email-like local part, or an uppercase "AT" after a lowercase letter.
    """
    if not match["bare"]:
        return "@"
    domain = _DOMAIN.match(match.string, match.end())
    prefix = match.string[
        max(match.start() - _MAX_LOCAL_PART_LENGTH, 0) : match.start()
    ]
    has_case_change = match["bare"].isupper() and prefix[-1:].islower()
    return (
        "@"
        if domain
        and (domain["hidden"] or has_case_change or _LOCAL_PART_END.search(prefix))
        else match[0]
    )


DEOBFUSCATION_STEPS = (
    Transducer(_CHARACTER_REFERENCE, lambda match: html.unescape(match[0]), ("&",)),
    Transducer(re.compile("[^\x00-\x9f\xc0-\u024f]"), _normalize_character),
    Transducer(
        re.compile(rf"\b{_DIGIT}(?:(?:, |[ -])?{_DIGIT})*\b"), _normalize_spelled_digits
    ),
    Transducer(
        re.compile(r"\b(double|triple) ([0-9])"),
        lambda match: match[2] * _REPEAT_COUNTS[match[1]],
        tuple(_REPEAT_COUNTS),
    ),
    Transducer(_NUMBER_WITH_LETTERS, _normalize_digit_homoglyphs, _NUMERALS),
    Transducer(
        _ODDLY_GROUPED_CARD, lambda match: match[0].replace(match[1], " "), _NUMERALS
    ),
    Transducer(_SPACED_OUT, _join_spaced_characters, (" @ ",)),
    Transducer(re.compile(r"(?:plus|Plus|PLUS)(?<!\w....) ?(?=[0-9])"), lambda _: "+"),
    Transducer(re.compile(_OBFUSCATED_AT, re.IGNORECASE), _normalize_at_sign),
    Transducer(
        re.compile(f"{_OBFUSCATED_DOT}(?=[a-z0-9])", re.IGNORECASE), lambda _: "."
    ),
)
