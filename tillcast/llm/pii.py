"""Detect and mask email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Each text is scanned as is, then again after each deobfuscation step in :mod:`tillcast.llm.transducers`.
Matches in rewritten text are mapped back, so span offsets always refer to the original text.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.corpus import map_rows, sanitize_utf8, values
from tillcast.llm.transducers import DEOBFUSCATION_STEPS, RewriteResult
from tillcast.session import ensure_parallelism


class Span(NamedTuple):
    """A PII match at code points ``[start, end)``. ``disguised`` is true if it was found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    """Return whether the number has 16 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(text)
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


# Also consumes local parts without a domain, which keeps the search linear on long runs of letters.
_EMAIL_OR_NAME = re.compile(
    r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)

# PII kind -> (trigger characters, pattern, validator). The search is skipped if no trigger character is present.
_DETECTORS = {
    "email": ("@", _EMAIL_OR_NAME, lambda text: "@" in text),
    "ip": (
        "0123456789",
        re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    "card": ("0123456789", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}
PII_KINDS = tuple(_DETECTORS)


def find_pii(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, spans`` for every row, regardless of id; see :func:`find_pii_spans`. Null text has no spans."""
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    texts = ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
    )
    return map_rows(
        texts,
        lambda rows: ((doc_id, find_pii_spans(text)) for doc_id, text in rows),
        schema,
    )


def mask_pii(text: Column | str) -> Column:
    """Replace each PII match with a placeholder such as ``[EMAIL]``. Null becomes an empty string."""

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_mask_spans(value, find_pii_spans(value)) for value in values(texts)),
            pa.string(),
        )

    return mask_batch(sanitize_utf8(text))


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted by kind (in ``PII_KINDS`` order) and then by position.

    Plain matches are the leftmost non-overlapping matches of each kind that pass validation, and are always kept.
    An obfuscated match is included unless another span of the same kind contains it.
    """
    plain_matches = set(_detect(text))
    matches, rewrites = set(plain_matches), []
    for transducer in DEOBFUSCATION_STEPS:
        rewrite = transducer.apply(text)
        if rewrite.edits:
            text = rewrite.text
            rewrites.append(rewrite)
            matches.update(
                (kind, *_map_to_source_span(rewrites, start, end))
                for kind, start, end in _detect(text)
            )
    spans, max_end = [], dict.fromkeys(PII_KINDS, 0)
    for kind, start, end in sorted(matches, key=lambda span: (span[1], -span[2])):
        if (kind, start, end) in plain_matches or end > max_end[kind]:
            spans.append(
                Span(kind, start, end, (kind, start, end) not in plain_matches)
            )
            max_end[kind] = max(max_end[kind], end)
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (trigger_chars, pattern, is_valid) in _DETECTORS.items():
        if any(char in text for char in trigger_chars):
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _map_to_source_span(
    rewrites: list[RewriteResult], start: int, end: int
) -> tuple[int, int]:
    for rewrite in reversed(rewrites):
        start, end = rewrite.source_span(start, end)
    return start, end


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's placeholder."""
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= offset:
            parts += text[offset : span.start], f"[{span.kind.upper()}]"
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]
