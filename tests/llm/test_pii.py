"""Test PII detection and masking. All addresses and numbers below are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, documents, read_texts_by_id
from tillcast.llm import queries
from tillcast.llm.pii import PII_KINDS, mask_pii, find_pii_spans


def is_luhn_valid(digits):
    weighted_digits = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(digits[::-1])
    ]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def find_reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda _, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


FUZZ_TOKENS = [
    *"a1.@ -+_(ſıİK\u200bо５",
    "255.",
    "256",
    "0000.",
    "4111 1111 ",
    "1111",
    "x@y.z",
]
FUZZ_TOKENS += [" at ", " dot ", "six ", "ſix", "sıx ", "com"]
FUZZ_TOKENS += ["&#64;", "&#1;", "&#xD800;", "double ", "Oh ", "O", "l", "a b c @ "]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FUZZ_TOKENS), max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(at)mail.example.org"),
        ("email", "jo dot doe AT example DOT co DOT uk"),
        ("email", "jo.81 at example.com"),
        ("email", "ana arroba ejemplo punto es"),
        ("email", "jo @ example . com"),
        ("email", "jоhn＠exа\u200bmple.com"),
        ("email", "ﬁona&#64;example&#46;com"),
        ("email", "&#106;o&#x40;example&period;com"),
        ("email", "j o @ e x a m p l e . c o m"),
        ("email", "jo  [at]  example  [dot]  com"),
        ("email", "jo@ example.com"),
        ("email", "jo AT example.com"),
        ("ip", "l92.O.2.1O"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one " + "1111 " * 2 + "one-one-one-one"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "4lll 1111 1111 1111"),
        ("card", "4111.1111.1111.1111"),
        ("card", "4111 - 1111 - 1111 - 1111"),
        ("phone", "+1 (2O2) 555-O143"),
        ("phone", "plus one two oh two triple five oh one double four"),
        ("phone", "plus one (202) five five five-0143"),
        ("phone", "+٤٩ drei null eins zwei drei vier fünf sechs"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "Ｓee № one two three: "
    assert find_pii_spans(f"{prefix}{disguise}; bye") == [
        (kind, len(prefix), len(prefix) + len(disguise), True)
    ]


def test_keeps_plain_span_nested_in_obfuscated_span():
    assert find_pii_spans("jоhn@example.com") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]
    assert find_pii_spans("l92.0.2.1O") == [("ip", 0, 10, True), ("ip", 1, 9, False)]


@pytest.mark.parametrize(
    "text",
    [
        "look at the dot product",
        "we met at noon. It rained",
        "see it at example.com",
        "one plus two",
        "Привет",
    ],
)
def test_ordinary_prose_is_not_flagged(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "text",
    [
        "SEE IT AT EXAMPLE.COM",
        "oh, a double 6",
        "a b c d e f g @ noon",
        "lol +1 lol lol lol",
    ],
)
def test_prose_resembling_obfuscated_pii_is_not_flagged(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", " ", "one ", "+1 ", "a at ", "( ", "l", "a ", "&#", "1111."],
)
def test_long_runs_take_linear_time(unit):
    text = f"{unit * 100_000}; @ jo@example.com"
    assert find_pii_spans(text)[0] == ("email", len(text) - 14, len(text), False)


def test_masking(spark):
    docs_df = documents(
        spark,
        [
            "mail jo [at] example.com or +1 202 555 0143.",
            "+1.2.34.56789",
            "+10.20.30.40",
            None,
        ],
    )
    actual = collect_by_id(docs_df.select("doc_id", mask_pii("text").alias("text")))
    assert [actual[i].text for i in range(4)] == [
        "mail [EMAIL] or [PHONE].",
        "[PHONE]",
        "[PHONE]",
        "",
    ]


def test_report_lists_and_counts_spans(spark, data_dir):
    actual = collect_by_id(queries.personal_data(spark, data_dir))
    for doc_id, text in read_texts_by_id(spark, data_dir).items():
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in find_reference_spans(text)
        )
        counts = (serialized_spans.count(kind) for kind in PII_KINDS)
        assert tuple(actual[doc_id]) == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert all(any(row[f"n_{kind}"] for row in actual.values()) for kind in PII_KINDS)
