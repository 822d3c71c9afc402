"""Word lists and character statistics shared by the text scoring operators."""

import string
import unicodedata
from collections.abc import Sequence

import numpy as np

# The most common stop words in English, Spanish, French and German.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on or
    our she so that the their there they this to was we were what when which who will with would you
    al como con de del el en es esta la las lo los más no o para pero por que se su sus un una y
    au aux avec ce dans des du elle est et il je le les mais ne nous ou par pas plus pour qui son sur une vous
    als auch auf aus bei das dem den der die ein eine er für ich im ist mit nach nicht sich sie sind und von wir zu
    """.split())

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "sentence_mark",
    "exclamation",
    "symbol",
)


def _character_class(char: str) -> str:
    if char.isalpha() or unicodedata.category(char).startswith("M"):
        return "upper" if char.isupper() else "lower"
    if char.isdigit():
        return "digit"
    if char.isspace():
        return "space"
    if char in "!?¡¿":
        return "exclamation"
    return "sentence_mark" if char in ".,;:'\"-()‘’“”«»。、，" else "symbol"


_CHAR_CLASS_TABLE = np.array(
    [CHARACTER_CLASSES.index(_character_class(chr(code))) for code in range(0x10000)],
    np.uint8,
)


def character_class_ratios(text: str) -> dict[str, float]:
    """Return the ratio of each of ``CHARACTER_CLASSES``. Caseless letters count as ``lower``, and emoji as symbols."""
    class_ids = _CHAR_CLASS_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    counts = np.bincount(class_ids, minlength=len(CHARACTER_CLASSES))
    return dict(zip(CHARACTER_CLASSES, (counts / max(len(text), 1)).tolist()))


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase tokens and strip surrounding punctuation. Punctuation-only tokens become empty strings."""
    return [token.strip(PUNCTUATION) for token in text.lower().split()]


def stop_word_ratio(words: Sequence[str]) -> float:
    """Return the fraction of tokens from :func:`tokenize_words` that are stop words."""
    return sum(map(STOP_WORDS.__contains__, words)) / max(len(words), 1)
