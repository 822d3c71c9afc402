"""Column expressions for naming fragment files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_NAME_BYTES = 240
_STEM_CHARACTERS = 48
_DIGEST_CHARACTERS = 32

# Path separators, glob characters, control characters, and leading characters that mark a file as hidden.
_UNSAFE_NAME_PATTERN = r"[/\\:*?\[\]{}\p{Cntrl}]|\A[._]"


def fragment_label(family: Column, branch: Column, fragment_no: Column) -> Column:
    """Build the label ``<family>_<branch>_frag<n>.csv``, replacing spaces with underscores.

    Labels are human-readable but not unique: the series ("A B", "C") and ("A", "B C") get the same one.
    """
    label = F.concat(
        family,
        F.lit("_"),
        branch,
        F.lit("_frag"),
        fragment_no.cast("string"),
        F.lit(".csv"),
    )
    return F.replace(label, F.lit(" "), F.lit("_"))


def storage_name(label: Column, identity: Column, shared: Column) -> Column:
    """Return the storage name of a CSV file: its label, unless that is ``shared`` or not a valid file name.

    In those cases, use a sanitized stem followed by a digest of ``identity`` to avoid collisions.
    """
    stem = F.regexp_replace(
        F.regexp_replace(label, r"(?i)[.]csv\z", ""), _UNSAFE_NAME_PATTERN, "-"
    )
    digest = F.sha2(identity, 256).substr(1, _DIGEST_CHARACTERS)
    unique_name = F.concat(
        stem.substr(1, _STEM_CHARACTERS), F.lit("~"), digest, F.lit(".csv")
    )
    is_invalid = label.rlike(_UNSAFE_NAME_PATTERN) | (
        F.octet_length(label) > _MAX_NAME_BYTES
    )
    return F.when(shared | is_invalid, unique_name).otherwise(label)


def is_csv_name(file_name: Column) -> Column:
    """Check whether a file name ends in ``.csv``, ignoring case."""
    return file_name.rlike(r"(?i)[.]csv\z")
