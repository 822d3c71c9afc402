"""Key columns and constants shared across tables.

``ds`` is always a calendar date and ``y`` is the net sales for that date.
"""

SERIES_KEYS = ("family", "branch")
FRAGMENT_KEYS = (*SERIES_KEYS, "fragment_id")
FILE_KEYS = ("split", "file_name")

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")

MONEY_TYPE = "decimal(22,2)"
