"""Helpers for cleaning, concatenating and parsing strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnLike, column
from starloom.functions.bands import classify

UNKNOWN = "Unknown"


def title_case(text: ColumnLike) -> Column:
    """Trim, then capitalise each sequence of letters: "o'neil hl-road" becomes "O'Neil Hl-Road".

    `initcap` alone treats only spaces as word boundaries.
    """
    tokens = F.regexp_extract_all(F.trim(text), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def clean_label(text: ColumnLike, default: str = UNKNOWN) -> Column:
    """Trim a label, preserving its case, and replace null with the default."""
    return F.coalesce(F.trim(text), F.lit(default))


def concat_non_null(*parts: ColumnLike, separator: str = " ") -> Column:
    """Concatenate the non-null parts; return null if all are null."""
    return F.when(F.coalesce(*parts).isNotNull(), F.concat_ws(separator, *parts))


def composite_key(*parts: ColumnLike) -> Column:
    """Build a join key by concatenating the parts with "__" and replacing spaces with "_"; null if any part is null."""
    key = column(parts[0])
    for part in parts[1:]:
        key = F.concat(key, F.lit("__"), part)
    return F.replace(key, F.lit(" "), F.lit("_"))


def decode_letter_code(
    code: ColumnLike, labels: Mapping[str, str], default: str
) -> Column:
    """Map a case-insensitive one-letter code to its label; any other value gets the default."""
    code = column(code)
    return classify(
        (
            (code.isin(letter.upper(), letter.lower()), label)
            for letter, label in labels.items()
        ),
        default,
    )


def standardize_category(
    text: ColumnLike, labels: tuple[str, ...], default: str
) -> Column:
    """Return the canonical label matching the text, ignoring case and surrounding spaces, or else the default."""
    trimmed = F.trim(text)
    return classify(
        ((trimmed.rlike(rf"(?iu)\A\Q{label}\E\z"), label) for label in labels), default
    )


def extract_number(text: ColumnLike, pattern: str, group: int = 1) -> Column:
    """Extract a capture group of the first regex match as a double; null if there is no match or it is not numeric."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).try_cast(
        "double"
    )
