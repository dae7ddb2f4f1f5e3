"""String helpers for id normalization and base64 encoding compatible with other systems."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDED_BASE64 = r"\A[A-Za-z0-9+/]*+={0,2}\z"

# Map Latin letters to their base letters. Stroked and dotless letters do not decompose, so they are listed first.
_COMPOSED = "".join(
    letter for letter in map(chr, range(0xE0, 0x180)) if letter.islower()
)
_ACCENTED = "øłđħı" + _COMPOSED
_UNACCENTED = "oldhi" + "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _COMPOSED
)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only. Unicode case mapping would make distinct ids collide, e.g. ``ß`` and ``ss``."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalized_key(key: Column) -> Column:
    """Trim spaces and tabs from ``key`` and uppercase its ASCII letters. Return null if the result is empty."""
    trimmed = F.btrim(key, F.lit(" \t"))
    return F.when(trimmed != "", ascii_upper(trimmed))


def utf8_bytes(text: Column) -> Column:
    """Return the bytes of ``text``, which Spark already stores as UTF-8."""
    return text.cast("binary")


def decode_utf8(data: Column) -> Column:
    """Decode ``data`` as UTF-8, or return null if it is invalid."""
    return F.try_validate_utf8(data.cast("string"))


def to_base64(data: Column) -> Column:
    """Encode ``data`` as single-line padded standard base64. By default, Spark wraps lines at 76 characters."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def from_base64(text: Column) -> Column:
    """Decode padded standard base64, allowing line breaks. Return null for any other input.

    Spark's decoder skips invalid characters and accepts missing padding, which would hide data corruption.
    """
    unwrapped = F.replace(F.replace(text, F.lit("\r")), F.lit("\n"))
    return F.when(
        (F.octet_length(unwrapped) % 4 == 0) & unwrapped.rlike(_PADDED_BASE64),
        F.unbase64(unwrapped),
    )


def normalized_name_tokens(text: Column) -> Column:
    """Split a name into sorted lowercase tokens without accents or punctuation. Return null if there are none."""
    normalized = F.translate(
        F.regexp_replace(F.lower(text), r"[\p{M}'’]", ""), _ACCENTED, _UNACCENTED
    )
    tokens = F.sort_array(F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0))
    return F.when(text.rlike(r"[\p{L}\p{N}]"), tokens)


def consonant_skeleton(text: Column) -> Column:
    """Remove vowels and collapse repeated letters in lowercase text, as these account for most name misspellings."""
    return F.regexp_replace(F.regexp_replace(text, "[aeiouy]", ""), r"(.)\1++", "$1")
