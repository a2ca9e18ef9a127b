"""String expressions for message templates, error signatures, routes and other text processing."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    sha2,
    substring,
    substring_index,
    translate,
    trim,
    unhex,
    when,
)

# Patterns for the variable parts of a log message, and the masks that replace them.
_UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_NUMBER = r"\p{Nd}+"
UUID_MASK = "<UUID>"
NUMBER_MASK = "<NUM>"

# Unicode whitespace, as a regex and as literal characters. Excludes four control characters Python treats as spaces.
_SPACE = r"\p{IsWhite_Space}"
_WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
# Java lookbehind uses whole code points only if the pattern has a character above U+FFFF, hence the Deseret letter.
_WORD_CHARACTER = "[\\p{L}\\p{Nd}_\N{DESERET CAPITAL LETTER LONG I}]"
_WHOLE_UUID = f"{_UUID}(?<!{_WORD_CHARACTER}.{{36}})(?!{_WORD_CHARACTER})"

_HASH_DIGITS = 16


def replace_literals(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply the literal replacements to ``text`` in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Avoids the seconds ``lower`` spends loading case tables on each executor."""
    return when(
        text.rlike("[A-Z]"), translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(text)


def is_blank(text: Column) -> Column:
    """True if ``text`` is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(f"[^{_SPACE}]")


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(_WHITE_SPACE))


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove ``suffix`` from the end of ``text``, if present."""
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def short_hash(text: Column) -> Column:
    """Return the first 16 lowercase hex digits of the SHA-256 hash of the UTF-8 text."""
    return substring(sha2(text, 256), 1, _HASH_DIGITS)


def message_template(message: Column) -> Column:
    """Mask UUIDs and numbers and collapse whitespace, so that similar messages share a template."""
    uuids_masked = when(
        message.contains("-"), regexp_replace(message, _WHOLE_UUID, UUID_MASK)
    ).otherwise(message)
    numbers_masked = regexp_replace(uuids_masked, _NUMBER, NUMBER_MASK)
    return trim(regexp_replace(numbers_masked, f"{_SPACE}+", " "))


def template_signature(template: Column) -> Column:
    """Hash a template to a signature of 16 uppercase hex digits."""
    return F.hex(unhex(short_hash(template)))


def error_signature(message: Column) -> Column:
    """Return the signature of a message's template, or null for a blank message."""
    return when(~is_blank(message), template_signature(message_template(message)))


def normalize_route(request_path: Column | str) -> Column:
    """Strip the query string from a request path and mask its numeric ids."""
    return regexp_replace(substring_index(request_path, "?", 1), "[0-9]+", NUMBER_MASK)


def distinct_words(text: Column) -> Column:
    """Return the distinct words in ``text``. Each Chinese or Japanese character counts as a separate word."""
    pattern = r"[\u3040-\u9fff]|[\p{L}\p{M}&&[^\u3040-\u9fff]]+"
    return array_distinct(regexp_extract_all(text, lit(pattern), 0))


def is_standard_base64(encoded: Column, decoded: Column) -> Column:
    """True if ``encoded`` is standard, padded base64. ``decoded`` is the output of Spark's lenient decoder.

    Ignoring spaces, tabs and line breaks, the length and padding must be exactly what the decoded size requires.
    """
    num_bytes = octet_length(decoded)
    padding = pmod(-num_bytes, lit(3))

    def has_valid_length_and_padding(text: Column) -> Column:
        return (octet_length(text) * 3 == (num_bytes + padding) * 4) & text.endswith(
            repeat(lit("="), padding)
        )

    return has_valid_length_and_padding(encoded) | has_valid_length_and_padding(
        translate(encoded, " \t\r\n", "")
    )
