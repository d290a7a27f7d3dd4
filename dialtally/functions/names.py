"""Parse and normalize logins and person names from the dialer and payroll."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    translate,
    trim,
    upper,
)

# Accented lowercase Latin letters, keyed by their ASCII equivalent.
_ACCENTED_CHARS = {
    "a": "àáâãäåāą",
    "c": "çćč",
    "e": "èéêëēęě",
    "i": "ìíîïī",
    "l": "ł",
    "n": "ñńň",
    "o": "òóôõöøō",
    "r": "ř",
    "s": "śšş",
    "u": "ùúûüūů",
    "y": "ýÿ",
    "z": "źżž",
}
_GENERATION_SUFFIX = r"[ ,]+(?:jr|sr|ii|iii|iv)\.? *\z"


def email_login(email: Column) -> Column:
    """Return the text before the first ``@`` (all of it if absent), preserving case and spaces."""
    return substring_index(email, "@", 1)


def display_name(first_name: Column, last_name: Column) -> Column:
    """Join the first name and last initial with a space; null if either is null."""
    return concat(first_name, lit(" "), substring(last_name, 1, 1))


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, including subsequent words."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def listed_first_name(listed_name: Column) -> Column:
    """Extract the trimmed, capitalized first name from ``Last, FIRST``; null without a comma."""
    return capitalize(trim(get(split(listed_name, ","), 1)))


def plain_letters(name: Column) -> Column:
    """Lowercase a name and strip accents, punctuation, spaces and a suffix such as ``Jr``."""
    accented_chars = "".join(_ACCENTED_CHARS.values())
    ascii_chars = "".join(
        letter * len(variants) for letter, variants in _ACCENTED_CHARS.items()
    )
    without_suffix = regexp_replace(lower(name), _GENERATION_SUFFIX, "")
    return regexp_replace(
        translate(without_suffix, accented_chars, ascii_chars), r"[^\p{L}\p{N}]", ""
    )
