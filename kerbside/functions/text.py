"""Text normalisation for addresses, names and contact details."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    initcap,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    substring,
    translate,
    trim,
)


def to_single_line(text: Column) -> Column:
    """Replace each newline with a comma and a space."""
    return replace(text, lit("\n"), lit(", "))


def capitalize(text: Column) -> Column:
    """Title-case the first character and lowercase the rest."""
    first_char = substring(text, 1, 1)
    # Lowercase the whole string, since the casing of letters such as Greek sigma depends on the preceding letter.
    return concat(
        initcap(first_char), substr(lower(text), length(lower(first_char)) + 1)
    )


def normalise_email(email: Column) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return translate(trim(email), ascii_uppercase, ascii_lowercase)


def normalise_phone(phone: Column) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return regexp_replace(phone, "[^0-9]+", "")
