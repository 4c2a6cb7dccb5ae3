"""String cleaning, strict parsing and hashing. Malformed values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    java_method,
    lit,
    nullif,
    regexp_replace,
    sha2,
    substring,
    translate,
    upper,
    when,
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def empty_as_null(column: Column | str) -> Column:
    return nullif(column, lit(""))


def digits_of(column: Column | str) -> Column:
    return regexp_replace(column, "[^0-9]", "")


def bare_letters(column: str) -> Column:
    """Normalize a name by uppercasing it and stripping accents and non-letter characters."""
    # Spark has no function for Unicode decomposition (NFD), but it ships with ICU, which does.
    icu_method = (lit("com.ibm.icu.text.Normalizer"), lit("decompose"))
    decomposed = java_method(*icu_method, upper(column), lit(False))
    return when(isnotnull(column), regexp_replace(decomposed, r"\P{L}", ""))


def strict_date(column: str) -> Column:
    """Parse a valid date in exact yyyy-MM-dd format. A plain cast would also accept '2025-1' or trailing text."""
    return when(col(column).rlike(_ISO_DATE), col(column).try_cast("date"))


def strict_amount(column: str) -> Column:
    """Parse digits with an optional minus sign and fraction. A plain cast would also accept '1e3' or 'NaN'."""
    return when(col(column).rlike(_PLAIN_NUMBER), col(column).try_cast("double"))


def sha256(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of UTF-8 text, or null for null input."""
    return sha2(text, 256)


def hash_row(*values: Column | str) -> Column:
    """Return the SHA-256 of the '|'-delimited values. Nulls become empty strings to preserve field positions."""
    return sha256(concat_ws("|", *(coalesce(value, lit("")) for value in values)))


def passes_luhn(digits: Column, length: int) -> Column:
    """Check whether a string of `length` digits ends in a valid Luhn check digit."""
    checksum = lit(0)
    for position in range(1, length + 1):
        digit = substring(digits, position, 1)
        # Double every second digit from the right and sum the digits of the result.
        weighted = (
            translate(digit, "0123456789", "0246813579")
            if (length - position) % 2
            else digit
        )
        checksum += weighted.try_cast("int")
    return checksum % 10 == 0
