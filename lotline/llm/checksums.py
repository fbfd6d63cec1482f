"""Column expressions for validating account number checksums."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    lit,
    regexp_replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    when,
)


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits from a string."""
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Validate a payment card's Luhn checksum, which doubles every second digit from the right."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _digit_sum(reverse(digits), luhn_term) % 10 == 0


def passes_routing_check(digits: Column) -> Column:
    """Validate a US bank routing number's checksum, using the repeating weights 3, 7, 1."""
    weights = lit([3, 7, 1])
    return _digit_sum(digits, lambda digit, index: digit * weights[index % 3]) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 7064 checksum of an uppercase alphanumeric IBAN, where A maps to 10."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rearranged = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(split(rearranged, ""), lit(0), update_remainder) == 1


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(split(digits, "").cast("array<int>"), term_fn)
    return aggregate(terms, lit(0), lambda acc, x: acc + x)
