"""Detect e-mail addresses, IP addresses, card numbers and phone numbers, with their offsets."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelogit.llm.expressions import bind

# Regex for each identifier kind. Lookbehinds and possessive quantifiers do not affect the matches:
# they keep the search linear and avoid JVM stack overflows on very long runs of letters or digits.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Skip the regex for a kind when the text does not contain its required character.
PREFILTER_SUBSTRINGS = {"email": "@", "phone": "+"}


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Return the ``(row, text)`` rows that contain an identifier, with their matches in ``found``.

    ``extract_matches`` searches for each kind independently, left to right and without overlaps.
    A match that fails validation is rejected, and its substrings are not retried.
    """
    validators = {"ip": _is_ip_address, "card": _is_card, "phone": _is_phone}
    text, matches = F.col("text"), []
    for kind, pattern in PATTERNS.items():
        kind_matches = extract_matches(text, kind, F.lit(pattern), validators.get(kind))
        matches.append(
            F.when(text.contains(PREFILTER_SUBSTRINGS.get(kind, "")), kind_matches)
        )
    # Drop unmatched rows with explode; a filter would be pushed down and search every text twice.
    non_empty = F.filter(
        F.array(F.flatten(F.array_compact(F.array(*matches)))), lambda x: F.size(x) > 0
    )
    return texts.select("row", "text", F.explode(non_empty).alias("found"))


def extract_matches(
    text: Column,
    kind: str,
    pattern: Column,
    validator: Callable[[Column], Column] | None = None,
) -> Column:
    """Extract all regex matches in the format ``locate_matches`` expects; null if none is valid."""
    validator = validator or F.isnotnull

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("index"),
                value.alias("value"),
                validator(value).alias("valid"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
            ),
        )

    return bind(
        F.regexp_extract_all(text, pattern, 0),
        lambda values: F.when(
            F.exists(values, lambda value: validator(value)),
            bind(
                F.split(text, pattern), lambda gaps: build_match_structs(values, gaps)
            ),
        ),
    )


def locate_matches(texts: DataFrame, matches: Column) -> DataFrame:
    """Return one row per valid match, with ``row``, ``kind``, ``value``, ``start`` and ``end``.

    Offsets are zero-based, end-exclusive and measured in code points. Input rows are deduplicated,
    with the number of copies recorded in ``rows``.
    """
    exploded = texts.select("row", F.inline(matches))
    deduplicated = exploded.groupBy(exploded.columns).agg(F.count("*").alias("rows"))
    end = (
        F.sum("advance")
        .over(Window.partitionBy("row", "kind").orderBy("index"))
        .cast("int")
    )
    return (
        deduplicated.withColumn("end", end)
        .filter("valid")
        .withColumn("start", F.col("end") - F.length("value"))
        .drop("index", "valid", "advance")
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_digits(value), is_valid_number)
