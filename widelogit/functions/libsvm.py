"""Column expressions to validate, parse and format LIBSVM lines (``label id:value ...``).

Tokens are separated by spaces and tabs only. Feature IDs are 1-based in text and 0-based in tables.
Unlike Spark's ``libsvm`` source, these expressions accept unsorted, duplicate and 64-bit IDs and
preserve explicit zeros, all of which affect training results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from widelogit.functions.values import binary_label, entry, is_finite

# Token grammar. Possessive quantifiers keep matching linear and avoid stack overflow on long lines.
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
LABEL_TOKEN_PATTERN = rf"\A{INTEGER_PATTERN}\z"
ENTRY_TOKEN_PATTERN = rf"\A{INTEGER_PATTERN}:{NUMBER_PATTERN}(?::|\z)"

# Fast path: a single match accepts conventionally formatted lines whose numbers are too short
# to overflow. All other lines fall back to per-token validation.
SIMPLE_NUMBER_PATTERN = r"-?[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?[0-9]{1,2})?+"
SIMPLE_LINE_PATTERN = rf"\A[ \t]*+[+-]?[01](?:[ \t]++{INTEGER_PATTERN}:{SIMPLE_NUMBER_PATTERN})*+[ \t]*+\z"


def rejection_reason(line: Column) -> Column:
    """Return the reason a line is invalid for training, or null if it is valid.

    The first failing check is reported, in this order: ``blank``, ``bad_label``,
    ``label_not_binary``, ``bad_entry``.
    """
    label = _label_token(line)
    return (
        F.when(line.rlike(SIMPLE_LINE_PATTERN), F.lit(None).cast("string"))
        .when(line.isNull() | (label == ""), "blank")
        .when(~label.rlike(LABEL_TOKEN_PATTERN), "bad_label")
        .when(parse_label(line).isNull(), "label_not_binary")
        .when(~F.forall(_entry_tokens(line), _is_valid_entry_token), "bad_entry")
    )


def rejected_token_no(line: Column, reason: Column) -> Column:
    """Return the 1-based position of the token that caused ``reason``, or null if there is none."""
    first_bad_entry = F.array_position(
        F.transform(_entry_tokens(line), _is_valid_entry_token), False
    )
    return (
        F.when(reason == "bad_entry", first_bad_entry + 1)
        .when(reason != "blank", 1)
        .cast("int")
    )


def parse_label(line: Column) -> Column:
    """Parse the label of a valid line as 0 or 1."""
    return binary_label(_label_token(line).try_cast("bigint"))


def parse_features(line: Column) -> Column:
    """Parse the features of a valid line into a sparse vector, preserving their order."""
    return F.transform(
        _entry_tokens(line),
        lambda token: entry(
            F.substring_index(token, ":", 1).try_cast("bigint") - 1, _parse_value(token)
        ),
    )


def format_line(label: Column, features: Column) -> Column:
    """Format a label and sparse vector as a LIBSVM line that round-trips exactly."""
    tokens = F.transform(
        features,
        lambda e: F.concat_ws(":", e["feature_id"].cast("decimal(19)") + 1, e["value"]),
    )
    return F.concat_ws(" ", label, tokens)


def _label_token(line: Column) -> Column:
    return F.regexp_extract(line, r"[^ \t]+", 0)


def _entry_tokens(line: Column) -> Column:
    normalized_line = F.ltrim(F.replace(line, F.lit("\t"), F.lit(" ")))
    after_label = F.coalesce(F.get(F.split(normalized_line, " ", 2), 1), F.lit(""))
    return F.array_remove(F.split(after_label, " "), "")


def _parse_value(token: Column) -> Column:
    return F.substring_index(F.substring_index(token, ":", 2), ":", -1).try_cast(
        "double"
    )


def _is_valid_entry_token(token: Column) -> Column:
    return token.rlike(ENTRY_TOKEN_PATTERN) & is_finite(_parse_value(token))
