"""Column expressions that the text operators share."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space characters, and a word as a run of any others.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """A column as text, with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII takes the much faster built-in route."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once per row.

    An expression that is used inside a lambda is otherwise computed again for every element, even
    if an earlier ``select`` gave it a name.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bit_mask(index: Column) -> Column:
    """The long in which only the bit of that index is set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), index)


def search_strides(ordered: Column) -> Column:
    """The falling powers of two with which ``lower_bound`` steps through an array of this size."""
    powers = F.sequence(F.length(F.bin(F.size(ordered))) - 1, F.lit(0), F.lit(-1))
    return F.transform(powers, lambda power: bit_mask(power).cast("int"))


def lower_bound(ordered: Column, target: Column, strides: Column) -> Column:
    """How many elements of a sorted array are smaller than the target, by binary search."""

    def advance(last_smaller: Column, stride: Column) -> Column:
        probe = last_smaller + stride
        return F.when(F.get(ordered, probe) < target, probe).otherwise(last_smaller)

    return F.aggregate(strides, F.lit(-1), advance) + 1
