"""Scalar parameters that can change between iterations without recompiling generated code."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def runtime_parameter(value: float) -> Column:
    """Return ``value`` as a column evaluated at runtime. Requires a ``feature_id`` column.

    Spark inlines scalar literals into a stage's generated Java source, so each new step size
    produces new classes that need JIT warm-up. An array is passed by reference instead, and
    indexing it with an expression that is always 0 but opaque to the optimizer prevents constant
    folding. Every iteration then reuses the same compiled code.
    """
    return F.expr(runtime_parameter_sql(value))


def runtime_parameter_sql(value: float) -> str:
    """Return ``runtime_parameter`` as SQL, which is much faster for building long expressions."""
    return f"get(array(double('{float(value)!r}')), hash(feature_id) & 0)"
