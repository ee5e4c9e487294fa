"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.plans.layout import create_local_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row rows doc keep range position line high size words copies rate target weight cell items "
    "class_id component_id goes found score label bytes spans kind value ids key capture payload "
    "leaf vector rank threshold n_dropped col count chat piece first last fault tree node digest "
    "up path index width proof block item_ids n_hit lines"
).split()

# Null, empty, whitespace-only and non-alphabetic texts, plus other edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "12 + 34",
    "x",
    "İß ǅ \U0001f600\u00a0\u2028 é\x00\ufeff",
]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return create_local_table(spark, rows, schema).withColumns(extra_columns)


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de fi go ku la me ni po ru sa te"
) -> str:
    """Generate a text of ``n_words`` synthetic words from random syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.getrandbits(40):x}"
    return " ".join(words)


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether any operator in the DataFrame's physical plan requires a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
