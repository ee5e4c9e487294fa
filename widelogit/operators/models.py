"""Tables of named models: picking one, or evaluating all of them in a single pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.functions.values import is_finite
from widelogit.operators.products import sample_sums
from widelogit.operators.samples import sample_metadata_columns
from widelogit.plans.layout import collect_bounded, create_local_table, union_all

# How many models share one pass over the samples. It keeps rows narrow enough for generated code.
PANEL_WIDTH = 16


def split_into_panels(items: Sequence) -> list[Sequence]:
    """Cut a sequence into runs of at most ``PANEL_WIDTH``."""
    return [items[at : at + PANEL_WIDTH] for at in range(0, len(items), PANEL_WIDTH)]


def filter_finite_weights(models: DataFrame) -> DataFrame:
    """The stored weights that count; one that is NaN or infinite is as good as absent."""
    return models.filter(is_finite("weight"))


def get_model_weights(models: DataFrame, name: str) -> DataFrame:
    """The finite weights of the model with exactly this name."""
    return (
        filter_finite_weights(models)
        .filter(F.col("model_name") == name)
        .select("feature_id", "weight")
    )


@dataclass(frozen=True)
class Panel:
    """Some models side by side, in a table with one row per feature and one column per model.

    Callbacks receive the name of a model's weight column, which also prefixes its results.
    """

    weights: DataFrame
    names: Mapping[str, str]
    max_rows: int

    def sample_sums(
        self, samples: DataFrame, **terms: Callable[[str], Column]
    ) -> DataFrame:
        """Sum each term over each sample's entries, into ``<column>_<term>`` for every model."""
        wide = {
            f"{w}_{name}": term(w) for w in self.names for name, term in terms.items()
        }
        return sample_sums(samples, self.weights, wide, self.max_rows)

    def margins(self, samples: DataFrame) -> DataFrame:
        """Replace each sample's vector by ``<column>_margin`` for every model."""
        return self.sample_sums(samples, margin=lambda w: F.col("value") * F.col(w))

    def stack(self, **fields: Callable[[str], Column]) -> Column:
        """A generator that turns a wide row into one row per model, with its ``model_name``."""
        rows = [
            F.struct(
                F.lit(name).alias("model_name"),
                *(field(w).alias(alias) for alias, field in fields.items()),
            )
            for w, name in self.names.items()
        ]
        return F.inline(F.array(*rows))


class ModelSet:
    """All models of a ``(model_name, feature_id, weight)`` table.

    Only the models' names and sizes are fetched; the weights stay distributed.
    """

    def __init__(self, models: DataFrame):
        self._models = models
        self._sizes = dict(
            sorted(collect_bounded(models.groupBy("model_name").count(), "models"))
        )

    @property
    def names(self) -> list[str]:
        """The models' names, sorted."""
        return list(self._sizes)

    def panel(self, names: Sequence[str]) -> Panel:
        """The named models side by side; a name that the table lacks is a model without weights."""
        columns = {f"model{index}": name for index, name in enumerate(names)}
        stored = F.col("model_name")
        weight = F.col("weight")
        weights = (
            filter_finite_weights(self._models)
            .filter(stored.isin(*names))
            .groupBy("feature_id")
            .agg(
                *(
                    F.max(F.when(stored == n, weight)).alias(w)
                    for w, n in columns.items()
                )
            )
        )
        return Panel(weights, columns, sum(self._sizes.get(name, 0) for name in names))

    def map_panels(self, evaluate: Callable[[Panel], DataFrame]) -> DataFrame:
        """The union of ``evaluate`` over panels that together hold every model."""
        if not self._sizes:
            # A stand-in model gives the empty result its columns.
            return evaluate(self.panel([""])).filter(F.lit(False))
        return union_all(
            evaluate(self.panel(names))
            for names in split_into_panels(list(self._sizes))
        )

    def margins(self, samples: DataFrame) -> DataFrame:
        """One row per sample and model, with ``model_name`` and ``margin`` but no vector."""
        return self.map_panels(
            lambda panel: panel.margins(samples).select(
                *sample_metadata_columns(samples),
                panel.stack(margin=lambda w: F.col(f"{w}_margin")),
            )
        )

    def complete(self, summary: DataFrame, zeros: Sequence[str]) -> DataFrame:
        """Give a per-model summary a row for every model, with 0 in the ``zeros`` columns."""
        names = create_local_table(
            summary.sparkSession, zip(self._sizes), "model_name string"
        )
        filled = {column: F.zeroifnull(column) for column in zeros}
        return names.join(summary, "model_name", "left").withColumns(filled)
