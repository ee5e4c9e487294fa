"""Jobs that stage datasets from downloaded archives and compute their training loss curves."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.plans.layout import run_concurrently, union_all
from widelogit.sources.archives import (
    CURRENT,
    DatasetCatalog,
    audit_archives,
    get_rejected_archives,
    unpack_archives,
)
from widelogit.sources.libsvm import load_lines
from widelogit.sources.loss_file import write_loss_curve
from widelogit.sources.tables import write_table
from widelogit.storage.scratch import materialize
from widelogit.training.fitting import compute_group_loss_curves


class UnknownDatasetError(ValueError):
    """Raised when asked to stage a dataset that is not in the catalog."""


def dataset_folder(root: str, dataset: str) -> str:
    """Return a dataset's directory under ``root``, URL-encoding the name to make it path-safe."""
    return f"{root}/dataset-{quote(dataset, safe='')}"


def stage_dataset(
    archives: DataFrame, catalog: DatasetCatalog, dataset: str, root: str
) -> DataFrame:
    """Stage one dataset; see ``stage_datasets``."""
    return stage_datasets(archives, catalog, [dataset], root)


def stage_datasets(
    archives: DataFrame, catalog: DatasetCatalog, datasets: Sequence[str], root: str
) -> DataFrame:
    """Extract the given datasets' current archives and return the lines read back from storage.

    Writes two tables to each dataset's directory: ``lines``, and ``refused`` for missing or corrupt
    archives. Both are fully overwritten. Every archive is read in full, so corruption is reported
    even if a later download supersedes the corrupt archive.
    """
    if unknown := [name for name in datasets if name not in catalog]:
        raise UnknownDatasetError(
            f"{unknown} not in the catalog, which has {sorted(catalog)}"
        )
    archives = archives.filter(F.col("dataset").isin(*datasets))
    audit = materialize(audit_archives(archives, catalog))
    current = audit.filter(F.col("status") == CURRENT)
    table_builders = {
        "lines": lambda predicate: unpack_archives(
            archives.filter(predicate), current.filter(predicate)
        ),
        "refused": lambda predicate: get_rejected_archives(
            archives.filter(predicate), audit
        ),
    }

    def write_dataset_table(table: str, dataset: str) -> DataFrame:
        df = table_builders[table](F.col("dataset") == dataset)
        return write_table(df, f"{dataset_folder(root, dataset)}/{table}")

    write_tasks = [
        partial(write_dataset_table, table, dataset)
        for table in table_builders
        for dataset in datasets
    ]
    staged_lines = run_concurrently(archives.sparkSession, write_tasks)[: len(datasets)]
    return (
        union_all(staged_lines) if staged_lines else unpack_archives(archives, current)
    )


def stage_and_train(
    archives: DataFrame,
    catalog: DatasetCatalog,
    root: str,
    iterations: int,
    step_size: Column,
) -> DataFrame:
    """Stage every dataset, then train a model and write ``loss.txt`` for each.

    ``step_size`` is an expression over ``samples``, the dataset's valid line count. Parsed samples
    and invalid lines are written to ``<root>/parsed``. Returns the loss curves of all datasets.
    """
    lines = stage_datasets(archives, catalog, list(catalog), root)
    samples = load_lines(lines, f"{root}/parsed").samples
    curves = materialize(
        compute_group_loss_curves(samples, "dataset", iterations, step_size)
    )
    for dataset in catalog:
        curve = curves.filter(F.col("dataset") == dataset)
        write_loss_curve(curve, f"{dataset_folder(root, dataset)}/loss.txt")
    return curves
