"""Intermediate tables in the cluster's shared folder.

Writing a table truncates a plan's lineage in a way that survives executor loss, and persists
nondeterministic values, such as generated ids, that could change on recomputation.
"""

import functools
import logging
import posixpath
import tempfile
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Row, SparkSession

from widelogit.storage.files import ManagedFolder, make_folder
from widelogit.storage.written import MaterializedTable

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)

_scratch_roots: dict[str, ManagedFolder] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return folder or _get_local_folder()


def new_output_path(spark: SparkSession, name: str) -> str:
    """Generate and log a unique path in the shared folder for persistent output."""
    path = posixpath.join(
        get_shared_folder(spark), "widelogit-output", f"{name}-{uuid.uuid4().hex}"
    )
    logger.warning("%s was given no output folder and writes to %s", name, path)
    return path


def new_scratch_folder(spark: SparkSession, name: str) -> ManagedFolder:
    """Return a unique folder on shared storage, removed when the application or scope ends."""
    return ManagedFolder(spark, _scope.get() or _get_scratch_root(spark), name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch data created inside a ``with`` block when it exits.

    Long-running applications need this. DataFrames built in the block may read that data, so their
    results must be saved before it exits.
    """
    folder = new_scratch_folder(spark, "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


class ScratchTable(MaterializedTable):
    """A ``MaterializedTable`` stored in a new scratch folder."""

    def __init__(self, df: DataFrame, spark: SparkSession | None = None, **options):
        self._folder = new_scratch_folder(spark or df.sparkSession, "table")
        super().__init__(df, self._folder.path, spark, **options)

    def drop(self) -> None:
        """Delete the table's files to free space before the application exits."""
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch space and return a scan of the written rows."""
    return ScratchTable(df).rows


class RollingCheckpoints:
    """Checkpoints each iteration's state and retains only the latest ``keep`` checkpoints."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._tables: deque[ScratchTable] = deque()

    @property
    def measured(self) -> Row:
        """The metrics requested through ``measures`` for the latest checkpoint."""
        return self._tables[-1].measured

    def save(self, state: DataFrame, **options) -> DataFrame:
        """Write the next state as a ``ScratchTable``, then drop the oldest if over the limit."""
        self._tables.append(ScratchTable(state, **options))
        if len(self._tables) > self._keep:
            self._tables.popleft().drop()
        return self._tables[-1].rows


@functools.cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="widelogit-")
    logger.warning(
        "%s is not set, so this local session uses %s", SHARED_FOLDER_SETTING, folder
    )
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    folder = get_shared_folder(spark)
    if folder not in _scratch_roots:
        _scratch_roots[folder] = ManagedFolder(
            spark, make_folder(spark, folder), "widelogit-scratch"
        )
        _scratch_roots[folder].remove_on_exit()
    return _scratch_roots[folder].path
