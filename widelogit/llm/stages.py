"""Run pipeline stages, skipping those whose stored output is up to date."""

import json
import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.llm.reports import observe_metrics, reporting
from widelogit.sources.tables import write_table
from widelogit.storage import files
from widelogit.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)


def run_stage(
    spark: SparkSession,
    build_result: Callable[[], DataFrame],
    source: str,
    target: str,
    settings: Any,
) -> dict[str, Any]:
    """Write ``build_result()``, derived from the ``source`` table and the settings, to ``target``.

    Logs and returns the stage's metrics. The manifest ``<target>.json`` stores them along with the
    JSON-serializable settings and both table fingerprints. The stage is skipped only if the
    settings and fingerprints match the manifest, so changed input or a partial write reruns it.
    """
    inputs = json.loads(
        json.dumps({"source": fingerprint_table(spark, source), "settings": settings})
    )
    manifest = _read_record(spark, f"{target}.json")
    if manifest.get("basis") != inputs or manifest["target"] != fingerprint_table(
        spark, target
    ):
        with scratch_scope(spark), reporting() as report:
            write_table(observe_metrics(build_result(), rows=F.count("*")), target)
        manifest = {
            "basis": inputs,
            "target": fingerprint_table(spark, target),
            "report": report,
        }
        files.write_text(spark, f"{target}.json", json.dumps(manifest, indent=2) + "\n")
    logger.info("%s: %s", target, manifest["report"])
    return manifest["report"]


def fingerprint_table(spark: SparkSession, path: str) -> str | None:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    if not files.exists(spark, path):
        return None
    file_listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return file_listing.agg(
        F.format_string("%d files, %016x", F.count("*"), digest)
    ).first()[0]


def _read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    try:
        return (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
    except json.JSONDecodeError:
        logger.warning("%s is incomplete, so its stage runs again", path)
        return {}
