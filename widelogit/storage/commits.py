"""A log of numbered commit records, each marking the data written before it as committed."""

import json
from typing import Any

from pyspark.sql import SparkSession

from widelogit.storage import files


class CommitLog:
    """A folder of small, immutable JSON records, each written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = files.make_folder(spark, folder)

    def publish(self, commit_id: int, metadata: dict[str, Any]) -> None:
        """Write a commit record with JSON-serializable metadata."""
        files.publish_text(
            self._spark, self._record(commit_id), json.dumps(metadata) + "\n"
        )

    def get(self, commit_id: int) -> dict[str, Any] | None:
        """Return a commit's metadata, or ``None`` if the commit does not exist."""
        if not files.exists(self._spark, self._record(commit_id)):
            return None
        return json.loads(files.read_text(self._spark, self._record(commit_id)))

    def last_number(self) -> int:
        """Return the latest commit id, or -1 if the log is empty."""
        file_names = files.list_names(self._spark, self.folder)
        return int(file_names[-1].removesuffix(".json")) if file_names else -1

    def _record(self, commit_id: int) -> str:
        return f"{self.folder}/{commit_id:012d}.json"
