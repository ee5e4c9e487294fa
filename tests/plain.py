"""Naive single-process reference implementations used to verify the library's results."""

import gzip
import io
import math
import re
import tarfile
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
ENTRY_PATTERN = rf"({INTEGER_PATTERN}):([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?::.*)?"


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def filter_valid_entries(features: list[dict | None] | None) -> list[tuple[int, float]]:
    pairs = [(entry["feature_id"], entry["value"]) for entry in features or [] if entry]
    return [
        (i, v) for i, v in pairs if i is not None and v is not None and math.isfinite(v)
    ]


def parse(line: str) -> tuple[int, list] | None:
    """Parse a LIBSVM line into ``(label, entries)``, or return None if it is invalid."""
    label, *tokens = re.findall(r"[^ \t]+", line) or [""]
    matches = [re.fullmatch(ENTRY_PATTERN, token) for token in tokens]
    if (
        not re.fullmatch(INTEGER_PATTERN, label)
        or abs(int(label)) > 1
        or not all(matches)
    ):
        return None
    entries = [(int(match[1]) - 1, float(match[2])) for match in matches]
    return (
        (max(int(label), 0), entries)
        if all(math.isfinite(v) for _, v in entries)
        else None
    )


def expected_staged_files(data_dir: str) -> dict:
    """Map each file to its latest valid archive id and ``(member_no, member_name, line_no, line)`` rows."""
    packing_by_dataset = {
        r["dataset"]: r["packing"] for r in read_rows(data_dir, "dataset_catalog")
    }
    archives = read_rows(data_dir, "dataset_archives")
    staged = {}
    for row in sorted(archives, key=lambda row: (row["fetched_at"], row["archive_id"])):
        if row["dataset"] not in packing_by_dataset or not row["content"]:
            continue
        try:
            files = [(None, gzip.decompress(row["content"]))]
            if packing_by_dataset[row["dataset"]] == "tar.gz":
                tar = tarfile.open(fileobj=io.BytesIO(files[0][1]), mode="r:")
                files = [
                    (member.name, tar.extractfile(member).read())
                    for member in tar
                    if member.isfile()
                ]
        except (OSError, EOFError, zlib.error, tarfile.TarError):
            continue
        lines = [
            (member_no, name, line_no, line.decode(errors="replace"))
            for member_no, (name, content) in enumerate(files, 1)
            for line_no, line in enumerate(content.splitlines(), 1)
        ]
        staged[row["dataset"], row["file_name"]] = row["archive_id"], lines
    return staged


def expected_staged_rows(data_dir: str) -> list[tuple]:
    return [
        (*key, *line)
        for key, (_, lines) in expected_staged_files(data_dir).items()
        for line in lines
    ]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute exact ROC AUC by comparing every positive-negative pair. Ties count as half."""
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((np.sign(differences) + 1) / 2))


@dataclass
class Dense:
    """Dense matrix of labelled samples (duplicate entries summed), with entry counts per feature."""

    ids: list[int]
    values: np.ndarray
    entries: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows: list[dict], ids: list[int] | None = None) -> "Dense":
        rows = [row for row in rows if row["label"] in (1, 0, -1)]
        if ids is None:
            ids = sorted(
                {
                    feature
                    for row in rows
                    for feature, _ in filter_valid_entries(row["features"])
                }
            )
        column_index = {feature: index for index, feature in enumerate(ids)}
        values = np.zeros((len(rows), len(ids)))
        entry_counts = np.zeros(len(ids))
        for row_index, row in enumerate(rows):
            for feature, value in filter_valid_entries(row["features"]):
                if feature in column_index:
                    values[row_index, column_index[feature]] += value
                    entry_counts[column_index[feature]] += 1
        return cls(
            ids,
            values,
            entry_counts,
            np.array([float(row["label"] == 1) for row in rows]),
        )

    def vector(self, weights: dict[int, float]) -> np.ndarray:
        return np.array([weights.get(feature, 0.0) for feature in self.ids])

    def loss(self, weights: np.ndarray) -> float:
        p = sigmoid(self.values @ weights)
        return float(
            -np.log(np.maximum(np.where(self.labels == 1, p, 1 - p), 1e-15)).sum()
        )

    def objective(
        self, weights: np.ndarray, reg: float = 0.01, l1: float = 0.0
    ) -> float:
        loss = np.logaddexp(0, (1 - 2 * self.labels) * (self.values @ weights)).sum()
        return float(
            loss + reg / 2 * self.entries @ weights**2 + l1 * np.abs(weights).sum()
        )

    def gradient(self, weights: np.ndarray, reg: float = 0.01) -> np.ndarray:
        residuals = self.labels - sigmoid(self.values @ weights)
        return residuals @ self.values - reg * self.entries * weights

    def descend(self, iterations: int, step_size: float) -> list[np.ndarray]:
        """Run gradient descent and return the weights at which each iteration's loss is evaluated."""
        history = [np.full(len(self.ids), 0.001)]
        for t in range(iterations - 1):
            history.append(
                history[-1] + step_size * 0.95**t * self.gradient(history[-1])
            )
        return history

    def minimum(self, reg: float = 0.01, l1: float = 0.0) -> float:
        """Return the minimum objective found by accelerated proximal gradient descent."""
        step_size = 1 / (
            np.linalg.norm(self.values, 2) ** 2 / 4 + reg * self.entries.max()
        )
        weights = lookahead = np.zeros(len(self.ids))
        for t in range(3000):
            updated = lookahead + step_size * self.gradient(lookahead, reg)
            updated = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
            weights, lookahead = updated, updated + t / (t + 3) * (updated - weights)
        return self.objective(weights, reg, l1)

    def sparse_minimum(self, l1: float) -> float:
        """Return the minimum L1 objective via quadratic majorization, for a few poorly scaled features."""
        weights = np.full(len(self.ids), 1e-3)
        for _ in range(5000):
            ridge = l1 / np.maximum(np.abs(weights), 1e-12)
            curvature = self.values.T @ self.values / 4 + np.diag(ridge)
            weights += np.linalg.solve(
                curvature, self.gradient(weights, reg=0) - ridge * weights
            )
        return self.objective(weights, 0, l1)
