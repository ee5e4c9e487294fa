"""Small tables of edge-case rows. All data, including the corrupt text, is synthetic."""

import gzip
import io
import math
import random
import tarfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# A few hours before daylight saving starts in the tests' session time zone.
START = datetime(2025, 3, 8, 22, tzinfo=UTC)
FEATURES = [
    0,
    1,
    2,
    3,
    5,
    8,
    13,
    21,
    34,
    55,
    89,
    144,
    233,
    377,
    2**32 + 1,
    2**40,
    10**17,
]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]

VALID_LINES = [
    "+1 1:1 3:2",
    "-1\t1:1   2:0.5 ",
    "  1 3:1 2:0 3:1",
    "0",
    "-0 0:1 -4:2.",
    "001 +7:.5 4294967298:-1E-2",
    "1 2:1:9 3:+2e0:any:text 4:1:",
    "0 999999999999999999:1e-300",
    "1 " + " ".join(f"{feature}:0.001" for feature in range(1, 3000)),
]
INVALID_LINES = [
    ("\N{BYTE ORDER MARK}1 1:1", "bad_label", 1),
    ("", "blank", None),
    (" \t ", "blank", None),
    ("# 1 1:1", "bad_label", 1),
    ("1.0 1:1", "bad_label", 1),
    ("\N{ARABIC-INDIC DIGIT ONE} 1:1", "bad_label", 1),
    ("1\N{NO-BREAK SPACE}1:1", "bad_label", 1),
    ("0000000000000000001 1:1", "bad_label", 1),
    ("2 broken", "label_not_binary", 1),
    ("4294967297 1:1", "label_not_binary", 1),
    ("1 2", "bad_entry", 2),
    ("1 1:1 2:", "bad_entry", 3),
    ("1 1:1 :2", "bad_entry", 3),
    ("1 1:nan", "bad_entry", 2),
    ("1 1:0,5", "bad_entry", 2),
    ("1 1:1.5f", "bad_entry", 2),
    ("1 1:1 2:1e999 x", "bad_entry", 3),
    ("1 1:" + "9" * 400, "bad_entry", 2),
    ("1 1234567890123456789:1", "bad_entry", 2),
    ("0 1:1\N{LINE SEPARATOR}", "bad_entry", 2),
    ("0 1:1\f2:1", "bad_entry", 2),
]


def make_tar(*members: tuple[str, bytes | None]) -> bytes:
    """Build a tar from ``(name, content)`` pairs plus a trailing symlink. None adds a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for name, content in members:
            info = tarfile.TarInfo(name)
            info.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            info.size = len(content or b"")
            tar.addfile(info, io.BytesIO(content or b""))
        link = tarfile.TarInfo("latest")
        link.type, link.linkname = tarfile.SYMTYPE, "elsewhere"
        tar.addfile(link)
    return buffer.getvalue()


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all query input tables to ``output_dir`` as Parquet."""
    rng = random.Random(7)
    feed = _make_feed(rng)
    tables = {
        # The two tables share ids, and some ids are negative.
        "train_samples": _make_samples(rng, range(-20, 100)),
        "holdout_samples": _make_samples(rng, range(60), extremes=[4000.0, -4000.0]),
        "sample_feed": feed + feed[::9] + [feed[3]] * 30,
        "feature_entries": _entries(rng),
        "model_weights": _models(rng),
        "weight_updates": _make_updates(rng),
        "sample_lines": _make_lines(),
        "dataset_archives": _make_archives(),
        "dataset_catalog": [
            {"dataset": name, "packing": packing, "num_features": 10}
            for name, packing in [("A", "gz"), ("B/none", "gz"), ("C", "tar.gz")]
        ],
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(
                ["The the THE cat", None, "", "naïve 4x4", "cat", "dog"]
            )
        ],
        "labels": [
            {"doc_id": n, "quality": q} for n, q in enumerate([1, 0, 1, 0, None, 2, 1])
        ],
        "embeddings": _make_embeddings(rng),
        "sample_deliveries": _make_deliveries(rng, feed),
    }
    type_overrides = {
        "label": pa.int32(),
        "quality": pa.int32(),
        "embedding": pa.list_(pa.float32()),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        schema = pa.schema(
            (f.name, type_overrides.get(f.name, f.type)) for f in table.schema
        )
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")


def _random_entry(rng: random.Random, extremes=()) -> dict:
    values = (
        [1.0] * 8
        + [rng.uniform(-2, 2)] * 8
        + [0.0, None, *NON_FINITE_VALUES, *extremes]
    )
    ids = [None, *FEATURES, *[FEATURES[0]] * 9]
    return {"feature_id": rng.choice(ids), "value": rng.choice(values)}


def _source(rng: random.Random) -> int | None:
    return rng.choice([None, 0, 0, 0, 0, 1, 2, rng.randrange(3, 50)])


def _random_timestamp(rng: random.Random) -> datetime | None:
    return None if rng.random() < 0.1 else START + timedelta(hours=rng.randrange(60))


def _make_samples(rng: random.Random, ids: range, extremes=()) -> list[dict]:
    rows = []
    for sample_id in ids:
        label = rng.choice([1, 1, 1, 1, 0, 0, 0, -1, -1, None, 2])
        vector = [_random_entry(rng, extremes) for _ in range(rng.randrange(1, 9))]
        vector.append(
            {"feature_id": 2 if label == 1 else 3, "value": rng.uniform(-0.5, 1)}
        )
        features = rng.choice([None, [], [None, *vector], *[vector] * 12])
        source_id = _source(rng)
        rows.append(
            dict(
                sample_id=sample_id, source_id=source_id, label=label, features=features
            )
        )
    return rows


def _make_feed(rng: random.Random) -> list[dict]:
    rows = _make_samples(rng, range(70))
    for index, row in enumerate(rows):
        row.update(
            event_time=_random_timestamp(rng),
            received_at=START + timedelta(hours=index),
        )
    return rows


def _make_deliveries(rng: random.Random, feed: list[dict]) -> list[dict]:
    rows = list(feed)
    for row in feed[::3] + [feed[3]] * 30:
        received_at = row["received_at"] + timedelta(days=rng.randrange(3))
        rows.append(
            row | {"received_at": received_at, "label": rng.choice([1, 1, 0, -1, None])}
        )
    rng.shuffle(rows)
    return [{"delivery_id": delivery_id, **row} for delivery_id, row in enumerate(rows)]


def _entries(rng: random.Random) -> list[dict]:
    rows = [
        {
            "sample_id": rng.randrange(150),
            "source_id": _source(rng),
            **_random_entry(rng),
        }
        for _ in range(400)
    ]
    return rows + rows[:40]


def _models(rng: random.Random) -> list[dict]:
    models = {
        "live": {feature: rng.uniform(-1, 1) for feature in FEATURES[:-4]}
        | {5: 0.0, 8: math.nan, 13: 0.25, 21: -0.25, 999: 0.5},
        "candidate": {feature: rng.uniform(-1, 1) for feature in FEATURES[2:]}
        | {13: 0.25, 34: math.inf},
        "diverged": {feature: rng.uniform(-900, 900) for feature in FEATURES[::2]},
        "broken": {0: math.nan},
    }
    return [
        {"model_name": name, "feature_id": feature, "weight": weight}
        for name, weights in models.items()
        for feature, weight in weights.items()
    ]


def _make_updates(rng: random.Random) -> list[dict]:
    rows = [
        {
            "update_id": update_id,
            "model_name": rng.choice(
                ["live"] * 6 + ["candidate", "Live", "retired", None]
            ),
            "feature_id": _random_entry(rng)["feature_id"],
            "delta": rng.choice(
                [rng.gauss(0, 0.1)] * 15 + [0.0, None, *NON_FINITE_VALUES]
            ),
            "emitted_at": _random_timestamp(rng),
        }
        for update_id in range(300)
    ]
    return rows + rows[::7]


def _make_lines() -> list[dict]:
    file_lines = [("only bad.svm", line) for line, _, _ in INVALID_LINES[:3]]
    file_lines += [("relevé.svm", line) for line, _, _ in INVALID_LINES]
    file_lines += [
        (name, line)
        for name in ("relevé.svm", "Relevé.svm", "*")
        for line in VALID_LINES
    ]
    return [
        {"line_id": index, "file_name": name, "line_no": index + 1, "line": line}
        for index, (name, line) in enumerate(file_lines)
    ]


def _make_archives() -> list[dict]:
    valid_gzip = gzip.compress(b"1 9:1\n")
    tar = make_tar(
        ("d", None), ("d/é" * 40, b"1 1:1\r\n0 2:1"), ("empty", b""), ("notes", b"hi\n")
    )
    downloads = [
        ("A", "a.gz", 1, gzip.compress(b"0 5:5\n")),
        (
            "A",
            "a.gz",
            1,
            gzip.compress(b"1 1:1\r") + gzip.compress(b"\n\n0 2:\xff\r-1 1:2"),
        ),
        ("A", "a.gz", 0, valid_gzip),
        ("A", "a.gz", 5, valid_gzip[:-3]),
        ("A", "b.gz", 0, valid_gzip),
        ("A", "b.gz", 1, gzip.compress(b"")),
        ("A", "c.gz", 0, None),
        ("A", "c.gz", 0, b""),
        ("a", "a.gz", 9, valid_gzip),
        (None, "a.gz", 9, None),
        ("B/none", "a.gz", 0, b"<html>Not found</html>"),
        ("C", "c.tar.gz", 0, gzip.compress(tar)),
        ("C", "c.tar.gz", 1, valid_gzip),
    ]
    return [
        {
            "archive_id": archive_id,
            "dataset": dataset,
            "file_name": name,
            "fetched_at": START + timedelta(hours=hours),
            "content": content,
        }
        for archive_id, (dataset, name, hours, content) in enumerate(downloads)
    ]


def _make_embeddings(rng: random.Random) -> list[dict]:
    rows = []
    for vec_id in range(40):
        vector = [rng.gauss(0, 1) for _ in range(4)]
        edge_cases = [None, [], [math.nan, None, *vector]]
        embedding = rng.choice(edge_cases + [vector] * 9)
        label = rng.choice([-3, 0, 7, 7, None])
        rows.append({"vec_id": vec_id, "embedding": embedding, "label": label})
    return rows
