"""Schemas for input tables and the DataFrames passed between jobs."""

FEATURES_TYPE = "array<struct<feature_id: bigint, value: double>>"
WEIGHTS_SCHEMA = "feature_id bigint, weight double"
LOSS_CURVE_SCHEMA = "iteration int, step_size double, loss double"

_SAMPLES_SCHEMA = (
    f"sample_id bigint, source_id bigint, label int, features {FEATURES_TYPE}"
)
_FEED_SCHEMA = f"{_SAMPLES_SCHEMA}, event_time timestamp, received_at timestamp"

TABLE_SCHEMAS = {
    "dataset_catalog": "dataset string, packing string, num_features bigint",
    "dataset_archives": (
        "archive_id bigint, dataset string, file_name string, fetched_at timestamp, content binary"
    ),
    "sample_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "train_samples": _SAMPLES_SCHEMA,
    "holdout_samples": _SAMPLES_SCHEMA,
    "sample_feed": _FEED_SCHEMA,
    "sample_deliveries": f"delivery_id bigint, {_FEED_SCHEMA}",
    "feature_entries": "sample_id bigint, source_id bigint, feature_id bigint, value double",
    "model_weights": f"model_name string, {WEIGHTS_SCHEMA}",
    "weight_updates": (
        "update_id bigint, model_name string, feature_id bigint, delta double, emitted_at timestamp"
    ),
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
