"""Logistic regression on high-dimensional sparse data, with both data and model as DataFrames."""

import sys

from pyspark import cloudpickle

from widelogit.jobs.staging import stage_dataset
from widelogit.jobs.training import training_job
from widelogit.operators.gradients import entry_gradients, feature_updates, gd_step
from widelogit.operators.index import fan_out, group_vocabulary, inverted_index
from widelogit.operators.samples import (
    explode_features,
    labelled,
    normalize_labels,
    pack_vectors,
)
from widelogit.operators.scoring import (
    attach_weights,
    margins,
    sample_loss,
    score,
    total_loss,
)
from widelogit.operators.weights import apply_updates, init_weights
from widelogit.session import build_session
from widelogit.sources.libsvm import read_libsvm, write_libsvm
from widelogit.sources.loss_file import write_loss_curve
from widelogit.training.fitting import train

__all__ = [
    "apply_updates",
    "attach_weights",
    "build_session",
    "entry_gradients",
    "explode_features",
    "fan_out",
    "feature_updates",
    "gd_step",
    "group_vocabulary",
    "init_weights",
    "inverted_index",
    "labelled",
    "margins",
    "normalize_labels",
    "pack_vectors",
    "read_libsvm",
    "sample_loss",
    "score",
    "stage_dataset",
    "total_loss",
    "train",
    "training_job",
    "write_libsvm",
    "write_loss_curve",
]

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
