"""Single-process reference implementations that compute each query's expected rows.

Each public function is named after a query and takes the ``Tables`` of a small data directory.
"""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np

from tests import plain
from tests.plain import Dense


class Sample:
    """A sample row with its 0/1 target ``y`` (None if unlabelled) and valid ``entries``."""

    def __init__(self, row):
        self.row = row
        self.id = row["sample_id"]
        self.source = row["source_id"]
        self.y = {1: 1, 0: 0, -1: 0}.get(row["label"])
        self.entries = plain.filter_valid_entries(row["features"])
        self.features = {feature for feature, _ in self.entries}
        self.time = row.get("event_time")

    def z(self, weights):
        return sum(
            (value * weights.get(feature, 0.0) for feature, value in self.entries), 0.0
        )

    def p(self, weights):
        return float(plain.sigmoid(np.float64(self.z(weights))))

    def loss(self, weights):
        return -math.log(max(self.p(weights) if self.y else 1 - self.p(weights), 1e-15))

    def is_right(self, weights):
        return (self.z(weights) >= 0) == self.y


class Tables:
    """In-memory tables from a data directory, filtered and deduplicated as the queries require."""

    def __init__(self, data_dir):
        def load_rows(table, dedup_key=None):
            rows = plain.read_rows(data_dir, table)
            return {row[dedup_key]: row for row in rows}.values() if dedup_key else rows

        self.train = [Sample(row) for row in load_rows("train_samples")]
        self.holdout = [Sample(row) for row in load_rows("holdout_samples")]
        self.feed = [Sample(row) for row in load_rows("sample_feed", "sample_id")]
        self.dated = [sample for sample in self.feed if sample.time]
        self.lines = [
            (row["file_name"], plain.parse(row["line"]))
            for row in load_rows("sample_lines")
        ]
        self.all_cells = load_rows("feature_entries")
        self.cells = [row for row in self.all_cells if _is_valid_row(row, "value")]
        self.updates = [
            row
            for row in load_rows("weight_updates", "update_id")
            if _is_valid_row(row, "delta")
        ]
        self.models = {
            name: {
                row["feature_id"]: row["weight"]
                for row in group
                if _is_valid_row(row, "weight")
            }
            for name, group in _group_by_key(
                (row["model_name"], row) for row in load_rows("model_weights")
            )
        }
        self.live = self.models["live"]
        source_feature_pairs = {
            (row["source_id"], row["feature_id"]) for row in self.cells
        }
        self.uses = sorted(pair for pair in source_feature_pairs if pair[0] is not None)


def _is_valid_row(row, value_col):
    return (
        row["feature_id"] is not None
        and row[value_col] is not None
        and math.isfinite(row[value_col])
    )


def _group_by_key(pairs):
    groups = defaultdict(list)
    for key, item in pairs:
        groups[key].append(item)
    return groups.items()


def _filter_labelled(samples):
    return [sample for sample in samples if sample.y is not None]


def _group_by_source(samples):
    return _group_by_key(
        (s.source, s) for s in _filter_labelled(samples) if s.source is not None
    )


def _holders(samples):
    return _group_by_key(
        (feature, sample) for sample in samples for feature in sample.features
    )


def _safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def _total_loss(samples, weights):
    return sum(sample.loss(weights) for sample in _filter_labelled(samples))


def _auc(samples, weights):
    scores, labels = np.array([(round(s.z(weights), 6), s.y) for s in samples]).T
    return plain.pairwise_auc(scores, labels) if 0 < labels.mean() < 1 else None


def _run_gradient_descent(steps, weights=(), reg=0.01):
    """Apply one gradient step per ``(samples, step_size)`` pair and return the final weights."""
    weights = dict(weights)
    for samples, step_size in steps:
        dense = Dense.of([sample.row for sample in samples])
        current = np.array([weights.get(feature, 0.001) for feature in dense.ids])
        weights |= zip(
            dense.ids, (current + step_size * dense.gradient(current, reg)).tolist()
        )
    return weights


def _train_five_iterations(samples, step_size, **options):
    return _run_gradient_descent(
        [(samples, step_size * 0.95**t) for t in range(5)], **options
    )


def init_weights(tables):
    return [
        (f, 0.001, n)
        for f, n in Counter(row["feature_id"] for row in tables.cells).items()
    ]


def attach_weights(tables):
    for row in tables.cells:
        if (feature := row["feature_id"]) in tables.live:
            yield row["sample_id"], feature, row["value"], tables.live[feature]


def margins(tables):
    products = dict(
        _group_by_key(
            (sample_id, value * w) for sample_id, _, value, w in attach_weights(tables)
        )
    )
    for sample_id in {row["sample_id"] for row in tables.all_cells}:
        yield sample_id, len(products.get(sample_id, [])), math.fsum(
            products.get(sample_id, [])
        )


def fan_out(tables):
    live_updates = [row for row in tables.updates if row["model_name"] == "live"]
    deltas = dict(
        _group_by_key((row["feature_id"], row["delta"]) for row in live_updates)
    )
    return [(source, f, sum(deltas[f])) for source, f in tables.uses if f in deltas]


def group_vocabulary(tables):
    for source, features in _group_by_key(tables.uses):
        yield from (
            (source, f, index, len(features)) for index, f in enumerate(features)
        )


def inverted_index(tables):
    return [
        (f, sources, len(sources))
        for f, sources in _group_by_key(pair[::-1] for pair in tables.uses)
    ]


def model_slices(tables):
    for source, features in _group_by_key(
        pair for pair in tables.uses if pair[1] in tables.live
    ):
        for block_no, block in _group_by_key(
            (index // 512, f) for index, f in enumerate(features)
        ):
            yield source, block_no, block, [tables.live[feature] for feature in block]


def confusion_matrix(tables):
    for name, weights in tables.models.items():
        counts = Counter(
            (s.z(weights) >= 0, s.y) for s in _filter_labelled(tables.holdout)
        )
        tp = counts[1, 1]
        fp = counts[1, 0]
        tn = counts[0, 0]
        fn = counts[0, 1]
        metrics = (
            _safe_divide(tp + tn, counts.total()),
            _safe_divide(tp, tp + fp),
            _safe_divide(tp, tp + fn),
        )
        yield name, tp, fp, tn, fn, *metrics


def roc_auc(tables):
    class_counts = Counter(sample.y for sample in tables.holdout)
    for name, weights in tables.models.items():
        yield name, class_counts[1], class_counts[0], _auc(
            _filter_labelled(tables.holdout), weights
        )


def threshold_curve(tables):
    points = [
        (round(sample.z(tables.live), 6), sample.y)
        for sample in _filter_labelled(tables.holdout)
    ]
    class_counts = Counter(y for _, y in points)
    for rank, threshold in enumerate(sorted({z for z, _ in points}, reverse=True), 1):
        predicted_positive = Counter(y for z, y in points if z >= threshold)
        tp = predicted_positive[1]
        fp = predicted_positive[0]
        yield rank, threshold, tp, fp, tp / (tp + fp), tp / class_counts[
            1
        ], fp / class_counts[0]


def calibration_table(tables):
    for name, weights in tables.models.items():
        binned = (
            (min(int(10 * s.p(weights)), 9), s)
            for s in _filter_labelled(tables.holdout)
        )
        for bin_no, group in _group_by_key(binned):
            positives = sum(s.y for s in group)
            mean_prob = statistics.fmean(s.p(weights) for s in group)
            yield name, bin_no, len(group), positives, mean_prob, positives / len(group)


def source_metrics(tables):
    for source, group in _group_by_source(tables.holdout):
        mean_loss = _total_loss(group, tables.live) / len(group)
        yield source, len(group), sum(sample.y for sample in group), mean_loss, _auc(
            group, tables.live
        )


def hardest_samples(tables):
    for source, group in _group_by_source(tables.holdout):
        group.sort(key=lambda sample: (-round(sample.loss(tables.live), 6), sample.id))
        for rank, sample in enumerate(group[:5], 1):
            yield source, rank, sample.id, sample.y, sample.z(tables.live), sample.loss(
                tables.live
            )


def compare_models(tables):
    live = tables.live
    candidate = tables.models["candidate"]
    for day, group in _group_by_key(
        (sample.time.date(), sample) for sample in _filter_labelled(tables.dated)
    ):
        n = len(group)
        loss_diffs = [sample.loss(candidate) - sample.loss(live) for sample in group]
        std_error = statistics.stdev(loss_diffs) / math.sqrt(n) if n > 1 else None
        changes = Counter(
            sample.is_right(candidate) - sample.is_right(live) for sample in group
        )
        mean_losses = _total_loss(group, live) / n, _total_loss(group, candidate) / n
        yield day, n, *mean_losses, std_error, changes[1], changes[-1]


def score_as_of(tables):
    updates = [
        row
        for row in tables.updates
        if row["model_name"] == "live" and row["emitted_at"]
    ]
    for sample in tables.dated:
        weights = dict(tables.live)
        for row in updates:
            if row["feature_id"] in weights and row["emitted_at"] <= sample.time:
                weights[row["feature_id"]] += row["delta"]
        yield sample.id, sample.time, sample.z(weights), sample.p(weights)


def explain_predictions(tables):
    for sample in tables.holdout:
        contributions = {
            f: sample.z({f: tables.live.get(f, 0.0)}) for f in sample.features
        }
        ranked = sorted(
            (-round(abs(value), 9), f)
            for f, value in contributions.items()
            if round(value, 9)
        )
        yield from (
            (sample.id, rank, f, contributions[f])
            for rank, (_, f) in enumerate(ranked[:3], 1)
        )


def convergence_check(tables):
    dense = Dense.of([sample.row for sample in tables.train])
    for name, weights in tables.models.items():
        vector = dense.vector(weights)
        penalty = 0.005 * dense.entries @ vector**2
        gradient = dense.gradient(vector)
        objective = dense.loss(vector) + penalty
        yield name, penalty, objective, math.hypot(*gradient), abs(gradient).max()


def weight_history(tables):
    dated_updates = [row for row in tables.updates if row["emitted_at"]]
    for (name, feature), group in _group_by_key(
        ((r["model_name"], r["feature_id"]), r) for r in dated_updates
    ):
        if (weight := tables.models.get(name, {}).get(feature)) is not None:
            for day, deltas in sorted(
                _group_by_key((r["emitted_at"].date(), r["delta"]) for r in group)
            ):
                weight += sum(deltas)
                yield name, feature, day, len(deltas), weight


def model_diff(tables):
    for feature in tables.live.keys() | tables.models["candidate"]:
        old = tables.live.get(feature)
        new = tables.models["candidate"].get(feature)
        if old != new:
            change_type = (
                "added" if old is None else "removed" if new is None else "changed"
            )
            yield feature, change_type, old, new, (new or 0.0) - (old or 0.0)


def top_weights(tables):
    support = {
        feature: len(group)
        for feature, group in _holders(tables.train)
        if len(group) >= 5
    }
    for name, weights in tables.models.items():
        for direction, sign in (("positive", 1), ("negative", -1)):
            ranked = sorted(
                (-abs(weights[f]), f) for f in support if sign * weights.get(f, 0) > 0
            )
            for rank, (_, feature) in enumerate(ranked[:100], 1):
                yield name, direction, rank, feature, weights[feature], support[feature]


def feature_ablation(tables):
    for feature, group in _holders(_filter_labelled(tables.holdout)):
        if tables.live.get(feature):
            ablated_weights = tables.live | {feature: 0.0}
            yield feature, len(group), _total_loss(group, tables.live), _total_loss(
                group, ablated_weights
            )


def prune_model(tables):
    cutoffs = [0.0, 0.01, 0.05, 0.1, 0.25, 0.5, 1.0]
    pruned_models = {
        cutoff: {f: w for f, w in tables.live.items() if abs(w) >= cutoff}
        for cutoff in cutoffs
    }
    loss = {
        cutoff: _total_loss(tables.holdout, pruned_models[cutoff]) for cutoff in cutoffs
    }
    best_cutoff = max(cutoff for cutoff in cutoffs if loss[cutoff] <= 1.01 * loss[0])
    return [
        (cutoff, len(pruned_models[cutoff]), loss[cutoff], cutoff == best_cutoff)
        for cutoff in cutoffs
    ]


def dataset_profile(tables):
    files = [(False, *group) for group in _group_by_key(tables.lines)]
    for is_total, name, lines in [
        *files,
        (True, "*", [line for _, line in tables.lines]),
    ]:
        valid = list(filter(None, lines))
        ids = [feature + 1 for _, entries in valid for feature, _ in entries]
        counts = (
            len(lines),
            len(valid),
            sum(label for label, _ in valid),
            len(ids),
            len(set(ids)),
        )
        max_entries = max((len(entries) for _, entries in valid), default=None)
        yield is_total, name, *counts, max_entries, max(ids, default=None)


def feature_statistics(tables):
    for feature, group in _holders(_filter_labelled(tables.train)):
        values = [
            value for sample in group for f, value in sample.entries if f == feature
        ]
        sources = {sample.source for sample in group} - {None}
        value_stats = (
            min(values),
            max(values),
            math.hypot(*values) / math.sqrt(len(values)),
        )
        yield feature, len(values), len(group), sum(s.y for s in group), len(
            sources
        ), *value_stats


def unseen_feature_coverage(tables):
    for name, weights in tables.models.items():
        for day, group in _group_by_key(
            (sample.time.date(), sample) for sample in tables.dated
        ):
            entries = [
                (sample.id, feature)
                for sample in group
                for feature, _ in sample.entries
            ]
            unseen = [entry for entry in entries if entry[1] not in weights]
            distinct_counts = len({f for _, f in unseen}), len({i for i, _ in unseen})
            yield name, day, len(group), len(entries), len(unseen), *distinct_counts


def warm_start_training(tables):
    weights = _train_five_iterations(
        tables.feed, 1 / len(_filter_labelled(tables.feed)), weights=tables.live
    )
    return [
        (feature, weight, feature not in tables.live)
        for feature, weight in weights.items()
    ]


def per_source_models(tables):
    for source, group in _group_by_source(tables.train):
        yield from (
            (source, *pair)
            for pair in _train_five_iterations(group, 1 / len(group)).items()
        )


def minibatch_training(tables):
    batches = [
        [sample for sample in tables.train if sample.id % 4 == batch]
        for batch in range(4)
    ]
    return _run_gradient_descent(
        (b, 4 * 0.95**e / len(tables.train)) for e in range(3) for b in batches
    ).items()


def step_size_probe(tables):
    steps = {factor: factor / len(tables.train) for factor in (0, 1, 2, 4, 8, 16, 32)}
    loss = {
        f: _total_loss(tables.train, _run_gradient_descent([(tables.train, step)]))
        for f, step in steps.items()
    }
    return [(f, steps[f], loss[f], f == min(loss, key=loss.get)) for f in steps]


def hyperparameter_grid(tables):
    rows = []
    for factor in (1, 2, 4):
        for reg in (0.0, 0.01, 0.1):
            weights = _train_five_iterations(
                tables.train, factor / len(tables.train), reg=reg
            )
            losses = _total_loss(tables.train, weights), _total_loss(
                tables.holdout, weights
            )
            rows.append((factor, reg, *losses))
    return [(*row, row is min(rows, key=lambda row: row[3])) for row in rows]


def stream_ingest_lines(tables):
    for (
        is_total,
        name,
        lines,
        samples,
        positives,
        entries,
        *_,
        max_index,
    ) in dataset_profile(tables):
        if not is_total:
            yield name, samples, positives, entries, lines - samples, max_index and max_index - 1


def stream_scoring(tables):
    return [
        (s.id, s.source, s.time, s.p(tables.live), int(s.z(tables.live) >= 0))
        for s in tables.feed
    ]


def stream_hourly_loss(tables):
    keyed_by_hour = (
        (s.time.replace(minute=0, second=0, microsecond=0), s)
        for s in _filter_labelled(tables.dated)
    )
    for hour, group in _group_by_key(keyed_by_hour):
        means = statistics.fmean(s.p(tables.live) for s in group), _total_loss(
            group, tables.live
        ) / len(group)
        late_count = sum(
            (s.row["received_at"] - s.time).total_seconds() > 3600 for s in group
        )
        yield hour, len(group), sum(sample.y for sample in group), *means, late_count


def stream_new_features(tables):
    for feature, group in _holders(tables.feed):
        if feature not in tables.live:
            times = [s.time for s in group if s.time]
            sources = {s.source for s in group} - {None}
            time_range = min(times, default=None), max(times, default=None)
            yield feature, len(group), len(sources), *time_range


def stream_daily_gradients(tables):
    terms = (
        (
            (s.time.date(), feature),
            (s.y - s.p(tables.live)) * value - 0.01 * tables.live.get(feature, 0.0),
        )
        for s in _filter_labelled(tables.dated)
        for feature, value in s.entries
    )
    return [(*key, len(group), sum(group)) for key, group in _group_by_key(terms)]
