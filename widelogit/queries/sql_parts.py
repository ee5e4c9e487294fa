"""Common table expressions shared by the queries' DuckDB statements.

Those statements are simple reference implementations that the tests compare results against.
Spark never runs them.
"""

IS_LABELLED = "label IN (1, 0, -1)"
HAS_EVENT_TIME = "event_time IS NOT NULL"
EVENT_DAY = "(event_time AT TIME ZONE 'UTC')::DATE"
TRAIN_ROW_COUNT = "(SELECT count(*) FROM train_samples)"

CELLS = (
    "cells AS (FROM feature_entries WHERE feature_id IS NOT NULL AND isfinite(value))"
)
USAGE = f"""{CELLS},
usage AS (SELECT DISTINCT source_id, feature_id FROM cells WHERE source_id IS NOT NULL)"""

WEIGHTS = """weights AS (FROM model_weights WHERE isfinite(weight)),
live AS (SELECT feature_id, weight FROM weights WHERE model_name = 'live')"""

UPDATES = """updates AS (
    SELECT DISTINCT ON (update_id) * FROM weight_updates
    WHERE model_name IS NOT NULL AND feature_id IS NOT NULL AND isfinite(delta))"""

ENTRIES = """entries AS (
    SELECT sample_id, entry_no, e.feature_id, e.value
    FROM (SELECT sample_id, unnest(features) AS e, generate_subscripts(features, 1) - 1 AS entry_no
          FROM samples)
    WHERE e.feature_id IS NOT NULL AND isfinite(e.value))"""

TEXT_SAMPLES = rf"""tokenized AS (
    SELECT *, regexp_extract_all(line, '[^ \t]+') AS tokens FROM sample_lines),
checked AS (
    SELECT *,
        list_position([
            regexp_full_match(
                t, '[+-]?[0-9]{{1,18}}:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?(:.*)?')
            AND coalesce(isfinite(try_cast(split_part(t, ':', 2) AS DOUBLE)), false)
            FOR t IN tokens[2:]], false) AS bad_entry,
        CASE WHEN len(tokens) = 0 THEN 'blank'
             WHEN NOT regexp_full_match(tokens[1], '[+-]?[0-9]{{1,18}}') THEN 'bad_label'
             WHEN try_cast(tokens[1] AS BIGINT) NOT IN (1, 0, -1) THEN 'label_not_binary'
             WHEN bad_entry > 0 THEN 'bad_entry' END AS reason
    FROM tokenized),
samples AS (
    SELECT line_id AS sample_id, file_name, (try_cast(tokens[1] AS BIGINT) = 1)::INT AS y,
        [{{'feature_id': try_cast(split_part(t, ':', 1) AS BIGINT) - 1,
          'value': try_cast(split_part(t, ':', 2) AS DOUBLE)}} FOR t IN tokens[2:]] AS features
    FROM checked WHERE reason IS NULL),
{ENTRIES}"""


def samples(table: str, where: str = IS_LABELLED) -> str:
    """Build CTEs for deduplicated ``samples`` with 0/1 label ``y`` and their valid ``entries``."""
    return f"""samples AS (
    SELECT DISTINCT ON (sample_id) *,
        CASE WHEN label = 1 THEN 1 WHEN label IN (0, -1) THEN 0 END AS y
    FROM {table} WHERE {where}),
{ENTRIES}"""


def loss(margin: str) -> str:
    """Return the SQL expression for the log loss of label ``y`` at the given margin."""
    probability = f"1 / (1 + exp(-({margin})))"
    return f"-ln(greatest(if(y = 1, {probability}, 1 - {probability}), 1e-15))"


def _scored(model_names_query: str) -> str:
    return f"""{WEIGHTS},
models AS ({model_names_query}),
products AS (
    SELECT model_name, sample_id, sum(value * weight) AS product
    FROM entries JOIN weights USING (feature_id) GROUP BY ALL),
scored AS (
    SELECT *, coalesce(product, 0) AS z, 1 / (1 + exp(-z)) AS p, {loss("z")} AS loss
    FROM (SELECT *, unnest((SELECT list(model_name) FROM models)) AS model_name FROM samples)
    LEFT JOIN products USING (model_name, sample_id))"""


# ``scored`` has one row per sample and model, with margin ``z``, probability ``p`` and ``loss``.
SCORED_BY_ALL = _scored("SELECT DISTINCT model_name FROM model_weights")
SCORED_BY_LIVE = _scored("SELECT 'live' AS model_name")
SCORED_BY_BOTH = _scored("SELECT unnest(['live', 'candidate']) AS model_name")

GRADIENTS = f"""{SCORED_BY_LIVE},
gradients AS (
    SELECT *, (y - p) * value - 1e-2 * coalesce(weight, 0) AS gradient
    FROM entries JOIN scored USING (sample_id) LEFT JOIN live USING (feature_id))"""


def ranking_cte(group_by: str) -> str:
    """Build the ``ranking`` CTE with class counts and ROC AUC (from mid-ranks) per group."""
    return f"""ranked AS (
    SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY round(z, 6))
        + (count(*) OVER (PARTITION BY {group_by}, round(z, 6) + 0) - 1) / 2 AS mid_rank
    FROM scored),
ranking AS (
    SELECT {group_by}, count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
        avg(loss) AS mean_loss,
        (sum(mid_rank * y) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
            AS auc
    FROM ranked GROUP BY {group_by})"""


def single_run_cte(step_size: str) -> str:
    """Build the ``cases`` CTE for ``gradient_descent_ctes`` to train one model on all samples."""
    return f"""cases AS (
    SELECT 0 AS run, sample_id, y, true AS learns, {step_size} AS step, 1e-2 AS reg FROM samples)"""


def gradient_descent_ctes(
    num_updates: int,
    *,
    rate: str = "pow(0.95, {t})",
    visits: str = "true",
    start: str | None = None,
) -> str:
    """Build unrolled gradient descent CTEs over ``cases(run, sample_id, y, learns, step, reg)``.

    Defines ``w<t>`` (the weights after ``t`` updates) and ``losses``. Update ``t`` uses the rows
    matching the ``visits`` predicate and scales the step size by ``rate``. Both expressions may
    contain a ``{t}`` placeholder.
    """
    start = (
        start
        or "SELECT DISTINCT run, feature_id, 1e-3 AS weight FROM terms WHERE learns"
    )
    ctes = ["terms AS MATERIALIZED (FROM cases JOIN entries USING (sample_id))"]
    ctes.append(f"w0 AS MATERIALIZED ({start})")
    for t in range(num_updates + 1):
        ctes.append(f"""z{t} AS MATERIALIZED (
    SELECT run, sample_id, sum(value * weight) AS z
    FROM terms JOIN w{t} USING (run, feature_id) GROUP BY ALL)""")
        if t < num_updates:
            ctes.append(f"""w{t + 1} AS MATERIALIZED (
    SELECT run, feature_id, old.weight + {rate.format(t=t)} * coalesce(
        sum(step * ((y - 1 / (1 + exp(-z))) * value - reg * old.weight)), 0) AS weight
    FROM w{t} AS old LEFT JOIN (
        FROM terms JOIN z{t} USING (run, sample_id) WHERE learns AND {visits.format(t=t)}
    ) USING (run, feature_id)
    GROUP BY run, feature_id, old.weight)""")
    margins_query = " UNION ALL ".join(
        f"SELECT {t} AS iteration, * FROM cases LEFT JOIN z{t} USING (run, sample_id)"
        for t in range(num_updates + 1)
    )
    ctes.append(
        f"""losses AS (
    SELECT iteration, run, any_value(step) AS step,
        count(*) FILTER (learns) AS learnt, count(*) FILTER (NOT learns) AS judged,
        coalesce(sum(loss) FILTER (learns), 0) AS train_loss,
        coalesce(sum(loss) FILTER (NOT learns), 0) AS holdout_loss
    FROM (SELECT *, {loss("coalesce(z, 0)")} AS loss FROM ({margins_query})) GROUP BY iteration, run)"""
    )
    return ",\n".join(ctes)


LOSS_CURVE = "SELECT iteration, step * pow(0.95, iteration) AS step_size, train_loss AS loss FROM losses"
