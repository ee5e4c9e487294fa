"""Repair conversation structure with minimum-cost edits.

Window functions detect each row's fault. The edits form a shortest path through the lattice in
``edit_lattice``, found by the auction algorithm from a two-character code per row, not the text.

A task holds at most one chunk (the ``piece`` column) of a conversation at a time. Most
conversations fit in one chunk and need one shuffle. Longer ones are split, and each chunk is
summarized by its shortest paths between all pairs of states. These summaries become the layers of
a shorter lattice, recursively, until one chunk remains. A top-down pass then resolves the states
at chunk boundaries, so the result is identical to that of a single search.
"""

import functools
import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from widelogit.llm import edit_lattice as lattice
from widelogit.llm.auction import Arc, Auction, Layer, contract_layers
from widelogit.llm.batching import limit_arrow_batch_bytes
from widelogit.llm.edit_lattice import DELETE, END, INSERT, START, Costs
from widelogit.llm.expressions import WHITESPACE, text_or_empty
from widelogit.plans.lookup import prepare_join_side, skew_join
from widelogit.plans.windows import running_totals
from widelogit.storage.scratch import ScratchTable, materialize

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
SENTENCE_ENDS = [".", "!", "?"]
# Allowed pairs of consecutive roles, by first letter.
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]

_SORT_COLUMNS = ["turn", "role", "text"]
_CHUNK_KEYS = ["chat", "piece"]
_LAYER_TYPE = "array<array<struct<target: int, cost: long>>>"
_STATES_TYPE = "array<struct<origin: int, goal: int>>"
_PLAN_TYPE = (
    "struct<cost: long, steps: array<struct<edit: string, role: string, place: int>>>"
)
_COUNT_COLUMNS = [*FAULTS, "illegal", "cost"]


class ConversationRepair:
    """Minimum-cost repair of conversations stored as ``(conv_id, turn, role, text)`` rows.

    A valid conversation is either empty, or an optional system row followed by one or more
    user/assistant exchanges. Roles are matched by first letter. A row's fault is the first that
    applies: ``blank`` (empty or only ASCII whitespace), ``duplicate`` (same role and text as an
    earlier row) or ``truncated`` (no sentence-ending punctuation). Edits keep a row (K), reassign
    its role (R), delete it (D) or insert an empty row (I). Blank and duplicate rows are always
    deleted. Cost ties go to the lexicographically smallest sequence of edit codes.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as
    empty, and rows with a null ID form one conversation. Identical rows count as duplicates. Texts
    and conversations may be any length; the chunk size ``piece_rows`` does not affect results.
    Empty input returns no rows.
    """

    def __init__(self, turns: DataFrame, costs: Costs = Costs(), piece_rows: int = 64):
        if piece_rows < 2:
            raise ValueError("a piece must have room for two rows")
        self._costs = costs.checked()
        self._piece_rows = piece_rows
        df = turns.select(
            # Wrap the ID in a struct to make the join key null-safe.
            F.struct("conv_id").alias("chat"),
            F.col("turn").cast("long"),
            *(text_or_empty(name).alias(name) for name in ("role", "text")),
        )
        sizes = df.groupBy("chat").count().where(F.col("count") > piece_rows)
        sizes = ScratchTable(
            sizes, measures=[F.zeroifnull(F.max("count")).alias("most")]
        )
        self._most_pieces = -(-sizes.measured.most // piece_rows)
        if self._most_pieces:
            long_chats = sizes.rows.select("chat")
            long_chat_chunks = self._cut_pieces(
                skew_join(df, long_chats, "chat", "left_semi")
            )
            chunks = _build_single_chunks(
                skew_join(df, long_chats, "chat", "left_anti")
            ).unionByName(long_chat_chunks)
        else:
            chunks = _build_single_chunks(df)
        self._pieces = chunks.withColumn("plan", self._plan())

    def repaired(self) -> DataFrame:
        """Return the repaired rows: ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

        Each also has the ``edit`` applied and the original row's ``source_turn`` and ``fault``.
        """
        chunks = materialize(
            self._pieces.select(*_CHUNK_KEYS, "pieces", _repaired_rows().alias("kept"))
        )
        sizes = chunks.where(F.col("pieces") > 1).select(
            *_CHUNK_KEYS, F.size("kept").alias("size")
        )
        sizes = running_totals(sizes, ["chat"], ["piece"], {"rows": F.col("size")})
        offsets = prepare_join_side(
            sizes.selectExpr(*_CHUNK_KEYS, "running_rows - size AS before")
        )
        df = chunks.join(offsets, _CHUNK_KEYS, "left").select("*", F.posexplode("kept"))
        return df.selectExpr(
            "chat.conv_id", "coalesce(before, 0) + pos AS turn", "col.*"
        )

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` summarizing the faults found and edits applied.

        ``gaps`` counts missing turn numbers and is null on long overflow. Each fault has a count
        column, and ``illegal`` counts invalid role transitions between adjacent rows. ``cost`` is
        the total edit cost and ``audit`` is the sequence of edit codes. ``repaired_sha256`` is the
        digest of the repaired rows formatted as ``role:text`` lines.
        """
        summaries = self._pieces.select(*_CHUNK_KEYS, "pieces", *_summary_columns())
        single_chunk_totals = summaries.where(F.col("pieces") == 1)
        totals = single_chunk_totals.withColumn(
            "repaired_sha256", F.sha2("transcript", 256)
        )
        if self._most_pieces:
            multi_chunk_totals = _merge_chunk_summaries(
                materialize(summaries.where(F.col("pieces") > 1))
            )
            totals = totals.select(multi_chunk_totals.columns).union(multi_chunk_totals)
        missing_turns = F.try_subtract(
            F.col("last_turn") - (F.col("turns") - 1), "first_turn"
        )
        gaps = F.when(F.col("turns") == 0, 0).otherwise(missing_turns).alias("gaps")
        return totals.select(
            "chat.conv_id", gaps, *_COUNT_COLUMNS, "audit", "repaired_sha256"
        )

    def _cut_pieces(self, df: DataFrame) -> DataFrame:
        """Split long conversations into chunks without collecting or sorting any in one task."""
        # Identical rows are interchangeable, so any tiebreaker can spread them across partitions.
        df = materialize(df.withColumn("copy", F.monotonically_increasing_id()))
        df = running_totals(df, ["chat"], [*_SORT_COLUMNS, "copy"], {"n": F.lit(1)})
        message_hash = F.sha2(F.concat(F.sha2("role", 256), "text"), 256)
        df = materialize(
            df.withColumns({"position": F.col("running_n") - 1, "said": message_hash})
        )

        by_message = df.groupBy("chat", "said")
        first_positions = by_message.agg(
            F.min("position").alias("first"), F.count("*").alias("times")
        )
        first_positions = first_positions.where(F.col("times") > 1).drop("times")
        previous_rows = df.select(
            "chat", F.col("running_n").alias("position"), _row_context().alias("last")
        )
        df = skew_join(df, first_positions, ["chat", "said"], "left")
        df = df.join(
            prepare_join_side(previous_rows), ["chat", "position"], "left"
        ).withColumns(
            {
                "piece": F.expr(f"position div {self._piece_rows}"),
                "pieces": F.expr(f"(total_n - 1) div {self._piece_rows} + 1"),
            }
        )
        chunks = materialize(_aggregate_chunks(df))
        return chunks.join(prepare_join_side(self._borders(chunks)), _CHUNK_KEYS)

    def _borders(self, chunks: DataFrame) -> DataFrame:
        """Find each chunk's entry (``origin``) and exit (``goal``) states on the shortest path."""
        costs = self._costs
        layer = _make_row_udf(
            lambda kinds: _serialize_layer(lattice.summary_of(kinds, costs)),
            _LAYER_TYPE,
        )("kinds")
        level = chunks.select(*_CHUNK_KEYS, layer.alias("layer"))
        levels = []
        n_chunks = self._most_pieces
        fan_in = self._piece_rows
        while n_chunks > 1:
            child_layers = F.sort_array(F.collect_list(F.struct("piece", "layer")))[
                "layer"
            ].alias("parts")
            parent_chunk = F.expr(f"piece div {fan_in}").alias("piece")
            levels.append(
                materialize(level.groupBy("chat", parent_chunk).agg(child_layers))
            )
            layer = _make_row_udf(
                lambda layers: _serialize_layer(
                    contract_layers(_deserialize_layers(layers))
                ),
                _LAYER_TYPE,
            )("parts")
            level = levels[-1].select(*_CHUNK_KEYS, layer.alias("layer"))
            n_chunks = -(-n_chunks // fan_in)

        child_states = F.posexplode(
            _make_row_udf(_find_boundary_states, _STATES_TYPE)(
                "parts", "origin", "goal"
            )
        )
        boundaries = None
        for level in reversed(levels):
            level = (
                _with_terminal_states(level)
                if boundaries is None
                else level.join(boundaries, _CHUNK_KEYS)
            )
            exploded_df = level.select(*_CHUNK_KEYS, child_states)
            boundaries = exploded_df.selectExpr(
                "chat", f"piece * {fan_in} + pos AS piece", "col.*"
            )
        return boundaries

    def _plan(self) -> Column:
        """Build a chunk's edit plan: ``cost`` and ``steps``, where ``place`` is the row index."""
        costs = self._costs

        def plan_edits(kinds: str, origin: int, goal: int) -> tuple[int, list[tuple]]:
            route = Auction(lattice.build_layers(kinds, costs), goal).route(origin)
            return route.cost, [
                (*step, None if step.edit == INSERT else row_index)
                for row_index, arc in enumerate(route.arcs)
                for step in arc.label
            ]

        return _make_row_udf(plan_edits, _PLAN_TYPE, remember=True)(
            "kinds", "origin", "goal"
        )


def _build_single_chunks(df: DataFrame) -> DataFrame:
    """Build one chunk per short conversation. All steps share a single shuffle."""
    turn_window = Window.partitionBy("chat").orderBy(*_SORT_COLUMNS)
    order_columns = {
        "position": F.row_number().over(turn_window),
        "last": F.lag(_row_context()).over(turn_window),
    }
    first_position = F.min("position").over(Window.partitionBy("chat", "role", "text"))
    chunk_columns = {
        "first": first_position,
        "piece": F.lit(0).cast("long"),
        "pieces": F.lit(1).cast("long"),
    }
    return _with_terminal_states(
        _aggregate_chunks(df.withColumns(order_columns).withColumns(chunk_columns))
    )


def _with_terminal_states(chunks: DataFrame) -> DataFrame:
    return chunks.withColumns({"origin": F.lit(START), "goal": F.lit(END)})


def _row_context() -> Column:
    """Return a struct of the turn number and role initial, used to validate the next row."""
    return F.struct("turn", F.left("role", F.lit(1)).alias("initial"))


def _aggregate_chunks(df: DataFrame) -> DataFrame:
    """Classify rows and aggregate them into each chunk's ``rows``, ``kinds`` and counts.

    Expects ``last`` (the previous row's context) and ``first`` (the position of the first row with
    the same role and text).
    """
    trimmed_text = F.rtrim("text", F.lit(WHITESPACE))
    initial = _row_context()["initial"]
    fault = (
        F.when(trimmed_text == "", BLANK)
        .when(F.col("first") < F.col("position"), DUPLICATE)
        .when(~F.right(trimmed_text, F.lit(1)).isin(SENTENCE_ENDS), TRUNCATED)
    )
    kind = F.concat(
        F.when(initial.isin(*lattice.INITIALS), initial).otherwise(lattice.OTHER),
        F.when(F.isnull("fault"), lattice.SOUND)
        .when(F.col("fault") == TRUNCATED, lattice.CUT_SHORT)
        .otherwise(lattice.UNUSABLE),
    )
    row = F.struct(
        F.col("position").cast("long"), *_SORT_COLUMNS, "fault", kind.alias("kind")
    )
    is_new_turn = F.isnotnull("turn") & ~F.col("turn").eqNullSafe(F.col("last.turn"))
    chunks = df.withColumn("fault", fault).groupBy(*_CHUNK_KEYS, "pieces")
    chunks = chunks.agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        F.count_if(is_new_turn).alias("turns"),
        F.count_if(
            ~F.concat("last.initial", initial).isin(VALID_ROLE_TRANSITIONS)
        ).alias("illegal"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in FAULTS),
    )
    end_marker = F.when(F.col("piece") == F.col("pieces") - 1, lattice.CLOSING)
    return chunks.withColumn("kinds", F.concat_ws("", "rows.kind", end_marker))


def _repaired_rows() -> Column:
    """Return a chunk's rows after applying its edit plan."""

    def apply_edit(step: Column) -> Column:
        row = F.get("rows", step["place"])
        return F.struct(
            F.coalesce(step["role"], row["role"]).alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
            step["edit"].alias("edit"),
            row["turn"].alias("source_turn"),
            row["fault"].alias("fault"),
        )

    return F.transform(
        F.filter("plan.steps", lambda step: step["edit"] != DELETE), apply_edit
    )


def _summary_columns() -> list[Column | str]:
    lines = F.transform(
        _repaired_rows(), lambda row: F.concat_ws(":", row["role"], row["text"])
    )
    return [
        F.array_min("rows.turn").alias("first_turn"),
        F.array_max("rows.turn").alias("last_turn"),
        *("turns", *FAULTS, "illegal", "plan.cost"),
        F.array_join("plan.steps.edit", "").alias("audit"),
        F.array_join(lines, "\n").alias("transcript"),
    ]


def _merge_chunk_summaries(summaries: DataFrame) -> DataFrame:
    """Merge chunk summaries into one summary per long conversation.

    Partial SHA-256 digests cannot be combined, so a conversation's chunks are hashed sequentially.
    """

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch.schema, chunk) for batch in batches for chunk in batch.to_pylist()
        )
        for chat, chat_chunks in groupby(chunks, lambda pair: pair[1]["chat"]):
            digest, separator = hashlib.sha256(), b""
            for schema, chunk in chat_chunks:
                if chunk["content"]:
                    digest.update(separator + chunk["content"])
                    separator = b"\n"
            yield pa.RecordBatch.from_pylist(
                [{"chat": chat, "content": digest.digest()}], schema
            )

    limit_arrow_batch_bytes(summaries.sparkSession)
    sorted_df = summaries.repartition("chat").sortWithinPartitions(_CHUNK_KEYS)
    sorted_df = sorted_df.select(
        "chat", F.col("transcript").cast("binary").alias("content")
    )
    hashed_df = sorted_df.mapInArrow(hash_transcripts, sorted_df.schema)
    audits = F.sort_array(F.collect_list(F.struct("piece", "audit")))["audit"]
    totals = summaries.groupBy("chat").agg(
        F.min("first_turn").alias("first_turn"),
        F.max("last_turn").alias("last_turn"),
        *(F.sum(name).alias(name) for name in ("turns", *_COUNT_COLUMNS)),
        F.array_join(audits, "").alias("audit"),
    )
    return totals.join(
        hashed_df.selectExpr("chat", "lower(hex(content)) AS repaired_sha256"), "chat"
    )


def _make_row_udf(
    func: Callable, return_type: str, remember: bool = False
) -> Callable[..., Column]:
    """Wrap a scalar function of small values as an Arrow UDF; ``remember`` memoizes per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        results = map(functools.cache(func) if remember else func, *values)
        return pa.array(results, arrow_type)

    return apply


def _serialize_layer(layer: Layer) -> list[list[tuple]]:
    return [[(arc.target, arc.cost) for arc in arcs] for arcs in layer]


def _deserialize_layers(layers: list[list[list[dict]]]) -> list[Layer]:
    return [[[Arc(**arc) for arc in arcs] for arcs in layer] for layer in layers]


def _find_boundary_states(
    layers: list, origin: int, goal: int
) -> list[tuple[int, int]]:
    """Return the entry and exit states of each serialized layer along the shortest path."""
    route = Auction(_deserialize_layers(layers), goal).route(origin)
    return list(pairwise([origin, *(arc.target for arc in route.arcs)]))
