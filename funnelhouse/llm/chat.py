"""Render chat logs as training text after repairing their role sequences at minimum cost.

A conversation too long for one task is split into parts. Each part produces a small matrix of
transition costs between all automaton states. Chaining these matrices determines the state at each
boundary, so the parts can be repaired in parallel and concatenated. The total cost is the same as
for repairing the unsplit conversation.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from funnelhouse.llm import chat_repair, frames
from funnelhouse.llm.chat_repair import ASSISTANT, START, SYSTEM, USER, EditCosts
from funnelhouse.operators.ranking import number_rows
from funnelhouse.session import add_package_to_worker_path

# Role aliases used by public chat datasets.
ROLE_NAMES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
}

_COUNT_COLUMNS = (
    "n_turns",
    "n_messages",
    "n_merged",
    "n_relabelled",
    "n_inserted",
    "n_escaped",
    "cost",
)
_RENDERED_SCHEMA = f"text string, {' long, '.join(_COUNT_COLUMNS)} long, starts array<long>, ends array<long>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"

    def escaped(self, text: str) -> str:
        """Escape template markers by replacing their first character with a character reference."""
        for marker in filter(
            None, (self.opening.partition("{")[0].strip(), self.closing.strip())
        ):
            text = text.replace(marker, f"&#{ord(marker[0])};{marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: EditCosts = EditCosts(),
    part_turns: int = 2_000,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one row per conversation.

    Returns `conv_id`, the rendered `text`, `n_turns` read, `n_messages` written, the count of each
    edit type, the total `cost`, and `assistant_spans`: code point ranges for the loss mask, covering
    each non-empty assistant response and its closing marker. `n_escaped` counts turns containing a
    template marker, which is escaped to prevent turn injection. `part_turns` only controls how many
    turns one task repairs.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are dropped.
    Roles are case-insensitive; null or unknown roles are assigned the best-fitting role. Null text
    is treated as empty, and text is never truncated. Rows with a null `conv_id` form one
    conversation. Other columns are ignored. Empty input produces empty output.
    """
    add_package_to_worker_path(turns.sparkSession)
    role_name = lower(trim("role"))
    role = coalesce(
        *(when(role_name.isin(*aliases), role) for role, aliases in ROLE_NAMES.items())
    )
    turn = struct(
        isnull("turn").alias("is_unnumbered"),
        "turn",
        role.alias("role"),
        make_valid_utf8(frames.text_or_empty("text")).alias("text"),
    )
    # Wrap the id in a struct to make grouping and joins null-safe.
    rows = turns.select(struct("conv_id").alias("chat"), turn.alias("turn"))
    turn_counts = rows.groupBy("chat").count()
    long_chats = frames.materialize(
        turn_counts.filter(col("count") > part_turns).select("chat")
    )

    @arrow_udf(_RENDERED_SCHEMA)
    def render(
        turn_lists: pa.Array, entry_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        arguments = zip(turn_lists, entry_states.to_pylist(), end_states.to_pylist())
        return pa.array(
            [
                _render_part(t.as_py(), *states, template, costs)
                for t, *states in arguments
            ]
        )

    short_chats = _collect_turns(rows.join(long_chats, "chat", "anti"), "chat")
    rendered_chat = render("turns", lit(START), lit(None).cast("string"))
    chats = short_chats.withColumn("rendered", rendered_chat).select(
        "chat", "rendered.*"
    )
    if not long_chats.isEmpty():
        parts = _split_into_parts(
            rows.distinct().join(long_chats, "chat", "semi"), part_turns, costs
        )
        rendered = parts.withColumn("rendered", render("turns", "entry", "end"))
        chats = chats.unionByName(
            _merge_rendered_parts(rendered.select("chat", "part", "rendered.*"))
        )

    # Merge adjacent spans, which belong to one response, and drop empty responses (closing marker only).
    starts = array_except("starts", "ends")
    ends = array_except("ends", "starts")
    merged_spans = arrays_zip(starts.alias("start"), ends.alias("end"))
    spans = F.filter(
        merged_spans, lambda span: span["end"] - span["start"] > len(template.closing)
    )
    return chats.select(
        "chat.conv_id", "text", *_COUNT_COLUMNS, spans.alias("assistant_spans")
    )


def _merge_rendered_parts(parts: DataFrame) -> DataFrame:
    """Concatenate each chat's rendered parts, summing counts and adjusting span offsets."""
    cumulative_length = F.sum(length("text")).over(
        Window.partitionBy("chat").orderBy("part")
    )
    offset_columns = ("starts", "ends")
    shifted = parts.withColumn("shift", cumulative_length - length("text")).withColumns(
        {
            name: transform(name, lambda offset: offset + col("shift"))
            for name in offset_columns
        }
    )
    sorted_parts = sort_array(collect_list(struct("part", "text", *offset_columns)))
    return shifted.groupBy("chat").agg(
        array_join(sorted_parts["text"], "").alias("text"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        *(flatten(sorted_parts[name]).alias(name) for name in offset_columns),
    )


def _collect_turns(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.groupBy(*keys).agg(sort_array(collect_set("turn")).alias("turns"))


def _split_into_parts(rows: DataFrame, part_turns: int, costs: EditCosts) -> DataFrame:
    """Return each `part` with its `turns`, `entry` state and `end` state (null for the last part)."""

    @arrow_udf("array<array<double>>")
    def transition_costs_udf(role_lists: pa.Array) -> pa.Array:
        matrices = [
            chat_repair.compute_transition_costs(roles, costs)
            for roles in role_lists.to_pylist()
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    @arrow_udf("array<string>")
    def boundary_states_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                chat_repair.find_boundary_states(matrices.as_py(), costs)[:-1]
                for matrices in batch
            ]
        )

    numbered = number_rows(rows, "chat", [col("turn")], "number")
    part = floor((col("number") - 1) / part_turns).alias("part")
    parts = frames.materialize(_collect_turns(numbered, "chat", part))

    part_costs = parts.withColumn("costs", transition_costs_udf("turns.role"))
    ordered_costs = sort_array(collect_list(struct("part", "costs")))["costs"]
    chat_costs = part_costs.groupBy("chat").agg(ordered_costs.alias("costs"))
    boundaries = (
        chat_costs.select("chat", boundary_states_udf("costs").alias("states"))
        .select("*", posexplode("states").alias("part", "entry"))
        .selectExpr("chat", "part", "entry", "get(states, part + 1) AS end")
    )
    return parts.join(boundaries, ["chat", "part"])


def _render_part(
    turns: list[dict],
    entry_state: str,
    end_state: str | None,
    template: ChatTemplate,
    costs: EditCosts,
) -> dict:
    """Repair and render one part, leaving its last message open if the next part may extend it."""
    steps = chat_repair.repair_roles(
        [turn["role"] for turn in turns], costs, entry_state, end_state
    )
    messages = []
    for turn, step in zip(turns, steps):
        messages += [(role, "", False) for role in step.inserted]
        messages.append((step.role, template.escaped(turn["text"]), step.is_merged))
    if end_state is None:
        messages += [
            (role, "", False) for role in chat_repair.get_closing_turns(steps[-1].role)
        ]

    segments, previous_role = [], entry_state
    for role, content, is_merged in messages:
        if is_merged:
            segments.append((template.joiner, role))
        else:
            segments.append(
                (template.closing if previous_role != START else "", previous_role)
            )
            segments.append((template.opening.format(role=role), None))
        segments.append((content, role))
        previous_role = role
    segments.append((template.closing if end_state is None else "", previous_role))
    offsets = [0, *accumulate(len(text) for text, _ in segments)]
    assistant_indices = [
        i for i, (text, role) in enumerate(segments) if text and role == ASSISTANT
    ]

    n_merged = sum(step.is_merged for step in steps)
    n_inserted = len(messages) - len(turns)
    replaced_roles = [
        turn["role"] for turn, step in zip(turns, steps) if turn["role"] != step.role
    ]
    relabel_cost = sum(
        costs.relabel if role else costs.assign for role in replaced_roles
    )
    return {
        "text": "".join(text for text, _ in segments),
        "n_turns": len(turns),
        "n_messages": len(messages) - n_merged,
        "n_merged": n_merged,
        "n_relabelled": len(replaced_roles),
        "n_inserted": n_inserted,
        "n_escaped": sum(
            template.escaped(turn["text"]) != turn["text"] for turn in turns
        ),
        "cost": n_merged * costs.merge + n_inserted * costs.insert + relabel_cost,
        "starts": [offsets[i] for i in assistant_indices],
        "ends": [offsets[i + 1] for i in assistant_indices],
    }
