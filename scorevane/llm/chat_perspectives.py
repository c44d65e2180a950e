"""Chat formatting with perspective rotation: render a conversation once with each participant as the assistant."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs, literal
from scorevane.operators.layout import broadcast_if_small
from scorevane.operators.ordering import with_running_total
from scorevane.workspace import stored

SYSTEM, UNKNOWN = "system", "unknown"
TURN_ORDER = ["turn IS NULL", "turn", "speaker", "length(content)", "xxhash64(content)"]
PART_CHARS, UNCUT = 1 << 18, 0
COLLECT_TURNS_EXPR = f"collect_set(struct({', '.join(TURN_ORDER)}, content))"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the role, an optional ``name_mark`` and name, a newline, the content and ``end``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    name_mark: str = " name="
    separator: str = "\n"

    def defused(self, text: str) -> str:
        """Return a SQL expression that escapes markers in ``text`` with a backslash to prevent message injection."""
        for marker in filter(None, (self.start, self.end)):
            text = f"replace({text}, {literal(marker)}, {literal(marker[0] + chr(92) + marker[1:])})"
        return text

    @property
    def turn_chars(self) -> str:
        """SQL expression for the length of ``content`` rendered as a user message with ``speaker`` as its name."""
        empty_message = f"{self.start}user{self.name_mark}\n{self.end}{self.separator}"
        return f"(length(speaker) + length(content) + {len(empty_message)})"


def render_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render each conversation once per participant from ``conv_id``, ``turn``, ``text`` and ``speaker_col``.

    In each output row, the ``perspective`` speaker is the assistant and all others are named users. The "system"
    speaker keeps its role and gets no perspective. ``messages`` holds the turns with a ``trained`` flag, ``text``
    the rendered conversation, and ``loss_spans`` the half-open character ranges to train on: the assistant's
    content and its end marker.

    Conversations that render to more than ``part_chars`` characters are split at turn boundaries into parts ordered
    by ``part``. ``UNCUT`` disables splitting, in which case each conversation must fit in one task. Every participant
    gets every part, and concatenating their ``messages`` in order gives the unsplit conversation. Parts after the
    first also have a ``context``: the preceding turn, plus earlier system turns that start within the first
    ``part_chars`` characters of all system messages. The context occupies the first ``context_chars`` of ``text`` and
    is excluded from the loss, so each participant turn is trained on exactly once. System-only conversations have a
    null perspective.

    Turns are ordered by ``turn`` (nulls last), then by speaker, text length and text hash. Rows are deduplicated.
    A null speaker becomes "unknown", null text becomes an empty string, and rows with a null ``conv_id`` form one
    conversation. Text is never truncated, and empty input returns no rows. Other columns are ignored.
    """
    turns_df = turns_df.selectExpr(
        "conv_id",
        "turn",
        f"coalesce(string({speaker_col}), '{UNKNOWN}') AS speaker",
        "coalesce(text, '') AS content",
    )
    views_df = (
        _build_unsplit_views(turns_df)
        if part_chars == UNCUT
        else _build_size_limited_views(turns_df, template.turn_chars, part_chars)
    )
    message_sql = f"""named_struct(
        'role', CASE t.speaker WHEN perspective THEN 'assistant' WHEN '{SYSTEM}' THEN 'system' ELSE 'user' END,
        'name', IF(t.speaker IN (perspective, '{SYSTEM}'), NULL, t.speaker),
        'content', t.content,
        'trained', {{trained}})"""
    context_expr = (
        f"transform(earlier, t -> {message_sql.format(trained='false')}) AS context"
    )
    messages_expr = f"transform(turns, t -> {message_sql.format(trained='t.speaker <=> perspective')}) AS messages"
    return _render_views(
        views_df.selectExpr(
            "conv_id", "part", "perspective", context_expr, messages_expr
        ),
        template,
    )


def _build_unsplit_views(turns_df: DataFrame) -> DataFrame:
    """Return one row per conversation and ``perspective``, with all turns in a single part."""
    conversations_df = turns_df.groupBy("conv_id").agg(
        F.expr(f"sort_array({COLLECT_TURNS_EXPR}) AS turns")
    )
    perspective_expr = f"explode_outer(array_remove(array_distinct(turns.speaker), '{SYSTEM}')) AS perspective"
    return conversations_df.selectExpr(
        "*", "0L AS part", "slice(turns, 1, 0) AS earlier", perspective_expr
    )


def _build_size_limited_views(
    turns_df: DataFrame, turn_chars_expr: str, part_chars: int
) -> DataFrame:
    """Build unsplit views for conversations that fit in ``part_chars`` and split views for the rest."""
    sizes_df = turns_df.groupBy(F.col("conv_id").alias("large_id")).agg(
        F.expr(f"sum({turn_chars_expr}) AS chars")
    )
    large_ids_df = broadcast_if_small(
        sizes_df.filter(f"chars > {part_chars}").select("large_id")
    )
    is_large = F.expr("conv_id <=> large_id")
    split_views_df = _build_split_views(
        turns_df.join(large_ids_df, is_large, "semi"), turn_chars_expr, part_chars
    )
    return _build_unsplit_views(
        turns_df.join(large_ids_df, is_large, "anti")
    ).unionByName(split_views_df)


def _build_split_views(
    turns_df: DataFrame, turn_chars_expr: str, part_chars: int
) -> DataFrame:
    """Return one row per part and participant, with the part's ``turns`` and the ``earlier`` turns used as context."""
    running_totals_df = with_running_total(
        turns_df.distinct(), ["conv_id"], TURN_ORDER, turn_chars_expr
    )
    next_part_expr = (
        f"nullif(before + {turn_chars_expr}, total) DIV {part_chars} AS next_part"
    )
    assigned_df = stored(
        running_totals_df.selectExpr(
            *turns_df.columns, f"before DIV {part_chars} AS part", next_part_expr
        )
    )
    same_conversation = F.expr("conv_id <=> other_id")

    boundary_turns_df = assigned_df.filter("next_part > part")
    later_parts_df = broadcast_if_small(
        boundary_turns_df.selectExpr("conv_id AS other_id", "next_part AS later")
    )
    system_turns_df = with_running_total(
        assigned_df.filter(f"speaker = '{SYSTEM}'"),
        ["conv_id"],
        TURN_ORDER,
        turn_chars_expr,
    )
    system_context_df = (
        system_turns_df.filter(f"before < {part_chars}")
        .join(later_parts_df, same_conversation)
        .filter("later > part")
    )
    part_turns_df = assigned_df.selectExpr(*turns_df.columns, "part", "true AS own")
    part_turns_df = part_turns_df.union(
        boundary_turns_df.selectExpr(*turns_df.columns, "next_part", "false")
    )
    part_turns_df = part_turns_df.union(
        system_context_df.selectExpr(*turns_df.columns, "later", "false")
    )
    turns_expr = f"sort_array({COLLECT_TURNS_EXPR} FILTER (WHERE own)) AS turns"
    earlier_expr = f"sort_array({COLLECT_TURNS_EXPR} FILTER (WHERE NOT own)) AS earlier"
    parts_df = part_turns_df.groupBy("conv_id", "part").agg(
        *exprs(turns_expr, earlier_expr)
    )

    speakers_df = assigned_df.filter(f"speaker != '{SYSTEM}'").selectExpr(
        "conv_id AS other_id", "speaker AS perspective"
    )
    return parts_df.join(
        broadcast_if_small(speakers_df.distinct()), same_conversation, "left"
    ).drop("other_id")


def _render_views(views_df: DataFrame, template: ChatTemplate) -> DataFrame:
    name_expr = template.defused(r"regexp_replace(m.name, '\\s+', '_')")
    header_expr = f"{literal(template.start)} || m.role || coalesce({literal(template.name_mark)} || {name_expr}, '') || '\\n'"
    body_expr = f"{template.defused('m.content')} || {literal(template.end)}"
    rendered_expr = f"transform(context || messages, m -> struct({header_expr} AS head, {body_expr} AS body, m.trained)) AS said"
    start_expr = "so_far.chars + length(s.head)"
    loss_spans_expr = f"""aggregate(
        said,
        struct(0 AS chars, CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>) AS spans),
        (so_far, s) -> struct(
            {start_expr} + length(s.body) + {len(template.separator)} AS chars,
            IF(s.trained, array_append(so_far.spans, struct({start_expr} AS start, {start_expr} + length(s.body) AS end)),
                so_far.spans) AS spans),
        so_far -> so_far.spans)"""
    text = f"array_join(transform(said, s -> s.head || s.body), {literal(template.separator)})"
    message_chars_expr = f"length(s.head) + length(s.body) + {len(template.separator)}"
    context_chars_expr = f"aggregate(slice(said, 1, size(context)), 0, (so_far, s) -> so_far + {message_chars_expr})"
    return views_df.selectExpr("*", rendered_expr).selectExpr(
        "* EXCEPT (said)",
        f"{text} AS text",
        f"{loss_spans_expr} AS loss_spans",
        f"{context_chars_expr} AS context_chars",
    )
