"""Chat formatting from a declarative template, using only DataFrame operations.

A finite-state machine validates turn order, using the previous role as its state. Each turn is
split into three segments (header, text, end), each with a loss mask flag.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from itertools import permutations, product

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from reelhouse.llm.expressions import let, text_or_empty
from reelhouse.operators.ordered import with_running_values

# Conversations are processed in parts of this many turns, regardless of their total length.
PART_TURNS = 1_024
_LAST_SECTION = 2**63 - 1


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting, turn order and loss masking rules for conversations.

    A turn is rendered as `turn_start`, role, `text_start`, text, `turn_end` and `separator`.

    A valid conversation starts with one of `first_roles`, follows the transitions in `next_roles`
    and ends with one of `last_roles`. The loss mask covers the text of `learned_roles`, plus their
    end segments if `learn_end` is set.

    Within roles and texts, `escape` and the three delimiters are encoded as `escape` followed by a
    digit. This prevents turn injection and is fully reversible.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    separator: str = "\n"
    escape: str = "\\"
    first_roles: Collection[str] = ("system", "user")
    next_roles: Mapping[str, Collection[str]] = field(
        default_factory=_default_role_transitions
    )
    last_roles: Collection[str] = ("assistant",)
    learned_roles: Collection[str] = ("assistant",)
    learn_end: bool = False

    def __post_init__(self) -> None:
        controls = self._controls
        if len(self.escape) != 1 or any(not c or c[0].isdigit() for c in controls):
            raise ValueError(
                "Use a one-character escape, and controls that start with a non-digit"
            )
        has_nesting = any(
            inner in outer + self.separator
            for inner, outer in permutations(controls, 2)
        )
        has_overlap = any(
            second.startswith(first[offset:])
            for first, second in product(controls, repeat=2)
            for offset in range(1, len(first))
        )
        if has_nesting or has_overlap:
            raise ValueError(
                "Control strings must not contain or overlap each other or themselves"
            )

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in `text`."""
        for code, control in enumerate(self._controls):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        """Restore the original text from the output of `escaped`."""
        for code, control in reversed(list(enumerate(self._controls))):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(control))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether `role` may follow `state`, the previous role (null on the first turn)."""
        is_allowed = F.when(state.isNull(), role.isin(*self.first_roles))
        for previous_role, allowed_roles in self.next_roles.items():
            is_allowed = is_allowed.when(
                state == previous_role, role.isin(*allowed_roles)
            )
        return is_allowed.otherwise(False)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.escape, self.turn_start, self.text_start, self.turn_end


def build_segments(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split turns (conv_id, turn, role, text) into segments.

    No task has to hold a whole conversation. Output rows have conv_id, `position` (zero-based turn
    index), `role`, `in_order` (whether the role transition is valid), `start` (UTF-8 byte offset in
    the formatted conversation), `text` and `loss`.

    Every input row counts as a turn, including duplicate and out-of-order rows. Turns are sorted by
    `turn` (nulls last), then role and text. Null roles and texts are treated as empty, and rows
    with a null conv_id form one conversation. Each text is a single segment regardless of length.
    Other columns are ignored, and empty input produces no segments.
    """
    positioned_df = with_running_values(
        _normalize_turns(turns_df).withColumn("conversation", F.struct("conv_id")),
        ["conversation"],
        F.struct("turn", "role", "text"),
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(_LAST_SECTION)),
        totals={"position": F.lit(1), "offset": _turn_bytes(template)},
        previous={"state": F.col("role")},
    )
    return _emit_segments(positioned_df, template)


def validate(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate the turn order of each conversation.

    Returns `first_fault` (position of the first out-of-order turn, or null) and `accepted` (true
    if all turns are in order and the final role is one of the template's `last_roles`).
    """
    return segments_df.groupBy("conv_id").agg(*_validation_columns(template))


def assemble(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate segments into one row per conversation.

    Returns the `validate` columns, the `formatted` text and its `loss_spans` (start, size) in
    bytes. Each conversation must fit in a single task; use `assemble_parts` for longer ones.
    """
    return _aggregate_segments(segments_df.groupBy("conv_id"), template)


def assemble_parts(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return the `assemble` columns for each zero-based `part` of up to `PART_TURNS` turns.

    Concatenating the parts in order gives the full conversation. Loss spans are relative to the
    start of their part. `accepted` is true if the part has no out-of-order turn and its final role
    may end a conversation.
    """
    part = F.expr(f"position div {PART_TURNS}").alias("part")
    return _aggregate_segments(segments_df.groupBy("conv_id", part), template)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations with a single shuffle.

    Equivalent to `assemble(build_segments(turns_df))`, including for malformed rows. Assembly needs
    each conversation in one partition anyway, so turn order is validated there too.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    positioned_df = _normalize_turns(turns_df).withColumns(
        {
            "position": F.count("*").over(preceding_window),
            "offset": F.zeroifnull(F.sum(_turn_bytes(template)).over(preceding_window)),
            "state": F.last("role").over(preceding_window),
        }
    )
    return assemble(_emit_segments(positioned_df, template), template)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        content = F.substring_index(raw_turn, template.turn_end, 1)
        fields = (
            F.substring_index(content, template.text_start, side) for side in (1, -1)
        )
        role, text = map(template.unescaped, fields)
        return F.struct(role.alias("role"), text.alias("text"))

    raw_turns = F.split(formatted, re.escape(template.turn_start))
    return F.transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape the text covered by the loss mask and concatenate it without separators."""

    def slice_spans(encoded: Column) -> Column:
        return F.transform(
            spans, lambda s: F.substring(encoded, s["start"] + 1, s["size"])
        )

    span_bytes = let(formatted.cast("binary"), slice_spans)
    return F.concat_ws(
        "", F.transform(span_bytes, lambda b: template.unescaped(b.cast("string")))
    )


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    return turns_df.select("conv_id", "turn", role, text)


def _turn_parts(template: ChatTemplate) -> tuple[Column, Column, Column]:
    """Return expressions for a turn's rendered header, text and end segments."""
    role = template.escaped(F.col("role"))
    body = template.escaped(F.col("text"))
    header = F.concat(F.lit(template.turn_start), role, F.lit(template.text_start))
    return header, body, F.lit(template.turn_end + template.separator)


def _turn_bytes(template: ChatTemplate) -> Column:
    return sum(map(F.octet_length, _turn_parts(template)))


def _emit_segments(positioned_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Explode turns into segments. Requires `position`, byte `offset` and `state` columns."""
    header, body, end = _turn_parts(template)
    is_loss_role = F.col("role").isin(*template.learned_roles)

    def make_segment(
        relative_offset: Column | int, text: Column, loss: Column
    ) -> Column:
        start = F.col("offset") + relative_offset
        return F.struct(start.alias("start"), text.alias("text"), loss.alias("loss"))

    header_bytes = F.octet_length(header)
    body_bytes = F.octet_length(body)
    segments = F.array(
        make_segment(0, header, F.lit(False)),
        make_segment(header_bytes, body, is_loss_role),
        make_segment(
            header_bytes + body_bytes, end, is_loss_role & F.lit(template.learn_end)
        ),
    )
    in_order = template.allows(F.col("state"), F.col("role")).alias("in_order")
    return positioned_df.select(
        "conv_id", "position", "role", in_order, F.inline(segments)
    )


def _aggregate_segments(
    grouped_segments: GroupedData, template: ChatTemplate
) -> DataFrame:
    def to_span(segment: Column) -> Column:
        start = segment["start"] - F.col("ordered")[0]["start"]
        return F.struct(
            start.alias("start"), F.octet_length(segment["text"]).alias("size")
        )

    ordered = F.sort_array(F.collect_list(F.struct("start", "text", "loss"))).alias(
        "ordered"
    )
    spans = F.transform(F.filter("ordered", lambda segment: segment["loss"]), to_span)
    return (
        grouped_segments.agg(*_validation_columns(template), ordered)
        .withColumns(
            {"formatted": F.concat_ws("", "ordered.text"), "loss_spans": spans}
        )
        .drop("ordered")
    )


def _validation_columns(template: ChatTemplate) -> list[Column]:
    first_fault = F.min(F.when(~F.col("in_order"), F.col("position")))
    has_valid_end = F.max_by(F.col("role").isin(*template.last_roles), "position")
    return [
        first_fault.alias("first_fault"),
        (first_fault.isNull() & has_valid_end).alias("accepted"),
    ]
