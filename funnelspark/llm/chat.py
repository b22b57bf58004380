"""Chat template formatting with round-trip validation.

    conversation = { turn }
    turn         = turn_start role text_start text turn_end

Roles and texts must not contain control strings. Numeric character references such as `&#60;`
escape the ampersand and any character that starts a control string.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.llm.expressions import let, prefix_scan, substrings


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, plus `reserved` strings that a tokenizer would treat as special tokens."""

    turn_start: str = "<s>"
    text_start: str = "\n"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        if any(
            not control or control[0] in "&#0123456789;"
            for control in self.controls_in_roles
        ):
            raise ValueError(
                "a control string is empty or starts like part of an escape"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    @property
    def controls_in_roles(self) -> tuple[str, ...]:
        return self.text_start, *self.controls

    @property
    def escapable(self) -> list[str]:
        """The characters that have an escape sequence, starting with the ampersand."""
        return ["&", *sorted({control[0] for control in self.controls_in_roles})]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one string per conversation.

    Each turn is rendered, parsed and compared with its source. On a mismatch, it is retried at the
    next escaping level: none, then control strings, then every escapable character. The assembled
    conversation gets a final round-trip check, and the job fails rather than emit invalid output.

    Returns `conv_id`, `formatted`, `escaped_turns` and `loss_spans`, the parsed offsets of the
    `trained_role` texts (`start`, exclusive `end`, in code points).

    Turns are escaped before the shuffle, but each output row must fit in one task. For oversized
    conversations, set `turns_per_part` to get one row per `part` (`turn // turns_per_part`).

    Null roles and texts are treated as empty. Rows with a null `conv_id` form one conversation. A
    null `turn` sorts first, ties are broken by rendered text, and rows are not deduplicated. Empty
    input yields empty output. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    group_keys = [F.col("conv_id")]
    if turns_per_part is not None:
        group_keys.append(F.floor(F.col("turn") / turns_per_part).alias("part"))
    rendered_df = turns.select(
        "conv_id",
        "turn",
        _render_lossless(role, text, template).alias("rendering"),
        F.xxhash64(role, text).alias("checksum"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "rendering", "checksum"))
    )
    conversations_df = rendered_df.groupBy(*group_keys).agg(sorted_turns.alias("turns"))

    parsed = F.col("parsed")
    checksums = F.transform(parsed, lambda turn: F.xxhash64(turn["role"], turn["text"]))
    error_message = F.format_string(
        "conversation %s does not survive the round trip", "conv_id"
    )
    loss_spans = F.transform(
        F.filter(parsed, lambda turn: turn["role"] == trained_role),
        lambda turn: F.struct(turn["start"].alias("start"), turn["end"].alias("end")),
    )
    return (
        conversations_df.withColumn(
            "formatted", F.array_join("turns.rendering.text", "")
        )
        .withColumn("parsed", parse_conversation(F.col("formatted"), template))
        .select(
            *conversations_df.columns[:-1],
            F.when(checksums == F.col("turns.checksum"), F.col("formatted"))
            .otherwise(F.raise_error(error_message))
            .alias("formatted"),
            F.size(F.array_remove("turns.rendering.level", 0)).alias("escaped_turns"),
            loss_spans.alias("loss_spans"),
        )
    )


def parse_conversation(
    formatted: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation into turns, or null if it violates the grammar.

    Each turn has its unescaped `role` and `text`, and the `start` and `end` of the escaped text.
    """

    def split_fields(segment: Column) -> Column:
        """Split the segment before a `turn_end` into its still-escaped role and text."""
        body = F.substr(segment, F.lit(len(template.turn_start) + 1))
        fields = F.split(body, _alternation_pattern([template.text_start]), 2)
        return F.when(segment.startswith(template.turn_start), fields)

    def parse_turn(fields: Column, end_offset: Column) -> Column:
        role = F.get(fields, 0)
        text = F.get(fields, 1)
        end = end_offset - len(template.turn_end)
        turn = F.struct(
            unescape(role, template).alias("role"),
            unescape(text, template).alias("text"),
            (end - F.length(text)).alias("start"),
            end.alias("end"),
        )
        control_pattern = _alternation_pattern(template.controls)
        return F.when(~role.rlike(control_pattern) & ~text.rlike(control_pattern), turn)

    def parse_turns(segments: Column) -> Column:
        terminated = F.slice(segments, 1, F.size(segments) - 1)
        end_offsets = prefix_scan(
            F.transform(terminated, lambda s: F.length(s) + len(template.turn_end))
        )
        is_complete = F.element_at(segments, -1) == ""
        return let(
            F.zip_with(F.transform(terminated, split_fields), end_offsets, parse_turn),
            lambda turns: F.when(
                is_complete & F.forall(turns, lambda turn: turn.isNotNull()), turns
            ),
        )

    return let(
        F.split(formatted, _alternation_pattern([template.turn_end])), parse_turns
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text covered by each span of the loss mask."""
    return F.transform(
        substrings(formatted, loss_spans), lambda text: unescape(text, template)
    )


def unescape(content: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Replace escape sequences with their original characters."""
    for character in reversed(template.escapable):
        content = F.replace(content, F.lit(_escape_char(character)), F.lit(character))
    return content


def _render_lossless(role: Column, text: Column, template: ChatTemplate) -> Column:
    """Return the `text` and escaping `level` of the first rendering that round-trips."""
    start, separator, end = map(
        F.lit, (template.turn_start, template.text_start, template.turn_end)
    )

    def try_render(level: int, escaped_role: Column, escaped_text: Column) -> Column:
        def check_round_trip(rendered: Column) -> Column:
            matches = let(
                parse_conversation(rendered, template),
                lambda turns: (turns["role"] == F.array(role))
                & (turns["text"] == F.array(text)),
            )
            return F.when(
                matches, F.struct(rendered.alias("text"), F.lit(level).alias("level"))
            )

        return let(
            F.concat(start, escaped_role, separator, escaped_text, end),
            check_round_trip,
        )

    return F.coalesce(
        try_render(0, role, text),
        try_render(
            1,
            _escape(role, template.controls_in_roles),
            _escape(text, template.controls),
        ),
        try_render(
            2, _escape(role, template.escapable), _escape(text, template.escapable)
        ),
    )


def _escape(content: Column, strings: Sequence[str]) -> Column:
    """Escape the first character of each occurrence of the given strings."""
    for first_char in dict.fromkeys(string[0] for string in strings):
        pattern = _alternation_pattern(
            [string for string in strings if string[0] == first_char]
        )
        content = F.regexp_replace(
            content, f"(?s)(?={pattern}).", _escape_char(first_char)
        )
    return content


def _escape_char(character: str) -> str:
    return f"&#{ord(character)};"


def _alternation_pattern(strings: Sequence[str]) -> str:
    """Build a regular expression that matches any of the strings literally."""
    return "|".join("".join(f"\\x{{{ord(c):x}}}" for c in string) for string in strings)
