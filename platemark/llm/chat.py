"""Format chat turns for training with a declarative template, and validate their role order.

*Turns* are rows of ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are split into
*parts* of consecutive turn numbers, so a conversation need not fit in a single task. Each part is
summarised as a mapping from entry state to exit state in the role state machine. Only these
summaries are combined to determine the conversation's status.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETE = "complete"
UNFINISHED = "unfinished"
OUT_OF_ORDER = "out_of_order"


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for turn formatting, loss masking and valid role transitions.

    A turn is rendered as ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``.
    If a role or text contains one of the three markers or a ``reserved`` string, ``escape_mark``
    is inserted after that control string's first character. Other text is unchanged.

    ``transitions`` holds (state, role, next state) tuples; the first state is the initial state.
    """

    turn_start: str = "<turn>"
    role_end: str = "</role>"
    turn_end: str = "</turn>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|startoftext|>", "<|endoftext|>")
    escape_mark: str = "\\"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    transitions: tuple[tuple[str, str, str], ...] = (
        ("start", "system", "instructed"),
        ("start", "user", "asked"),
        ("instructed", "user", "asked"),
        ("asked", "assistant", "answered"),
        ("answered", "user", "asked"),
        ("answered", "tool", "informed"),
        ("informed", "tool", "informed"),
        ("informed", "assistant", "answered"),
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        if len(self.escape_mark) != 1:
            raise ValueError("the escape mark must be one character")
        for control in self._controls:
            if len(control) < 2 or self.escape_mark in control:
                raise ValueError(
                    f"{control!r} needs two characters, and no escape mark"
                )
        for marker in (self.role_end, self.turn_end):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so a text's end could complete it"
                )

    def escape(self, text: Column) -> Column:
        """Escape control strings. Already escaped ones are escaped again to stay reversible."""
        mark = self.escape_mark.replace("\\", "\\\\").replace("$", "\\$")
        return F.regexp_replace(text, self._control_start, "${head}" + mark)

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing ``escape``."""
        return F.regexp_replace(
            text, self._control_start + _escape_regex(self.escape_mark), "${head}"
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs, one per turn."""
        start, role_end, end = map(
            _escape_regex, (self.turn_start, self.role_end, self.turn_end)
        )
        pattern = F.lit(
            f"(?s){start}(.*?){role_end}(.*?){end}{_escape_regex(self.separator)}"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, pattern, 1),
            F.regexp_extract_all(formatted, pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render an already escaped turn as an array of (``text``, ``loss``) structs."""
        is_trained = role.isin(*self.trained_roles)
        segments = (
            (
                F.concat(F.lit(self.turn_start), role, F.lit(self.role_end)),
                F.lit(False),
            ),
            (text, is_trained),
            (F.lit(self.turn_end), is_trained & F.lit(self.train_on_turn_end)),
            (F.lit(self.separator), F.lit(False)),
        )
        return F.array(
            *(F.struct(t.alias("text"), loss.alias("loss")) for t, loss in segments)
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _control_start(self) -> str:
        """Regex matching a control string's first character, ignoring embedded escape marks."""
        marks = f"{_escape_regex(self.escape_mark)}*+"
        patterns = (
            f"{_escape_regex(head)}(?={''.join(marks + _escape_regex(char) for char in rest)})"
            for head, *rest in self._controls
        )
        return f"(?<head>{'|'.join(patterns)})"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format conversations into one row per ``conv_id`` and ``part``.

    Only very long conversations have multiple parts. Each row has ``n_turns``, ``segments`` (each
    with ``text`` and a ``loss`` flag), the concatenated ``text``, and the conversation-level
    ``n_parts`` and ``status``. The status is ``out_of_order`` if a role has no valid transition,
    ``unfinished`` if the last state is not final, and ``complete`` otherwise.

    All rows are formatted, including duplicates and invalid conversations. A null role or text is
    treated as empty. Turns are sorted by number (nulls last), then by role and text. Rows with a
    null id form one conversation, and turns with the same number share a part. Other columns are
    ignored, and empty input produces empty output.
    """
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    normalized_turns = turns.select(
        F.struct("conv_id").alias("chat"),
        F.floor(turn_number / turns_per_part).alias("part"),
        turn_number.alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    turn_segments = F.transform(
        _collect_sorted("turn", "role", "text"),
        lambda turn: template.segments(
            template.escape(turn.role), template.escape(turn.text)
        ),
    )
    parts = normalized_turns.groupBy("chat", "part").agg(
        F.count("*").alias("n_turns"), F.flatten(turn_segments).alias("segments")
    )
    return parts.join(
        _validate_conversations(normalized_turns, template), ["chat", "part"]
    ).select(
        "chat.conv_id",
        "part",
        "n_parts",
        "status",
        "n_turns",
        "segments",
        F.array_join("segments.text", "").alias("text"),
    )


def _validate_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the ``status`` and ``n_parts`` of each ``chat``, with one row per ``part``."""
    transitions = {
        f"{state}\n{role}": target for state, role, target in template.transitions
    }
    states = list(dict.fromkeys(state for state, _, _ in template.transitions))
    state_map = F.create_map(
        *(F.lit(value) for entry in transitions.items() for value in entry)
    )

    def get_exit_state(entry_state: Column) -> Column:
        return F.aggregate(
            "roles",
            entry_state,
            lambda state, role: state_map[F.concat(state, F.lit("\n"), role)],
        )

    exit_states = F.transform(F.lit(states), get_exit_state)
    part_summaries = (
        turns.groupBy("chat", "part")
        .agg(_collect_sorted("turn", "role")["role"].alias("roles"))
        .select("chat", "part", exit_states.alias("exits"))
    )
    last_state = F.aggregate(
        "parts.exits",
        F.lit(states[0]),
        lambda state, exit_states: F.map_from_arrays(F.lit(states), exit_states)[state],
    )
    status = (
        F.when(last_state.isNull(), OUT_OF_ORDER)
        .when(last_state.isin(*template.final_states), COMPLETE)
        .otherwise(UNFINISHED)
    )
    return (
        part_summaries.groupBy("chat")
        .agg(_collect_sorted("part", "exits").alias("parts"))
        .select(
            "chat", "parts", status.alias("status"), F.size("parts").alias("n_parts")
        )
        .select("chat", F.explode("parts.part").alias("part"), "status", "n_parts")
    )


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _escape_regex(text: Iterable[str]) -> str:
    return "".join(f"\\x{{{ord(char):x}}}" for char in text)
