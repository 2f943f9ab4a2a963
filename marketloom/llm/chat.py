"""Format conversations as training text with a loss mask, using a declarative template and only built-in functions."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from marketloom.functions import literal, alias_expressions
from marketloom.operators.running import aggregate_preceding_rows

TURNS_PER_SLICE = 1_024

_MAX_POSITION = f"{2**63 - 1}L"


def _default_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        None: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template defined as a finite-state machine over roles.

    The state is the previous turn's role, or ``None`` at the start. ``transitions`` lists the roles allowed in each
    state, and a conversation may end in any of ``final_states``. The first turn is prefixed with ``begin``, and every
    turn emits ``turn_start``, its role, ``text_start``, its text and ``turn_end``. Text from ``loss_roles`` contributes
    to the loss, as does the following ``turn_end`` marker if ``learn_turn_end`` is set.

    These markers and the ``reserved`` strings are escaped in emitted roles and text by inserting a backslash after
    their first character. Literal backslashes are doubled.
    """

    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=_default_transitions
    )
    final_states: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    learn_turn_end: bool = False
    begin: str = "<s>"
    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("[INST]", "[/INST]")

    def __post_init__(self):
        for control in self.controls:
            suffixes = tuple(control[start:] for start in range(1, len(control)))
            overlaps = any(
                other.startswith(suffixes) or other in control[1:]
                for other in self.controls
            )
            if not suffixes or "\\" in control or overlaps:
                raise ValueError(
                    f"{control!r} needs two characters, no backslash and no overlap with a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.turn_start,
            self.text_start,
            self.turn_end,
            *self.reserved,
        )

    def escape(self, text: str) -> str:
        """Return SQL that escapes control strings and backslashes in the expression ``text``."""
        escape_pattern = rf"(?s)(?=\\|{'|'.join(map(re.escape, self.controls))})."
        return rf"regexp_replace({text}, {literal(escape_pattern)}, r'$0\\')"

    @staticmethod
    def unescape(text: str) -> str:
        """Return SQL that reverses ``escape``."""
        return rf"regexp_replace({text}, r'(?s)\\(.)', '$1')"

    def parse(self, text: str) -> str:
        """Return SQL that parses formatted ``text`` into an array of turns with ``role`` and ``text`` fields."""
        turn_pattern = literal(
            "(?s)"
            + "(.*?)".join(
                map(re.escape, (self.turn_start, self.text_start, self.turn_end))
            )
        )
        return f"""zip_with(regexp_extract_all({text}, {turn_pattern}, 1), regexp_extract_all({text}, {turn_pattern}, 2),
                   (who, said) -> struct({self.unescape("who")} AS role, {self.unescape("said")} AS text))"""


DEFAULT_TEMPLATE = ChatTemplate()


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Apply the template to rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per input row.

    The output has ``conv_id``, ``turn``, ``role``, the preceding ``state``, whether the transition is ``allowed``, and
    ``segments`` of ``text`` and ``loss``. A disallowed turn is still emitted, and its role becomes the next state.

    Null roles and texts are treated as empty, null turn numbers sort last, and null ids form one conversation. Rows
    with the same turn number, including duplicates, are all kept and ordered by role and escaped text. Long
    conversations are distributed across tasks.
    """
    normalised = turns.selectExpr(
        "struct(CAST(conv_id AS bigint) AS conv_id) AS conversation",
        "CAST(turn AS bigint) AS turn",
        f"coalesce(CAST(turn AS bigint), {_MAX_POSITION}) AS place",
        "coalesce(CAST(role AS string), '') AS role",
        f"""{template.escape("coalesce(CAST(text AS string), '')")} AS text""",
    )
    with_previous_turn = aggregate_preceding_rows(
        normalised,
        "max",
        "struct(place, role)",
        key=["conversation"],
        order="place, role, text",
        slice_by=f"place div {TURNS_PER_SLICE}",
        name="previous",
    )
    transition_conditions = (
        f"previous.role <=> {'NULL' if state is None else literal(state)} AND {_build_role_predicate('role', roles)}"
        for state, roles in template.transitions.items()
    )
    header = f"""IF(previous IS NULL, {literal(template.begin)}, '') || {literal(template.turn_start)}
                 || {template.escape("role")} || {literal(template.text_start)}"""
    is_loss_role = _build_role_predicate("role", template.loss_roles)
    return with_previous_turn.selectExpr(
        "conversation.conv_id",
        "turn",
        "role",
        "previous.role AS state",
        f"{' OR '.join(transition_conditions)} AS allowed",
        f"""array(struct({header} AS text, false AS loss),
                  struct(text, {is_loss_role} AS loss),
                  struct({literal(template.turn_end)} AS text, {is_loss_role} AND {template.learn_turn_end} AS loss))
            AS segments""",
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Build one training example per conversation: ``conv_id``, ``status``, ``segments`` and concatenated ``text``.

    The status is ``invalid`` if any transition is disallowed, ``unfinished`` if the last state is not final, and
    ``valid`` otherwise. Use ``format_turns`` for conversations too long to fit in a single row.
    """
    turn_struct = (
        f"struct(state IS NOT NULL, coalesce(turn, {_MAX_POSITION}), role, segments)"
    )
    return (
        format_turns(turns, template)
        .groupBy("conv_id")
        .agg(
            *alias_expressions(
                turns=f"sort_array(collect_list({turn_struct}))",
                allowed="bool_and(allowed)",
            )
        )
        .selectExpr(
            "conv_id",
            f"""CASE WHEN NOT allowed THEN 'invalid'
                     WHEN {_build_role_predicate("element_at(turns, -1).role", template.final_states)} THEN 'valid'
                     ELSE 'unfinished' END AS status""",
            "flatten(turns.segments) AS segments",
        )
        .selectExpr("*", "array_join(segments.text, '') AS text")
    )


def _build_role_predicate(role_expr: str, roles: Sequence[str]) -> str:
    return f"{role_expr} IN ({', '.join(map(literal, roles))})" if roles else "false"
