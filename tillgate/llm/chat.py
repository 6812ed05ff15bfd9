"""Render conversations as training text that is verified to parse back into the original turns.

The grammar is ``(start role "\\n" text end "\\n")*``, and special tokens must not appear in a role or text. The
rendered output is parsed and compared with its source. Mismatched turns are escaped until every turn round-trips.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, expr, lit

from tillgate.llm.udfs import text_or_empty, use_small_batches
from tillgate.plans.tasks import map_partitions

Turn = tuple[str, str]


class ParsedTurn(NamedTuple):
    """An unescaped turn, with the offsets of its text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class Template:
    """A chat template: the special tokens that delimit a turn, plus reserved tokens that content must not contain.

    Escaping inserts a backslash after a token's first character, in addition to any backslashes already there.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token or "\n" in token for token in self.controls
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash or line break"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, sorted(self.controls, key=len, reverse=True)))
        )

    @cached_property
    def _to_escape(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
                for token in self.controls
            )
        )

    @cached_property
    def _to_unescape(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(token[0])}\\(?=\\*{re.escape(token[1:])})"
                for token in self.controls
            )
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._to_unescape.sub(lambda match: match[0][0], text)

    def render(self, role: str, text: str, escaped: bool) -> str:
        if escaped:
            role = self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
            text = self.escape(text)
        return f"{self.start}{role}\n{text}{self.end}\n"

    def parse(self, rendered: str) -> Iterator[ParsedTurn]:
        """Parse turns from left to right without backtracking, stopping at the first syntax error."""
        position = 0
        while rendered.startswith(self.start, position):
            role_start = position + len(self.start)
            end_match = self._control.search(rendered, role_start)
            if not end_match or not rendered.startswith(
                self.end + "\n", end_match.start()
            ):
                return
            role, separator, text = rendered[role_start : end_match.start()].partition(
                "\n"
            )
            if not separator:
                return
            role = re.sub(
                r"\\([\\n])",
                lambda match: match[1].replace("n", "\n"),
                self.unescape(role),
            )
            yield ParsedTurn(
                role,
                self.unescape(text),
                end_match.start() - len(text),
                end_match.start(),
            )
            position = end_match.start() + len(self.end) + 1


CHATML = Template()


def round_trip(
    turns: Sequence[Turn], template: Template
) -> tuple[str, list[ParsedTurn], int]:
    """Render ``turns`` losslessly. Return the rendered text, the parsed turns and the number of escaped turns."""
    rendered_turns = [
        template.render(role, text, escaped=False) for role, text in turns
    ]
    escaped_indices = set()
    while True:
        rendered = "".join(rendered_turns)
        parsed = list(template.parse(rendered))
        turn_pairs = enumerate(
            zip_longest(turns, [(turn.role, turn.text) for turn in parsed])
        )
        mismatch_index = next(
            (index for index, (expected, actual) in turn_pairs if expected != actual),
            None,
        )
        if mismatch_index is None:
            return rendered, parsed, len(escaped_indices)
        if mismatch_index in escaped_indices:
            raise ValueError(
                f"The control strings of {template} overlap, so escaping cannot tell them from content"
            )
        escaped_indices.add(mismatch_index)
        rendered_turns[mismatch_index] = template.render(
            *turns[mismatch_index], escaped=True
        )


def _split_turns(
    turns: Iterable[Turn], max_turns: int, max_chars: int
) -> Iterator[list[Turn]]:
    part, char_count = [], 0
    for role, text in turns:
        if part and (len(part) == max_turns or char_count + len(text) > max_chars):
            yield part
            part, char_count = [], 0
        part.append((role, text))
        char_count += len(text)
    yield part


def format_conversations(
    turns: DataFrame,
    template: Template = CHATML,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 64,
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has ``conv_id``, ``block``, ``part``, the ``formatted`` text, ``loss_spans`` (code point offsets,
    end exclusive) covering the text of ``trained_roles``, and the escaped turn count ``n_escaped``. A typical
    conversation produces one row. Longer ones are split into blocks of ``part_turns`` turn numbers and parts of
    ``part_chars`` characters, and rendered across multiple tasks; concatenate the rows in ``block`` and ``part``
    order to get the full text. A single turn is never split.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null id form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    use_small_batches(turns.sparkSession)
    block = coalesce(expr(f"turn div {part_turns}"), lit(2**63 - 1))
    sorted_turns = (
        turns.select(
            "conv_id", block, "turn", coalesce("role", lit("")), text_or_empty()
        )
        .toDF("conv_id", "block", "turn", "role", "text")
        .repartition("conv_id", "block")
        .sortWithinPartitions(
            "conv_id", "block", asc_nulls_last("turn"), "role", "text"
        )
        .drop("turn")
    )

    def render_partition(rows):
        for key, group in groupby(rows, lambda row: row[:2]):
            for part_index, part in enumerate(
                _split_turns((row[2:] for row in group), part_turns, part_chars)
            ):
                rendered, parsed, escaped_count = round_trip(part, template)
                loss_spans = [
                    (turn.start, turn.end)
                    for turn in parsed
                    if turn.role in trained_roles
                ]
                yield *key, part_index, rendered, loss_spans, escaped_count

    columns_ddl = "block long, part int, formatted string, loss_spans array<struct<start: int, end: int>>, n_escaped int"
    return map_partitions(
        sorted_turns,
        render_partition,
        f"conv_id {dict(sorted_turns.dtypes)['conv_id']}, {columns_ddl}",
        batch_rows=100,
    )
