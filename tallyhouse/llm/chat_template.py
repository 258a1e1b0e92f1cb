"""A reversible chat template with turn delimiters and loss masking, using only DataFrame operations."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats an array of turns (structs with `role` and `text`), each as `start`, role, `separator`, text, `end`.

    Control tokens within a role or text are escaped with a backslash after their first character, as are
    sequences that already look escaped. All other text, including backslashes, is unchanged.
    Formatted parts of a conversation can be concatenated directly. A null array renders as null, an
    empty array renders as an empty string, and a null role or text is treated as empty.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Control tokens from other common templates, which a tokenizer may also treat as special tokens.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        prefixes = {token[:1] for token in self.controls} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or prefixes & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, and none may hold a backslash or another's first"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def render(self, turns: Column | str) -> Column:
        """Render the turns as a single formatted string."""
        return array_join(
            transform(
                turns, lambda turn: concat(*self._head_and_body(turn), lit(self.end))
            ),
            "",
        )

    def loss_spans(self, turns: Column | str) -> Column:
        """Return the zero-based `start` and `length` of each `loss_roles` text, in code points of the rendered text."""

        def measure_turn(turn: Column) -> Column:
            head, body = (
                length(part).cast("long") for part in self._head_and_body(turn)
            )
            return struct(
                head.alias("head"),
                body.alias("body"),
                turn["role"].isin(*self.loss_roles).alias("learnt"),
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + turn["head"]
            span = struct(start.alias("start"), turn["body"].alias("length"))
            spans = when(turn["learnt"], array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            )
            return struct(
                (start + turn["body"] + len(self.end)).alias("length"),
                spans.alias("spans"),
            )

        empty_state = struct(lit(0), array())
        initial_state = empty_state.cast(
            "struct<length: long, spans: array<struct<start: long, length: long>>>"
        )
        return aggregate(
            transform(turns, measure_turn),
            initial_state,
            accumulate_spans,
            lambda acc: acc["spans"],
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            head, body = (
                substring_index(segment, self.separator, side) for side in (1, -1)
            )
            role = substr(head, lit(len(self.start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column | str) -> Column:
        """Extract and unescape the text in each loss span, and concatenate it without a separator."""
        texts = transform(
            spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["length"])
            ),
        )
        return array_join(texts, "")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_pattern(r"\\"), "$1")

    def _control_pattern(self, escape_pattern: str) -> str:
        prefixes = re.escape("".join(sorted({token[0] for token in self.controls})))
        suffixes = "|".join(re.escape(token[1:]) for token in self.controls)
        return rf"([{prefixes}]){escape_pattern}(?=\\*+(?:{suffixes}))"

    def _head_and_body(self, turn: Column) -> tuple[Column, Column]:
        role, text = (
            self.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
        )
        return concat(lit(self.start), role, lit(self.separator)), text
