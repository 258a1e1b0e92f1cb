"""Normalize chat records with different layouts to a canonical turn schema, using only DataFrame operations.

Each record is a variant, created with `try_parse_json` for JSON text or `to_variant_object` for typed rows.
Its schema fingerprint hashes only the nested field paths used by a known layout, so metadata and
field order have no effect. The fingerprint selects the declared mapping for each row.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from tallyhouse.llm.rows import (
    with_serial_ids,
    prefiltered_join,
    with_prefix_sum,
    prefiltered_anti_join,
)
from tallyhouse.sources.scratch import materialize

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """Builds one turn by concatenating the non-empty fields at `paths`. Produces no turn if all are missing."""

    role: str
    paths: tuple[str, ...]

    def read(self, record: Column) -> Column:
        texts = array_compact(
            array(*(_get_variant_field(record, path, "string") for path in self.paths))
        )
        turn = _turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return when(F.size(texts) > 0, array(turn))


@dataclass(frozen=True)
class Messages:
    """Maps each object in the array at `path` to a turn. Content is a string or an array of parts with a `text`."""

    path: str
    role: str
    text: str
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def read(self, record: Column) -> Column:
        return transform(
            _get_variant_field(record, self.path, "array<variant>"), self._read_message
        )

    def _read_message(self, message: Column) -> Column:
        role = _get_variant_field(message, self.role, "string")
        mapped_roles = [
            when(role == source, canonical)
            for source, canonical in self.renamed_roles.items()
        ]
        parts = transform(
            _get_variant_field(message, self.text, "array<variant>"),
            lambda part: _get_variant_field(part, "text", "string"),
        )
        text = coalesce(
            array_join(parts, "\n"), _get_variant_field(message, self.text, "string")
        )
        return _turn(coalesce(*mapped_roles, role), text)


@dataclass(frozen=True)
class Layout:
    """A chat format. Matches records with every required path in `parts` and no paths exclusive to other layouts."""

    name: str
    parts: tuple[Turn | Messages, ...]
    optional: tuple[str, ...] = ("system",)

    @property
    def paths(self) -> set[str]:
        return set(chain.from_iterable(part.paths for part in self.parts))

    def fingerprints(self) -> list[Column]:
        subsets = chain.from_iterable(
            combinations(self.optional, size) for size in range(len(self.optional) + 1)
        )
        return [
            _fingerprint(lit(sorted(self.paths.difference(omitted_paths))))
            for omitted_paths in subsets
        ]

    def read(self, record: Column) -> Column:
        return flatten(
            array_compact(array(*(part.read(record) for part in self.parts)))
        )


# Field and role names used by common public chat formats.
SYSTEM_TURN = Turn("system", ("system",))
LAYOUTS = (
    Layout("messages", (SYSTEM_TURN, Messages("messages", "role", "content"))),
    Layout("turns", (SYSTEM_TURN, Messages("turns", "role", "text"))),
    Layout(
        "speakers",
        (
            SYSTEM_TURN,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout(
        "instruction",
        (
            SYSTEM_TURN,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    Layout(
        "completion",
        (SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "response",
        (SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("response",))),
    ),
    Layout(
        "question",
        (SYSTEM_TURN, Turn("user", ("question",)), Turn("assistant", ("answer",))),
    ),
)


def normalize_turns(
    records: DataFrame,
    record: Column,
    keys: Sequence[str],
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return one row per record with its `keys`, `fingerprint`, `layout` name and normalized `turns`.

    Each turn has a `role` and `text`, with nulls replaced by empty strings. Records that are null, are
    not objects, have an empty message list or match no layout are kept with null layout and turns.
    Duplicates are preserved and other columns are ignored. No shuffle is required.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    depth = 1 + max(path.count(".") for path in known_paths)
    content = col("content")
    matched_paths = sort_array(
        array_intersect(lit(known_paths), extract_field_paths(content, depth))
    )
    parsed = records.select(struct(*keys).alias("keys"), record.alias("content"))
    fingerprinted = parsed.withColumn("fingerprint", _fingerprint(matched_paths))

    def select_by_layout(values: Iterable[Column]) -> Column:
        conditions = (
            col("fingerprint").isin(layout.fingerprints()) for layout in layouts
        )
        return coalesce(*map(when, conditions, values))

    name = select_by_layout(lit(layout.name) for layout in layouts)
    turns = select_by_layout(layout.read(content) for layout in layouts)
    return fingerprinted.select(
        "keys.*",
        "fingerprint",
        name.alias("layout"),
        turns.cast(TURNS_SCHEMA).alias("turns"),
    )


def extract_field_paths(value: Column, depth: int, in_array: bool = False) -> Column:
    """Return an object's field paths up to `depth` levels deep, such as `meta.id` and `messages[].role`.

    Outside arrays, null fields are treated as missing, as in a table that combines the columns of several layouts.
    """

    def expand_paths(name: Column, child: Column) -> Column:
        suffixes = [lit([""])]
        if depth > 1:
            items = coalesce(_get_variant_field(child, "", "array<variant>"), array())
            item_paths = array_distinct(
                flatten(
                    transform(
                        items, lambda item: extract_field_paths(item, depth - 1, True)
                    )
                )
            )
            suffixes += [
                _add_prefix(lit("."), extract_field_paths(child, depth - 1, in_array)),
                _add_prefix(lit("[]."), item_paths),
            ]
        return _add_prefix(name, concat(*suffixes))

    fields = map_entries(_get_variant_field(value, "", "map<string, variant>"))
    if not in_array:
        fields = F.filter(
            fields,
            lambda entry: isnotnull(entry["value"]) & ~is_variant_null(entry["value"]),
        )
    return coalesce(
        flatten(
            transform(fields, lambda entry: expand_paths(entry["key"], entry["value"]))
        ),
        array(),
    )


def group_turns(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate turn-level rows (`conv_id`, `turn`, `role`, `text`) into `conv_id`, `part` and `turns`.

    Conversations are split into parts by turn number so that no task holds a very large one in full.
    Rows are ordered by `turn`, role and text; rows with a null turn come last, in the null part. Null
    roles and texts become empty strings, duplicates are preserved, and a null `conv_id` is a regular key.
    If null or duplicate turn numbers would make a part too large, the conversation is split by row number instead.
    """
    part = floor(col("turn") / turns_per_part).alias("part")
    message = _turn(col("role"), col("text")).alias("said")
    chat_key = struct("conv_id").alias("chat")
    turns = df.select("conv_id", chat_key, part, "turn", message)
    part_sizes = turns.groupBy("chat", "part").count()
    skewed_chats = materialize(
        part_sizes.filter(col("count") > turns_per_part).select("chat").distinct()
    )
    if not skewed_chats.isEmpty():
        helper_cols = {"is_last": isnull("turn"), "one": lit(1)}
        skewed_turns = with_serial_ids(
            prefiltered_join(turns, skewed_chats, "chat").withColumns(helper_cols)
        )
        indexed = with_prefix_sum(
            skewed_turns,
            ["chat"],
            ["is_last", "turn", "said", "serial"],
            "one",
            "before",
        )
        renumbered = indexed.withColumn("turn", col("before")).withColumn("part", part)
        turns = prefiltered_anti_join(turns, skewed_chats, "chat").unionByName(
            renumbered.select(turns.columns)
        )
    sorted_turns = sort_array(collect_list(struct("turn", "said")))
    return turns.groupBy("conv_id", "part").agg(sorted_turns["said"].alias("turns"))


def _fingerprint(sorted_paths: Column) -> Column:
    return xxhash64(array_join(sorted_paths, "\n"))


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _add_prefix(prefix: Column, paths: Column) -> Column:
    return transform(paths, lambda path: concat(prefix, path))


def _turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
