"""Normalize chat records with different schemas into canonical turns, using only built-in Spark functions.

A record's schema fingerprint is the hash of its nested field paths, such as ``messages[].role``. The fingerprint
selects a layout, a declarative mapping from the record's fields to roles and texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

TURNS_TYPE = "array<struct<role: string, text: string>>"


def _text(node: Column, path: str) -> Column:
    return try_variant_get(node, f"$.{path}", "string")


def _items(node: Column, path: str) -> Column:
    return try_variant_get(node, f"$.{path}", "array<variant>")


@dataclass(frozen=True)
class Fields:
    """Extracts one turn with a fixed role by joining the available fields with blank lines."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        texts = array_compact(array(*[_text(record, path) for path in self.paths]))
        turn = struct(
            lit(self.role).alias("role"),
            array_join(array_remove(texts, ""), "\n\n").alias("text"),
        )
        return when(F.size(texts) > 0, array(turn)).otherwise(array().cast(TURNS_TYPE))


@dataclass(frozen=True)
class Messages:
    """Extracts one turn per array element. If ``part_key`` is set, each element's text is an array of parts."""

    path: str
    role_key: str = "role"
    text_key: str = "content"
    part_key: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        text_path = (
            f"{self.text_key}[].{self.part_key}" if self.part_key else self.text_key
        )
        return f"{self.path}[].{self.role_key}", f"{self.path}[].{text_path}"

    def turns(self, record: Column) -> Column:
        return transform(_items(record, self.path), lambda message: self._turn(message))

    def _turn(self, message: Column) -> Column:
        raw_role = _text(message, self.role_key)
        role = coalesce(
            *[when(raw_role == old, new) for old, new in self.role_names.items()],
            raw_role,
            lit(""),
        )
        text = _text(message, self.text_key)
        if self.part_key:
            parts = transform(
                _items(message, self.text_key), lambda part: _text(part, self.part_key)
            )
            text = coalesce(array_join(parts, ""), text)
        return struct(role.alias("role"), coalesce(text, lit("")).alias("text"))


@dataclass(frozen=True)
class Layout:
    """A record format: its required field paths and the turn extractors (``parts``) to apply in order."""

    name: str
    required: tuple[str, ...]
    parts: tuple[Fields | Messages, ...]
    tolerated: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {
            *self.required,
            *self.tolerated,
            *chain.from_iterable(part.paths for part in self.parts),
        }

    def schemas(self) -> list[str]:
        """Return every valid set of field paths for this layout, each as a sorted, comma-separated string."""
        optional = sorted(self.paths - set(self.required))
        subsets = chain.from_iterable(
            combinations(optional, size) for size in range(len(optional) + 1)
        )
        return [",".join(sorted(self.required + subset)) for subset in subsets]


_SYSTEM = Fields("system", ("system",))


def _single_turn_layout(name: str, inputs: tuple[str, ...], output: str) -> Layout:
    return Layout(
        name,
        (inputs[0], output),
        (_SYSTEM, Fields("user", inputs), Fields("assistant", (output,))),
    )


LAYOUTS = (
    Layout("messages", ("messages[].role",), (_SYSTEM, Messages("messages"))),
    Layout(
        "message_parts",
        ("messages[].role", "messages[].content[].text"),
        (_SYSTEM, Messages("messages", part_key="text")),
        tolerated=("messages[].content",),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM,
            Messages(
                "conversations",
                "from",
                "value",
                role_names={"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "prompt_messages",
        ("prompt[].role", "completion[].role"),
        (Messages("prompt"), Messages("completion")),
    ),
    _single_turn_layout("instruction", ("instruction", "input"), "output"),
    _single_turn_layout("instruction_context", ("instruction", "context"), "response"),
    _single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _single_turn_layout("prompt_response", ("prompt",), "response"),
    _single_turn_layout("question_answer", ("question", "context"), "answer"),
)


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``fingerprint``, ``layout`` and ``turns`` for every input row, including duplicates.

    ``record`` is a JSON string; use ``to_json(struct("*"))`` to build it from any schema. Null fields and fields
    not referenced by any layout are excluded from the fingerprint. If several layouts match, the first is used.
    Null, malformed and unrecognized records are kept, with null ``layout`` and ``turns``.
    In a message array, a missing role or text becomes an empty string. Other columns are ignored, and empty
    input produces empty output.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    names = {
        schema: layout.name
        for layout in reversed(layouts)
        for schema in layout.schemas()
    }
    layout_lookup = create_map(
        *chain(*[(xxhash64(lit(schema)), lit(name)) for schema, name in names.items()])
    )

    record = col("record")
    schema = array_join(
        array_intersect(lit(known_paths), _leaf_paths(record, max_depth)), ","
    )
    turn_exprs = [
        when(
            col("layout") == layout.name,
            concat(*[part.turns(record) for part in layout.parts]),
        )
        for layout in layouts
    ]
    return (
        records.select("conv_id", try_parse_json(record).alias("record"))
        .withColumn("fingerprint", xxhash64(schema))
        .withColumn("layout", try_element_at(layout_lookup, "fingerprint"))
        .select(
            "conv_id", "fingerprint", "layout", coalesce(*turn_exprs).alias("turns")
        )
    )


def _leaf_paths(record: Column, max_depth: int) -> Column:
    """Return the paths of a record's non-null values, flattening objects and arrays up to ``max_depth`` levels."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        items = try_variant_get(parent["value"], "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda kv: make_node(
                    concat_ws(".", parent["path"], kv["key"]), kv["value"]
                ),
            ),
            transform(
                items, lambda item: make_node(concat(parent["path"], lit("[]")), item)
            ),
            array(parent),
        )

    root = array(make_node(lit(None).cast("string"), record))
    levels = sequence(lit(1), lit(max_depth))
    leaves = aggregate(
        levels, root, lambda nodes, _: flatten(transform(nodes, expand_node))
    )
    return F.filter(
        leaves, lambda leaf: leaf["value"].isNotNull() & ~is_variant_null(leaf["value"])
    )["path"]
