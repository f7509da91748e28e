"""Bring chat records of different layouts into one text format for training.

A record's layout is told by the paths of its filled fields. Their hash picks
a mapping, a plain expression, that gives the record's turns. A turn is then
written as ``### role: text </turn>`` and a line feed. What could be taken for
these marks inside a role or text is broken up by ``\\.``, and a backslash is
doubled, so that every turn can be read back exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = " </turn>\n"
_PAIR = "array(named_struct('role', 'user', 'text', {}), named_struct('role', 'assistant', 'text', {}))"
#: For each layout, the field paths that a record fills, and its turns.
LAYOUTS = {
    ("messages[].content", "messages[].role"): "transform(messages, m -> named_struct('role', m.role, 'text', m.content))",
    ("conversations[].from", "conversations[].value"): "transform(conversations, m -> named_struct('role', CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, 'text', m.value))",
    ("prompt", "response"): _PAIR.format("prompt", "response"),
    ("completion", "prompt"): _PAIR.format("prompt", "completion"),
    ("instruction", "output"): _PAIR.format("instruction", "output"),
    ("input", "instruction", "output"): _PAIR.format("concat(instruction, '\\n\\n', input)", "output"),
}


def field_paths(kind: T.DataType, path: str) -> list[str]:
    """The paths of the plain values below a field."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path + "[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}")]
    return [path]


def canonical_turns(records: DataFrame) -> Column:
    """Each record's turns as an array of role and text; null for a record of no known layout.

    Fields that no layout knows, in or beside messages, don't matter.
    """
    known = {p for layout in LAYOUTS for p in layout}
    columns = {f.name: [p for p in sorted(field_paths(f.dataType, f.name)) if p in known] for f in records.schema}
    filled = [F.when(F.col(name).isNotNull(), F.lit(",".join(paths))) for name, paths in sorted(columns.items()) if paths]
    fingerprint = F.xxhash64(F.concat_ws(",", *filled))
    there = {p for paths in columns.values() for p in paths}
    turns = [F.when(fingerprint == F.xxhash64(F.lit(",".join(layout))), F.expr(how)) for layout, how in LAYOUTS.items() if there.issuperset(layout)]
    return F.coalesce(*turns) if turns else F.lit(None).cast("array<struct<role:string,text:string>>")


def gathered_turns(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Conversations stored as one row for each turn (key, turn, role, text), as records with messages.

    Turns without a number come first, those of the same number are ordered by role and text; repeated rows are
    repeated turns. Null keys are one conversation.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    return rows.groupBy(key).agg(turns.alias("messages"))


def escaped(text: Column) -> Column:
    """The text with backslashes doubled and marks broken up; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    marks = {"</turn>": "<\\./turn>", ": ": ":\\. "}
    return reduce(lambda t, m: F.replace(t, F.lit(m), F.lit(marks[m])), marks, F.regexp_replace(text, "#(?=#)", r"#\\."))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"\\(?:(\\)|\.)", "$1")


def format_chats(records: DataFrame, learn: str = "assistant") -> DataFrame:
    """Add to every record its formatted text and its loss mask.

    The mask has three lengths in code points for each turn: ``skip`` before
    the text to learn, ``take`` for it, and ``rest``. Only texts of the role
    ``learn`` are taken. Columns formatted and loss_mask of ``records`` are
    replaced. Records of no known layout or with null turns get nulls, and
    records without turns an empty text. Null roles and texts are empty.
    """
    turn = lambda t: F.struct(F.concat(F.lit("### "), escaped(t["role"]), F.lit(": ")).alias("head"), escaped(t["text"]).alias("text"), F.coalesce(t["role"] == learn, F.lit(False)).alias("learn"))
    end = F.lit(END)
    skip, size = lambda t: F.length(t["head"]), lambda t: F.length(t["text"])
    mask = lambda t: F.struct(F.when(t["learn"], skip(t)).otherwise(skip(t) + size(t)).alias("skip"), F.when(t["learn"], size(t)).otherwise(0).alias("take"), F.length(end).alias("rest"))
    return (
        records.withColumn("_turns", F.transform(canonical_turns(records), turn))
        .withColumn("formatted", F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["text"], end)), ""))
        .withColumn("loss_mask", F.transform("_turns", mask))
        .drop("_turns")
    )


def read_turns(formatted: Column, loss_mask: Column) -> Column:
    """The turns of a formatted text: role, text, and what of the text lies under the loss mask."""
    parts = F.split(formatted, END)
    parts = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(F.arrays_zip(parts.alias("turn"), loss_mask.alias("mask")), lambda p: F.struct(
        unescaped(F.regexp_extract(p["turn"], "(?s)^### (.*?): ", 1)).alias("role"),
        unescaped(F.regexp_replace(p["turn"], "(?s)^### .*?: ", "")).alias("text"),
        unescaped(F.substring(p["turn"], p["mask"]["skip"] + 1, p["mask"]["take"])).alias("learnt"),
    ))
