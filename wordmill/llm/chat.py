"""Chat formatting: records of different layouts become turns, turns become marked text.

Each record's nested field paths are hashed to a fingerprint. The fingerprint selects a
declarative mapping, so tables that mix prompt, instruction and message layouts are
converted in one pass of SQL functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<turn>", "<turn:text>", "</turn>\n"
TURNS_TYPE = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: its field paths and the SQL expression that yields its turns.

    ``optional`` fields may be absent or null. ``turns`` gives an array of structs of role
    and text; a null element is left out.
    """

    paths: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()


def _said(role: str, field: str) -> str:
    return f"named_struct('role', '{role}', 'text', {field})"


#: Other names that message lists use for the usual roles.
ROLE_NAMES = "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END"
BY_TURN = "transform(turns, m -> named_struct('role', m.role, 'text', m.text))"
LAYOUTS = (
    Layout(("turns[].role", "turns[].text"), BY_TURN),
    Layout(("turns[].role", "turns[].text", "turns[].turn"), BY_TURN),
    Layout(("messages[].content", "messages[].role"),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"),
           f"transform(conversations, m -> named_struct('role', {ROLE_NAMES}, 'text', m.value))"),
    Layout(("prompt",), f"array({_said('user', 'prompt')}, {_said('assistant', 'response')})", ("response",)),
    Layout(("prompt",), f"array({_said('user', 'prompt')}, {_said('assistant', 'completion')})", ("completion",)),
    Layout(("instruction",),
           f"array(IF(system IS NULL, NULL, {_said('system', 'system')}), "
           r"named_struct('role', 'user', 'text', concat_ws('\n\n', instruction, nullif(input, ''))), "
           f"{_said('assistant', 'output')})", ("input", "output", "system")),
)


def field_paths(kind: T.DataType, path: str) -> Iterator[str]:
    """Paths of the leaf fields below ``path``; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, f"{path}[]")
    elif isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{path}.{field.name}")
    else:
        yield path


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _fingerprints(layout: Layout) -> set[str]:
    """Fingerprints of a layout with each choice of its optional fields."""
    return {fingerprint((*layout.paths, *some)) for n in range(len(layout.optional) + 1)
            for some in combinations(layout.optional, n)}


def to_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` (fingerprint of the record's fields) and ``chat`` (its canonical turns).

    Only columns that some layout names count; ids, metadata and other columns stay as
    they are, except that ``layout`` and ``chat`` are replaced. A null column counts as
    absent. A record whose fingerprint no layout has gets a null ``chat``. Null roles and
    texts become empty. If two layouts share a fingerprint, the first one applies.
    """
    known = sorted({p.split("[")[0] for x in layouts for p in (*x.paths, *x.optional)})
    paths = {f.name: tuple(field_paths(f.dataType, f.name)) for f in records.schema if f.name in known}
    present = [F.when(F.col(name).isNotNull(), F.array(*map(F.lit, found))).otherwise(F.array().cast("array<string>"))
               for name, found in paths.items()]
    listed = F.array_join(F.array_sort(F.concat(*present)), "\n") if present else F.lit("")
    absent = [name for name in known if name not in paths]
    df = records.withColumn("layout", F.sha2(listed, 256)).withColumns(
        {name: F.lit(None).cast("string") for name in absent})

    leaves = {path for found in paths.values() for path in found}
    chat = F.lit(None).cast(TURNS_TYPE)
    for layout in reversed(layouts):
        if set(layout.paths) <= leaves and all(name in leaves or name in absent for name in layout.optional):
            fits = F.col("layout").isin(sorted(_fingerprints(layout)))
            chat = F.when(fits, F.expr(layout.turns).cast(TURNS_TYPE)).otherwise(chat)
    chat = F.transform(F.filter(chat, lambda t: t.isNotNull()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return df.withColumn("chat", chat).drop(*absent)


def escaped(text: Column) -> Column:
    """The text with a backslash more inside everything that could pass for a turn mark."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def format_chat(chats: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Add ``segments`` and ``formatted`` from the turns in ``chat``.

    A turn reads ``<turn>role<turn:text>text</turn>`` and a line feed. ``segments`` cuts
    the formatted text into stretches with a flag: the loss counts where ``trained`` is
    true, which is the text of each turn whose role is in ``trained``. A null ``chat``
    gives null results, an empty one no segments and an empty text.
    """
    def cut(turn: Column) -> Column:
        def part(text: Column, flag: Column) -> Column:
            return F.struct(text.alias("text"), flag.alias("trained"))

        return F.array(part(F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT)), F.lit(False)),
                       part(escaped(turn["text"]), turn["role"].isin(*trained)), part(F.lit(END), F.lit(False)))

    df = chats.withColumn("segments", F.flatten(F.transform("chat", cut)))
    return df.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds: the inverse of ``format_chat``."""
    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, len(TURN) + 1, F.length(part)), TEXT)
        return F.struct(unescaped(F.get(halves, F.lit(0))).alias("role"), unescaped(F.get(halves, F.lit(1))).alias("text"))

    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def trained_text(segments: Column) -> Column:
    """All text that the loss counts, as it was before escaping."""
    counted = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(counted, lambda s: unescaped(s["text"])), "")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record per conversation from rows of conv_id, turn, role and text.

    Turns are ordered by number; equal numbers by role, then text; a null number comes first.
    """
    said = F.collect_list(F.struct("turn", "role", "text"))
    return rows.groupBy("conv_id").agg(F.sort_array(said).alias("turns"))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn and digest what the output holds."""
    done = format_chat(to_turns(conversation_records(conversations)))
    df = done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                     trained_text(F.col("segments")).alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return df.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                     F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                     F.length("formatted").cast("long").alias("formatted_chars"))
