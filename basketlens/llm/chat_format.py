"""Conversations of any known layout as one text with marked turns.

The nested paths of the fields that a row fills are hashed; the hash selects the
declared mapping that turns them into turns of (role, text).  The template then
marks the turns and escapes control strings inside texts, so that no text can
end its turn or begin another, and every text can be read back as it was.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, STOP, LINE = "<|im_start|>", "<|im_end|>", "<|newline|>"


def fingerprint(paths: frozenset[str]) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(kind: T.DataType, at: str = "") -> frozenset[str]:
    """Paths of all leaves, such as ``messages[].role``."""
    if isinstance(kind, T.StructType):
        return frozenset().union(*(field_paths(f.dataType, f"{at}.{f.name}" if at else f.name) for f in kind.fields))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return frozenset([at])


@dataclass(frozen=True)
class Layout:
    """``turns`` is the SQL that makes an array of (role, text) of the columns; ``per_turn`` if a row holds one turn."""

    paths: frozenset[str]
    turns: str
    per_turn: bool = False


def _layout(paths: str, turns: str, per_turn: bool = False) -> Layout:
    return Layout(frozenset(paths.split()), turns, per_turn)


#: Known layouts; a row that fills the fields of several goes by the first.
LAYOUTS = (
    _layout("messages[].role messages[].content", "transform(messages, m -> struct(m.role as role, m.content as text))"),
    _layout(
        "conversations[].from conversations[].value",
        "transform(conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))",
    ),
    _layout("turn role text", "array_sort(collect_list(struct(turn, role, text)))", per_turn=True),
    _layout(
        "instruction input output",
        "array(struct('user' as role, concat_ws('\\n', instruction, nullif(input, '')) as text), struct('assistant' as role, output as text))",
    ),
    _layout("instruction output", "array(struct('user' as role, instruction as text), struct('assistant' as role, output as text))"),
    _layout("prompt completion", "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))"),
)


def _layouts_by_fingerprint(columns: dict[str, frozenset[str]], layouts: list[Layout]) -> dict[str, int]:
    """The layout's number for every set of filled columns that has one.

    It is the first whose fields are all filled, else the first that names all
    filled fields.
    """
    found = {}
    for n in range(len(columns) + 1):
        for filled in combinations(sorted(columns), n):
            paths = frozenset().union(*(columns[c] for c in filled))
            fits = [i for i, x in enumerate(layouts) if x.paths <= paths] + [i for i, x in enumerate(layouts) if paths <= x.paths]
            if fits:
                found[fingerprint(paths)] = fits[0]
    return found


def canonical_turns(rows: DataFrame, id_col: str) -> DataFrame:
    """(id, turns) of every conversation, ``turns`` an array of (role, text) without nulls.

    Each row goes by the layout of the fields that it fills, so a table may mix
    layouts; one that fills no field goes by the first layout of the table.  A row
    that fills parts of several layouts and none of them whole fails the job.
    Rows that hold one turn each are put in order of turn, then role and text;
    null turns come first and repeated rows stay.  Null roles and texts are
    empty, a null list of turns has none.  Columns that no layout of the table
    names are ignored.
    """
    paths = field_paths(rows.schema)
    layouts = [x for x in LAYOUTS if x.paths <= paths]
    if not layouts:
        raise ValueError(f"no layout is known for the fields {', '.join(sorted(paths))}")
    named = frozenset().union(*(x.paths for x in layouts))
    columns = {f.name: own for f in rows.schema.fields if (own := field_paths(f.dataType, f.name) & named)}
    text = lambda x: F.coalesce(x.cast("string"), F.lit(""))
    turns = lambda x: F.transform(F.coalesce(F.expr(x.turns), F.array()), lambda t: F.struct(text(t["role"]).alias("role"), text(t["text"]).alias("text")))
    if len(layouts) == 1:
        chosen = F.lit(0)
    else:
        filled = F.flatten(F.array(*(F.when(F.col(c).isNotNull(), F.array(*map(F.lit, sorted(own)))).otherwise(F.array().cast("array<string>")) for c, own in columns.items())))
        numbers = F.create_map(*(F.lit(x) for pair in _layouts_by_fingerprint(columns, layouts).items() for x in pair))
        chosen = F.try_element_at(numbers, F.sha2(F.array_join(F.array_sort(filled), "\n").cast("binary"), 256))
        chosen = F.coalesce(chosen, F.raise_error(F.concat(F.lit("no layout is known for a row with the fields "), F.array_join(filled, ", "))).cast("int"))
    rows = rows.select(F.col(id_col).alias("_id"), *columns, chosen.alias("_layout"))
    of = lambda i: F.col("_layout") == i
    whole = [(i, x) for i, x in enumerate(layouts) if not x.per_turn]
    parts = [rows.filter(of(i)).groupBy(F.col("_id").alias("id")).agg(turns(x).alias("turns")) for i, x in enumerate(layouts) if x.per_turn]
    if whole:
        parts.append(rows.filter(F.col("_layout").isin([i for i, _ in whole])).select(F.col("_id").alias("id"), F.coalesce(*(F.when(of(i), turns(x)) for i, x in whole)).alias("turns")))
    return reduce(DataFrame.unionByName, parts)


def escape(text: Column) -> Column:
    """Without any ``<|``: a backslash is put before the bar, after those that are there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Adds ``pieces``, the parts of the formatted text with ``loss`` true on those to learn, and ``formatted``, the whole text.

    What assistants say is learned, without the marks around it.
    """
    role = lambda t: F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = lambda t: F.array(
        piece(F.concat(F.lit(START), role(t), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == "assistant"),
        piece(F.lit(f"{STOP}\n"), F.lit(False)),
    )
    return turns.withColumn("pieces", F.flatten(F.transform("turns", parts))).withColumn("formatted", F.array_join("pieces.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before."""
    head = lambda x: F.substring_index(x, "\n", 1)
    body = lambda x: x.substr(F.length(head(x)) + 2, F.length(x) - F.length(head(x)) - 2 - len(STOP))
    marked = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x, i: i > 0)
    return F.transform(
        marked, lambda x: F.struct(unescape(F.replace(head(x), F.lit(LINE), F.lit("\n"))).alias("role"), unescape(body(x)).alias("text"))
    )


def read_learned(pieces: Column) -> Column:
    """The text under the loss mask, as it was before."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def conversation_digests(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Formats all conversations and describes what is read back from the result.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line break, text
    and line break of every turn; length and hash of the learned text; length of
    the formatted text.
    """
    done = format_conversations(canonical_turns(conversations, id_col))
    done = done.select("id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("pieces")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("id").alias(id_col),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
