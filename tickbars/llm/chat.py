"""Bring chat records of any known layout into turns, and format turns for training.

Data sets store chats as prompts with answers, instructions with inputs,
lists of messages, or one row a turn. The names of a record's nested fields
tell which: they are hashed into a fingerprint, which selects a declarative
mapping (``LAYOUTS``) to turns of ``role`` and ``text``.

The template marks turns with control strings. Where a text holds one of them,
or the escape sign, it is escaped, so turns can always be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLE, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that a model may take for the bounds of turns, of this template and of common others.
CONTROLS = [ROLE, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
            "<|endoftext|>", "<|startoftext|>"]
#: A control string, or the escape sign, with its first character apart.
_CONTROL = "|".join(rf"(?:{re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROLS)


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: a list with a role and a text, or a field for each role; and a system text before them."""

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()  # role and field, in order; a repeated role continues its turn
    system: str = ""

    def paths(self) -> frozenset[str]:
        if self.turns:
            return frozenset({self.turns, f"{self.turns}.{self.role}", f"{self.turns}.{self.text}", self.system} - {""})
        return frozenset({self.role, self.text, self.system, *(f for _, f in self.fields)} - {""})


LAYOUTS = [
    Layout(role="role", text="text"),
    Layout(role="role", text="content"),
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="messages", role="role", text="text"),
    Layout(turns="conversations", role="from", text="value"),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "question"), ("assistant", "answer"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
]
#: Layouts of whole chats; each also occurs with a system text.
WHOLE = [x for x in LAYOUTS if x.turns or x.fields]
LAYOUTS += [replace(x, system="system") for x in WHOLE]

#: Other names for the three roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_KNOWN = frozenset().union(*(x.paths() for x in LAYOUTS))
_OF_WHOLE = frozenset({"system"}).union(*(x.paths() for x in WHOLE))


def fingerprint(paths: set[str] | frozenset[str]) -> int:
    """Hash of the field paths that any layout knows; others do not matter."""
    return zlib.crc32("\n".join(sorted(paths & _KNOWN)).encode())


_BY_FINGERPRINT = {fingerprint(x.paths()): x for x in LAYOUTS}


def layout_of(paths: set[str]) -> Layout | None:
    """The layout with the fingerprint of these paths; else the one that finds most of its paths, if any finds all.

    There is none for a whole chat if another field that could hold one of its turns would be left out.
    """
    exact = _BY_FINGERPRINT.get(fingerprint(paths))
    found = exact or max((x for x in LAYOUTS if x.paths() <= paths), key=lambda x: len(x.paths()), default=None)
    left_out = found and (found.turns or found.fields) and (paths & _OF_WHOLE) - found.paths()
    return None if left_out else found


def schema_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Dotted paths of all fields of a schema; lists add no level."""
    if isinstance(kind, T.ArrayType):
        return schema_paths(kind.elementType, prefix)
    if not isinstance(kind, T.StructType):
        return set()
    own = {prefix + f.name for f in kind}
    return own.union(*(schema_paths(f.dataType, f"{prefix}{f.name}.") for f in kind)) if own else own


def record_paths(value: object, prefix: str = "") -> set[str]:
    """Dotted paths of all fields of a parsed JSON record that hold a value."""
    if isinstance(value, list):
        return set().union(*(record_paths(x, prefix) for x in value))
    if not isinstance(value, dict):
        return set()
    found: set[str] = set()
    for name, x in value.items():
        if x is not None:
            found |= {prefix + name} | record_paths(x, f"{prefix}{name}.")
    return found


def record_turns(record: object) -> list[tuple[str, str]] | None:
    """Role and text of each turn of a parsed JSON record; none if its layout is unknown."""
    layout = layout_of(record_paths(record))
    if layout is None:
        return None
    if layout.turns or layout.role:
        rows = record[layout.turns] if layout.turns else [record]
        found = [(x.get(layout.role), x.get(layout.text)) for x in (rows if isinstance(rows, list) else [rows]) if isinstance(x, dict)]
    else:
        found = []
        for role, field in layout.fields:
            if found and found[-1][0] == role:
                found[-1] = (role, "\n\n".join(x for x in (found[-1][1], record[field]) if x))
            else:
                found.append((role, record[field]))
    if layout.system:
        found.insert(0, ("system", record[layout.system]))
    as_text = lambda x: x if isinstance(x, str) else "" if x is None else json.dumps(x, ensure_ascii=False)
    return [(ROLES.get(as_text(role), as_text(role)), as_text(text)) for role, text in found]


def turns_of_json(records: DataFrame, key: str, payload: str) -> DataFrame:
    """``key, turn, role, text`` of JSON records whose layouts may differ from row to row.

    Records that are null, broken or of an unknown layout give one row with a
    null ``turn``, so nothing is lost unseen.
    """
    kind = records.schema[key].dataType

    def run(batches):
        for batch in batches:
            out = []
            for i, text in zip(batch["key"].to_pylist(), batch["payload"].to_pylist(), strict=True):
                try:
                    turns = record_turns(json.loads(text)) if text else None
                except ValueError:
                    turns = None
                out += [(i, k, *turn) for k, turn in enumerate(turns)] if turns else [(i, None, None, None)]
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (batch["key"].type, pa.int64(), pa.string(), pa.string()), strict=True)], ["key", "turn", "role", "text"])

    return (records.select(records[key].alias("key"), records[payload].alias("payload"))
            .mapInArrow(run, f"key {kind.simpleString()}, turn long, role string, text string").withColumnRenamed("key", key))


def turns_of_table(records: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """``key, turn, role, text`` of a table with one record a row, or with one turn a row numbered by ``order``.

    A null text counts as empty; a null system text gives no turn. Rows with the same turn number are all kept.
    """
    layout = layout_of(schema_paths(records.schema))
    if layout is None:
        raise ValueError(f"no layout for the fields {sorted(schema_paths(records.schema))}")
    clean = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    if layout.role and not layout.turns:
        place = records[order].cast("long") if order else F.lit(0).cast("long")
        return _canonical(records.select(records[key].alias(key), place.alias("turn"),
                                         clean(records[layout.role]).alias("role"), clean(records[layout.text]).alias("text")))
    pair = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    if layout.turns:
        turns = F.transform(records[layout.turns], lambda x: pair(clean(x[layout.role]), clean(x[layout.text])))
    else:
        merged: dict[str, list[Column]] = {}
        for role, field in layout.fields:
            merged.setdefault(role, []).append(F.when(records[field] != "", records[field]))
        turns = F.array(*(pair(F.lit(role), F.concat_ws("\n\n", *parts)) for role, parts in merged.items()))
    if layout.system:
        first = F.array(pair(F.lit("system"), records[layout.system].cast("string")))
        turns = F.concat(F.filter(first, lambda x: x["text"].isNotNull()), F.coalesce(turns, F.slice(first, 1, 0)))
    return _canonical(records.select(records[key].alias(key), F.posexplode(turns).alias("turn", "_t")).select(
        key, F.col("turn").cast("long"), "_t.role", "_t.text"))


def _canonical(turns: DataFrame) -> DataFrame:
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return turns.withColumn("role", F.coalesce(F.try_element_at(names, F.col("role")), F.col("role")))


def escaped(text: Column) -> Column:
    """Double each backslash, and put one behind the first character of each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({_CONTROL})", r"$1\\")


_ESCAPE = re.compile(r"\\(\\?)")


def unescaped(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


def format_turns(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Add ``formatted`` and the loss mask of each turn.

    A chat's training text is its turns' ``formatted`` one after the other.
    The loss covers ``loss_length`` code points from ``loss_start`` (0-based) of
    each turn: the text of role ``learn``, without any mark.
    """
    head = F.concat(F.lit(ROLE), escaped(F.col("role")), F.lit(TEXT))
    body = escaped(F.col("text"))
    return turns.withColumns({
        "formatted": F.concat(head, body, F.lit(END)), "loss_start": F.length(head),
        "loss_length": F.when(F.col("role") == learn, F.length(body)).otherwise(0)})


_TURN = re.compile(re.escape(ROLE) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

READ_SCHEMA = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def read_back(formatted: DataFrame, key: str) -> DataFrame:
    """What each chat's formatted turns say: counts and digests of the parsed turns and of the masked text.

    The turns of a chat arrive in order and are digested one at a time, so a
    chat of any length needs no more memory than one turn.
    """
    def run(batches):
        current, state, done = None, None, []
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("key", "formatted", "loss_start", "loss_length"))
            for i, text, start, length in zip(*columns, strict=True):
                if state is None or i != current:
                    if state:
                        done.append((current, *state.row()))
                    current, state = i, _Digest()
                state.add(text, text[start : start + length])
            if done:
                yield _rows(done, batch["key"].type)
                done = []
        if state:
            yield _rows([(current, *state.row())], batch["key"].type)

    kind = formatted.schema[key].dataType.simpleString()
    ordered = (formatted.select(formatted[key].alias("key"), "turn", "formatted", "loss_start", "loss_length")
               .repartition("key").sortWithinPartitions("key", "turn", "formatted"))
    return ordered.mapInArrow(run, f"key {kind}, {READ_SCHEMA}").withColumnRenamed("key", key)


class _Digest:
    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n = self.loss_chars = self.chars = 0

    def add(self, formatted: str, masked: str) -> None:
        for role, text in _TURN.findall(formatted):
            self.turns.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
            self.n += 1
        masked = unescaped(masked)
        self.loss.update(masked.encode())
        self.loss_chars += len(masked)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.n, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _rows(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    types = (key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    names = ("key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
