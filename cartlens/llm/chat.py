"""Turn chat records of many layouts into one training format.

A record's layout is recognised by its fingerprint, a hash of its nested field
paths, which selects a declarative mapping to turns of role and text.  The turns
are written with control strings around them; the same strings inside a text are
escaped, so that the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import map_text

START, END = "<|im_start|>", "<|im_end|>"
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    ``turns`` gives for each role the fields whose texts make up its turn; these turns
    come first.  ``each`` names a list with one turn per item, empty for the record itself,
    and ``role`` and ``text`` the fields of an item.  The fields in ``repeated`` only repeat
    what the turns say.
    """

    each: str = ""
    role: str = ""
    text: str = ""
    turns: dict[str, tuple[str, ...]] = field(default_factory=dict)
    repeated: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        prefix = f"{self.each}[]." if self.each else ""
        items = {prefix + self.role, prefix + self.text} if self.role else set()
        return items.union(self.repeated, *self.turns.values())

    def read(self, record: dict) -> list[tuple[str, str]]:
        turns = [(role, "\n\n".join(filter(None, (plain_text(record[name]) for name in names))))
                 for role, names in self.turns.items()]
        if self.role:
            for item in record[self.each] if self.each else [record]:
                if not isinstance(item, dict):
                    raise ValueError("a turn is no object")
                role = plain_text(item.get(self.role))
                turns.append((ROLES.get(role, role), plain_text(item.get(self.text))))
        return turns


def plain_text(value: object) -> str:
    """The text of a field: null is empty, numbers are written out, the parts of a list are joined."""
    if isinstance(value, str):
        return value
    if isinstance(value, list):
        return "".join(map(plain_text, value))
    if isinstance(value, dict):
        if "text" not in value:
            raise ValueError("a part has no text")
        return plain_text(value["text"])
    return "" if value is None else json.dumps(value)


SYSTEM = {"system": ("system",)}
MAPPINGS = (
    Mapping(role="role", text="text"),
    Mapping(role="role", text="content"),
    Mapping("messages", "role", "content"),
    Mapping("messages", "role", "content", SYSTEM),
    Mapping("messages", "role", "content", repeated=("prompt",)),
    Mapping("conversations", "from", "value"),
    Mapping("conversations", "from", "value", SYSTEM),
    Mapping(turns={"user": ("prompt",), "assistant": ("completion",)}),
    Mapping(turns={"user": ("prompt",), "assistant": ("response",)}),
    Mapping(turns={**SYSTEM, "user": ("prompt",), "assistant": ("response",)}),
    Mapping(turns={"user": ("question",), "assistant": ("answer",)}),
    Mapping(turns={"user": ("instruction",), "assistant": ("output",)}),
    Mapping(turns={"user": ("instruction", "input"), "assistant": ("output",)}),
)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields without fields of their own; ``[]`` stands for a list's items."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "surrogatepass")).hexdigest()[:16]


@dataclass(frozen=True)
class Reader:
    """Reads records by their fingerprints; fields that no mapping uses don't count."""

    mappings: tuple[Mapping, ...] = MAPPINGS

    def __post_init__(self) -> None:
        object.__setattr__(self, "known", {fingerprint(m.paths()): m for m in self.mappings})
        object.__setattr__(self, "used", set().union(*(m.paths() for m in self.mappings)))

    def layout(self, paths: set[str]) -> set[str]:
        """The used fields among ``paths``; a text given in parts, like ``content[].text``, counts as one field."""
        return {used for used in self.used
                if used in paths or any(path.startswith((f"{used}[", f"{used}.")) for path in paths)}

    def read(self, record: str | None) -> tuple[list[tuple[str, str]], str | None, str | None]:
        """Turns of a JSON record or, if it can't be read, none, its fingerprint and the reason."""
        try:
            value = json.loads(record or "")
            paths = field_paths(value)
        except (ValueError, RecursionError):
            return [], None, "not JSON, or nested too deeply"
        mapping = self.known.get(fingerprint(self.layout(paths))) if isinstance(value, dict) else None
        try:
            if mapping is None:
                raise ValueError("unknown layout")
            turns = mapping.read(value)
        except (LookupError, ValueError) as error:
            return [], fingerprint(paths), str(error)
        if "\\u" in record:  # halves of surrogate pairs can only come from escapes, and no text may hold them
            turns = [tuple(part.encode("utf-8", "replace").decode() for part in turn) for turn in turns]
        return turns, None, None


RECORD = "struct<turns array<struct<role string, text string>>, layout string, problem string>"


def read_records(record: Column, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """Turns (role, text) of each JSON record, and ``problem`` where it can't be read, else null.

    A null or malformed record, an unknown layout, a turn that is no object and a part
    without text are such problems.  They give an empty array of turns, and ``layout``, the
    fingerprint of all fields, so that a mapping can be written for the records that share it.
    """
    reader = Reader(mappings)

    def read(value: str | None) -> dict:
        turns, layout, problem = reader.read(value)
        return {"turns": [{"role": role, "text": text} for role, text in turns], "layout": layout, "problem": problem}

    return map_text(record, lambda value: [read(value)], f"array<{RECORD}>")[0]


def canonical_turns(record: Column, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """Array of turns (role, text) of each JSON record, empty where ``read_records`` has a problem."""
    return read_records(record, mappings)["turns"]


def escape(text: str) -> str:
    """Put one more backslash into each ``<|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text starts and ends if a model is to learn it."""
    head = f"{START}{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n"
    body = escape(text)
    learned = len(body) if role == "assistant" else 0
    return f"{head}{body}{END}\n", len(head), len(head) + learned


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, body = formatted[len(START):-len(END) - 1].partition("\n")
    plain = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return plain, unescape(body)


FORMATTED = "formatted string, loss_start int, loss_end int"


def format_turns(turns: Column) -> Column:
    """Formatted turns with their loss masks, for an array of turns (role, text).

    Joined in order, the formatted turns are the training text.  A mask spans the
    characters to learn from ``loss_start`` to ``loss_end``; it is empty but for assistants.
    """
    names = [part.split()[0] for part in FORMATTED.split(", ")]
    return map_text(turns, lambda own: [dict(zip(names, write_turn(t["role"], t["text"])))
                                        for t in (own if own is not None else [])],
                    f"array<struct<{FORMATTED}>>")


def format_rows(rows: DataFrame) -> DataFrame:
    """Formatted turns of conversations stored as one row per turn (conv_id, turn, role, text).

    A null role or text counts as empty.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    turns = format_turns(canonical_turns(record))
    return rows.select("conv_id", "turn", F.posexplode(turns).alias("part", "own")).select(
        "conv_id", "turn", "part", "own.*")


DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
          "formatted_chars long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digest of each conversation, read back from its formatted turns.

    The rows of a conversation are hashed one by one as they stream past in
    order, so a conversation of any length needs little memory.  Rows with the
    same turn number are ordered by their formatted text; rows without a conv_id
    belong to no conversation.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, turns, loss, sums = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def row() -> tuple:
            return current, sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2]

        names = [part.split()[0] for part in DIGEST.split(", ")]
        for batch in batches:
            done = []
            for conv_id, text, start, end in zip(batch["conv_id"], batch["formatted"],
                                                 batch["loss_start"], batch["loss_end"]):
                if conv_id != current:
                    if sums[0]:
                        done.append(row())
                    current, turns, loss, sums = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                learned = unescape(text[start:end])
                turns.update("{}\n{}\n".format(*read_turn(text)).encode("utf-8", "surrogatepass"))
                loss.update(learned.encode("utf-8", "surrogatepass"))
                sums = [sums[0] + 1, sums[1] + len(learned), sums[2] + len(text)]
            yield pd.DataFrame(done, columns=names)
        if sums[0]:
            yield pd.DataFrame([row()], columns=names)

    ordered = (formatted.where("conv_id is not null").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "part", "formatted"))
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInPandas(digest, DIGEST)
