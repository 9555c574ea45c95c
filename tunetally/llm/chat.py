"""Bring chat and instruction records of many layouts into one training format.

Records come as JSON. The set of their nested field paths, reduced to the paths
that any known layout uses, is hashed to a fingerprint, and the fingerprint selects
a declarative layout: where the turns are, or which fields are which role. All
layouts give the same canonical turns, which one template turns into text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.llm.tables import prepare_workers

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """``turns`` names a list of objects with a role and a text field; otherwise each
    of ``fields`` gives (role, field paths joined by a blank line). Paths in ``optional`` may be absent."""

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        if self.turns:
            return {self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}
        return {path for _, paths in self.fields for path in paths}


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value"),
    Layout("prompt", fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("completion", fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(
        "instruction",
        fields=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
        optional=("system", "input"),
    ),
    Layout("question", fields=(("user", ("question",)), ("assistant", ("answer",)))),
)
# Names that layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: set[str]) -> str:
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all non-null fields, list elements marked ``[]``."""
    if isinstance(value, dict):
        found = {f"{path}.{key}".lstrip(".") for key, inner in value.items() if inner is not None}
        return found.union(*(field_paths(inner, f"{path}.{key}".lstrip(".")) for key, inner in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(inner, f"{path}[]") for inner in value))
    return set()


class Mappings:
    """Layouts by fingerprint, with every choice of their optional fields."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS) -> None:
        self.known = set().union(*(layout.paths() for layout in layouts))
        self.by_print: dict[str, Layout] = {}
        for layout in layouts:
            for n in range(len(layout.optional) + 1):
                for absent in combinations(layout.optional, n):
                    self.by_print.setdefault(fingerprint(layout.paths() - set(absent)), layout)
            if layout.turns:
                self.by_print.setdefault(fingerprint({layout.turns}), layout)

    def select(self, record: object) -> Layout | None:
        return self.by_print.get(fingerprint(field_paths(record) & self.known))


def canonical_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """(role, text) of every turn; missing roles and texts are empty."""
    if layout.turns:
        raw = [(turn.get(layout.role), turn.get(layout.text)) for turn in record[layout.turns] if isinstance(turn, dict)]
    else:
        present = [(role, [record[p] for p in paths if record.get(p) is not None]) for role, paths in layout.fields]
        raw = [(role, "\n\n".join(map(_as_text, texts))) for role, texts in present if texts]
    return [(ROLES.get(role, role) if isinstance(role, str) else _as_text(role), _as_text(text)) for role, text in raw]


def _as_text(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def escape(text: str) -> str:
    """Make ``<|`` impossible: one backslash more between ``<`` and ``|`` wherever they meet."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans (code points) of assistant texts, which carry loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{TURN_START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, TURN_END, "\n"]
        at += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a formatted text was made from."""
    turns = []
    for part in formatted.split(TURN_START)[1:]:
        role, _, text = part.removesuffix("\n").removesuffix(TURN_END).partition("\n")
        turns.append((unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)))
    return turns


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mappings = Mappings()
    for batch in batches:
        rows = []
        for raw in batch.column(1).to_pylist():
            try:
                record = json.loads(raw) if raw is not None else None
            except ValueError:
                record = None
            layout = mappings.select(record)
            text, spans = format_turns(canonical_turns(record, layout)) if layout else (None, [])
            rows.append({"layout": layout and layout.name, "formatted": text, "loss_spans": [{"start": a, "stop": b} for a, b in spans]})
        made = pa.RecordBatch.from_pylist(rows, _FORMATTED)
        yield pa.RecordBatch.from_arrays([batch.column(0), *made.columns], names=["id", *made.schema.names])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_FORMATTED = pa.schema([("layout", pa.string()), ("formatted", pa.string()), ("loss_spans", _SPANS)])


def format_records(records: DataFrame, id_column: str, json_column: str) -> DataFrame:
    """Format every record (JSON text) with the layout that its fields select.

    Returns ``id, layout, formatted, loss_spans``. A record that is null, no valid
    JSON or of unknown layout keeps its row, with null ``layout`` and ``formatted``
    and no spans. Unknown extra fields do not matter. Null texts are empty.
    """
    prepare_workers(records.sparkSession)
    rows = records.select(F.col(id_column).alias("id"), F.col(json_column).cast("string").alias("record"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_format, f"id {kind}, layout string, formatted string, loss_spans array<struct<start: long, stop: long>>")


def records_from_turns(turns: DataFrame) -> DataFrame:
    """One JSON record per ``conv_id`` from rows of ``conv_id, turn, role, text``.

    Rows are ordered by turn (null first), then role and text; repeated rows stay.
    A conversation is one training example, so it must fit in one row.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    ordered = F.array_sort(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("content"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.to_json(F.struct(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias("messages"))).alias("record")
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    for batch in batches:
        rows = []
        for formatted, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            turns = read_turns(formatted or "")
            learned = "".join(unescape(formatted[s["start"] : s["stop"]]) for s in spans)
            rows.append(
                {
                    "n_turns": len(turns),
                    "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                    "loss_chars": len(learned),
                    "loss_sha256": sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(formatted or ""),
                }
            )
        made = pa.RecordBatch.from_pylist(rows, _DIGESTS)
        yield pa.RecordBatch.from_arrays([batch.column(0), *made.columns], names=["conv_id", *made.schema.names])


_DIGESTS = pa.schema(
    [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted texts back and describe turns and learned text by length and SHA-256.

    Two corpora agree on a conversation if its digests agree, whatever the template.
    """
    kind = formatted.schema["id"].dataType.simpleString()
    columns = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("id", "formatted", "loss_spans").mapInArrow(_digest, columns)
