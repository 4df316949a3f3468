"""Chat formatting: turn conversations into training strings with a loss mask.

Turns are laid out in three columns of text: header, content and footer. Their
byte lengths give cumulative offsets, these give scatter indices, and NumPy
copies all bytes of a batch into one buffer that becomes the Arrow column.

Template: ``[SYS]..[/SYS]``, ``[INST]..[/INST]`` for users, ``..</s>`` for the
assistant and ``[TURN]role[SEP]..[/TURN]`` for any other role. A control string
inside a text gets a backslash after its bracket (one more if it has some
already), and reading takes it away again.

Turns are ordered by turn number, then role and text. Null texts and roles count
as empty. Rows without a conversation id form one conversation of their own. A
conversation is one output string, so it is put together in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.common import map_batches, prepare_workers

CONTROL = r"(/?(?:INST|SYS|TURN|SEP)\]|/?s>)"
HEADERS = {"system": "[SYS]", "user": "[INST]", "assistant": ""}
FOOTERS = {"system": "[/SYS]", "user": "[/INST]", "assistant": "</s>"}

FORMATTED = "conv_id bigint, text string, loss array<struct<start:bigint,end:bigint>>"
TURNS = ("conv_id bigint, roles array<string>, texts array<string>, in_loss array<string>, "
         "formatted_chars bigint")


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([\[<])(\\*)" + CONTROL, r"\1\\\2\3")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([\[<])\\(\\*)" + CONTROL, r"\1\2\3")


def by_role(roles: pa.Array, known: dict[str, str], other: pa.Array | str) -> pa.Array:
    chosen = other
    for role, text in known.items():
        chosen = pc.if_else(pc.equal(roles, role), text, chosen)
    return chosen


def assemble(columns: list[pa.Array], firsts: np.ndarray) -> pa.Array:
    """Join the columns row by row, then the rows from each of ``firsts`` to the next."""
    lengths = np.stack([pc.binary_length(c).to_numpy(zero_copy_only=False) for c in columns], axis=1)
    ends = np.cumsum(lengths.ravel(), dtype=np.int64)
    starts = (ends - lengths.ravel()).reshape(lengths.shape)
    out = np.empty(ends[-1], dtype=np.uint8)
    for k, column in enumerate(columns):
        size = lengths[:, k].astype(np.int64)
        source = pa.concat_arrays([column.cast(pa.large_string())])
        first = np.frombuffer(source.buffers()[1], np.int64)[source.offset]
        data = np.frombuffer(source.buffers()[2] or b"", np.uint8)[first:first + size.sum()]
        out[np.repeat(starts[:, k] - (np.cumsum(size) - size), size) + np.arange(len(data))] = data
    offsets = np.append(starts[firsts, 0], ends[-1])
    joined = pa.Array.from_buffers(pa.large_string(), len(firsts),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    return joined.cast(pa.string())


def format_turns(turns: pa.Table) -> pa.RecordBatch:
    """One row per conversation from whole conversations, sorted by conversation."""
    turns = turns.combine_chunks()
    ids, roles, texts = (turns[c].chunk(0) for c in ("conv_id", "role", "text"))
    texts = escape(texts)
    other = pc.binary_join_element_wise("[TURN]", escape(roles), "[SEP]", "")
    columns = [by_role(roles, HEADERS, other), texts, by_role(roles, FOOTERS, "[/TURN]")]
    keys = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
    new = np.append(True, (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1]))
    firsts = np.flatnonzero(new)
    sizes = np.stack([pc.utf8_length(c).to_numpy(zero_copy_only=False) for c in columns], axis=1)
    before = np.cumsum(sizes.sum(axis=1)) - sizes.sum(axis=1)
    before -= np.repeat(before[firsts], np.diff(np.append(firsts, len(new))))
    said = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
    start = (before + sizes[:, 0])[said]
    spans = pa.StructArray.from_arrays(
        [pa.array(start, pa.int64()), pa.array(start + sizes[said, 1], pa.int64())], ["start", "end"])
    offsets = np.append(0, np.cumsum(said))[np.append(firsts, len(new))]
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(firsts)), assemble(columns, firsts),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], ["conv_id", "text", "loss"])


def format_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns; a batch's last conversation waits for the next batch."""
    open_turns: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"]
        last = ids[len(ids) - 1]
        tail = pc.sum(pc.equal(ids, last) if last.is_valid else ids.is_null()).as_py()
        continued = open_turns and open_turns[-1]["conv_id"][0] == last
        if tail < len(ids) or open_turns and not continued:
            yield format_turns(pa.Table.from_batches([*open_turns, batch.slice(0, len(ids) - tail)]))
            open_turns = []
        open_turns.append(batch.slice(len(ids) - tail))
    if open_turns:
        yield format_turns(pa.Table.from_batches(open_turns))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, text, loss)`` per conversation; ``loss`` spans count code points."""
    prepare_workers(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.drop("turn").mapInArrow(format_sorted, FORMATTED)


def parse_text(text: str) -> tuple[list[str], list[str]]:
    """Roles and texts, still escaped, of one formatted conversation."""
    roles, texts, at = [], [], 0
    while at < len(text):
        if text.startswith("[TURN]", at):
            start, footer = text.index("[SEP]", at) + 5, "[/TURN]"
            role = text[at + 6:start - 5]
        else:
            role = next((r for r in ("system", "user") if text.startswith(HEADERS[r], at)), "assistant")
            start, footer = at + len(HEADERS[role]), FOOTERS[role]
        end = text.index(footer, start)
        roles.append(role)
        texts.append(text[start:end])
        at = end + len(footer)
    return roles, texts


def _parse(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    def column(lists: list[list[str]]) -> pa.Array:
        lists = pa.array(lists, pa.list_(pa.string()))
        return pa.ListArray.from_arrays(lists.offsets, unescape(lists.values))

    texts = batch["text"].to_pylist()
    parsed = [parse_text(text) for text in texts]
    in_loss = [[text[span["start"]:span["end"]] for span in spans]
               for text, spans in zip(texts, batch["loss"].to_pylist())]
    yield pa.RecordBatch.from_arrays(
        [batch["conv_id"], column([p[0] for p in parsed]), column([p[1] for p in parsed]),
         column(in_loss), pc.cast(pc.utf8_length(batch["text"]), pa.int64())],
        ["conv_id", "roles", "texts", "in_loss", "formatted_chars"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Roles, texts and the texts under the loss mask, read back from formatted strings."""
    return map_batches(formatted.select("conv_id", "text", "loss"), _parse, TURNS)


def formatting_report(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of its text under the loss mask."""
    read = read_conversations(format_conversations(turns))
    lines = F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")))
    said = F.array_join("in_loss", "")
    return read.select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(said).cast("long").alias("loss_chars"), F.sha2(said, 256).alias("loss_sha256"),
        "formatted_chars")
