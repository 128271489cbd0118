"""Chat formatting by prefix-target expansion: each assistant turn becomes an example of its own.

An example holds the conversation up to and including one assistant turn, and only that reply is
trained on. Turns are marked by control strings; where a text holds one itself, a backslash is put
into it, so that no text can open or close a turn, and reading the example back removes it again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gale.session import make_importable

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)
EXAMPLES = "conv_id long, example long, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    """Put one backslash between ``<`` and ``|``, after those that are there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role(name: str) -> str:
    return escape(name.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_back(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation and turn; only the open conversation is held."""
    conversation, so_far, number, open_turns = None, "", 0, False
    out: list[tuple] = []
    size = 0

    def rest() -> Iterator[tuple]:
        # Turns after the last reply are kept as an example without a target.
        if open_turns:
            yield conversation, number, so_far, None, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "example", "text", "loss_start", "loss_end"])

    for batch in batches:
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv != conversation:
                out.extend(rest())
                conversation, so_far, number, open_turns = conv, "", 0, False
            so_far += f"{START}{_role(role or '')}\n"
            begin = len(so_far)
            so_far += escape(text or "")
            end = len(so_far)
            so_far += f"{END}\n"
            open_turns = role != "assistant"
            if not open_turns:
                out.append((conv, number, so_far, begin, end))
                number += 1
                size += len(so_far)
            if size > 1 << 22:
                yield batch_of(out)
                out, size = [], 0
    out.extend(rest())
    if out:
        yield batch_of(out)


def chat_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_end`` from turns ``conv_id, turn, role, text``.

    ``loss_start`` and ``loss_end`` bound the trained reply in characters of ``text``. Turns that no
    reply follows come as a last example with null bounds, so no turn is lost. A null text or role is
    empty; turns with one number are ordered by role and text, a null number comes first; rows with
    a null ``conv_id`` are one conversation. Further columns are left out.
    """
    make_importable(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(_expand, EXAMPLES))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of an example, as they were before formatting."""
    return [(_role_back(role), unescape(body)) for role, body in _TURN.findall(text)]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conversation, last, loss, trained, total, begun = None, "", hashlib.sha256(), 0, 0, False

    def closed() -> tuple:
        turns = read_turns(last)
        whole = hashlib.sha256()
        for role, text in turns:
            whole.update(f"{role}\n{text}\n".encode())
        return conversation, len(turns), whole.hexdigest(), trained, loss.hexdigest(), total

    for batch in batches:
        out = []
        for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_start", "loss_end"))):
            if begun and conv != conversation:
                out.append(closed())
                loss, trained, total = hashlib.sha256(), 0, 0
            conversation, last, begun = conv, text, True
            total += len(text)
            if start is not None:
                reply = unescape(text[start:end])
                loss.update(reply.encode())
                trained += len(reply)
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out])
    if begun:
        yield pa.RecordBatch.from_pylist([dict(zip(names, closed()))])


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: turns, trained text and formatted length.

    The last example of a conversation has all its turns; each reply is trained on in one example.
    ``formatted_chars`` counts the characters of all its examples.
    """
    make_importable(examples.sparkSession)
    return (examples.repartition("conv_id").sortWithinPartitions("conv_id", "example")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
