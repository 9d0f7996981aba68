"""Conversations as token sequences for fine-tuning, with a mask for the loss.

Role and text of a turn are encoded apart from each other and joined with reserved ids, which
no text can encode to:

    TURN role TEXT text END

Where token ids are written out as text, the reserved ones read ``MARKS``. Control strings in a
role or text, of this template or a common other one, are escaped by a backslash; backslashes
that stand before one are doubled, so nothing is lost. Loss falls on assistant texts and their
end marks.

A row is one turn, and a conversation is its rows in order, so a conversation of any length
passes through a task as a stream.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text before encoding; belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = ("<|turn|>", "<|text|>", "<|end|>")
CONTROL = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile(r"(\\*)(" + "|".join(map(re.escape, CONTROL)) + ")")


def escaped(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescaped(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a .tiktoken vocabulary; the ids of MARKS follow its last one."""
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    first = max(vocabulary.values()) + 1
    marks = {mark: first + k for k, mark in enumerate(MARKS)}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens=marks)


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """conv_id, turn, role, ids and loss of every turn; ``loss`` is 1 for ids to learn from.

    ``vocabulary`` is the path of a .tiktoken file that the calling process can read; tasks get
    its contents. A NULL role or text is empty.
    """
    with open(vocabulary, "rb") as file:
        ranks = conversations.sparkSession.sparkContext.broadcast(file.read())

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks.value)
        turn_id, text_id, end_id = (coder.encode_single_token(mark) for mark in MARKS)
        for batch in batches:
            ids, loss = [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                parts = [coder.encode_ordinary(escaped(part)) for part in (role, text)]
                own = [turn_id, *parts[0], text_id, *parts[1], end_id]
                steps = np.zeros(len(own) + 1, np.int8)
                if role == "assistant":
                    steps[len(parts[0]) + 2] += 1
                    steps[len(own)] -= 1
                ids.append(own)
                loss.append(np.cumsum(steps[:-1]).astype(np.int8))
            yield pa.record_batch(
                [batch["conv_id"], batch["turn"], batch["role"], pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.int8()))],
                ["conv_id", "turn", "role", "ids", "loss"],
            )

    empty = F.lit("")
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
    )
    return turns.mapInArrow(formatted, "conv_id long, turn long, role string, ids array<int>, loss array<tinyint>")


def read_back(turns: DataFrame, vocabulary: str) -> DataFrame:
    """What token sequences say, for checking them: conv_id, n_turns, turns_sha256, loss_chars,
    loss_sha256 and formatted_chars of every conversation.

    ``turns_sha256`` digests role and text of every turn, each with a line feed; ``loss_sha256``
    the texts under the loss mask. Turns with the same number follow each other by their ids.
    """
    with open(vocabulary, "rb") as file:
        ranks = turns.sparkSession.sparkContext.broadcast(file.read())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks.value)
        turn_id, text_id, end_id = (coder.encode_single_token(mark) for mark in MARKS)
        current, state = None, None

        def result() -> pa.RecordBatch:
            n, said, loss_chars, learned, chars = state
            return pa.record_batch(
                [pa.array([x], kind) for x, kind in zip(
                    (current[0], n, said.hexdigest(), loss_chars, learned.hexdigest(), chars),
                    (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()),
                )], names,
            )

        for batch in batches:
            for conv_id, ids, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "ids", "loss"))):
                if current != (conv_id,):
                    if state:
                        yield result()
                    current, state = (conv_id,), [0, sha256(), 0, sha256(), 0]
                middle = ids.index(text_id)
                role, text = (unescaped(coder.decode(part)) for part in (ids[1:middle], ids[middle + 1 : -1]))
                learned = unescaped(coder.decode([i for i, on in zip(ids, loss) if on and i not in (turn_id, text_id, end_id)]))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(coder.decode(ids))
        if state:
            yield result()

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
    return in_order.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
