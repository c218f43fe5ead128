"""Formatting conversations for training, with the tokens that carry the loss.

A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``.  The three marks are
control tokens of their own, so no token spans a mark and the text beside it.
Control strings inside a role or text are escaped: every ``<|`` gets a backslash
in between, and one that has backslashes already gets one more, so that the
original can always be read back.

A whole conversation is rendered and encoded once.  Its tokens' offsets are in
order, so the tokens of each assistant text are found by binary search.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsmith.llm.tokens import text_decoder, text_encoder, with_control_tokens

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: str) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the character span of each text whose role is ``learned``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + BODY, escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _formatter(definition: str, learned: str):
    def format_all(conversations: pa.Array) -> pa.Array:
        encode = text_encoder(definition)
        out = []
        for turns in conversations:
            turns = [(t["role"] or "", t["text"] or "") for t in turns.as_py()]
            formatted, spans = render(turns, learned)
            tokens, starts = encode(formatted)
            loss = [dict(first=a, end=b) for a, b in np.searchsorted(starts, spans).tolist()]
            out.append(dict(formatted=formatted, tokens=tokens, loss=loss))
        part = pa.struct([("first", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("formatted", pa.string()), ("tokens", pa.list_(pa.int32())), ("loss", pa.list_(part))]))

    return format_all


def format_conversations(conversations: DataFrame, definition: str, learned: str = "assistant") -> DataFrame:
    """One row per conversation: (conv_id, formatted, tokens, loss).

    ``loss`` has, for each text of the ``learned`` role, the range of its tokens
    from ``first`` up to but not including ``end``.  Turns are ordered by turn,
    role and text, nulls first; null roles and texts count as empty; rows
    without a conv_id form one conversation.  A conversation is one output row,
    so it is gathered whole.
    """
    formatted = "struct<formatted:string,tokens:array<int>,loss:array<struct<first:int,end:int>>>"
    definition = with_control_tokens(definition, START, BODY, END)
    return (
        conversations.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .select("conv_id", F.arrow_udf(_formatter(definition, learned), formatted)("turns").alias("f"))
        .select("conv_id", "f.*")
    )


def _reader(definition: str):
    def read(formatted: pa.Array, tokens: pa.Array, loss: pa.Array) -> pa.Array:
        decode = text_decoder(definition)
        out = []
        for text, ids, ranges in zip(formatted.to_pylist(), tokens, loss.to_pylist()):
            turns, ids = read_turns(text), ids.values.to_numpy()
            said = "".join(unescape(decode(ids[r["first"] : r["end"]].tolist())) for r in ranges)
            out.append(
                dict(
                    n_turns=len(turns),
                    turns_sha256=hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in turns).encode()).hexdigest(),
                    loss_chars=len(said),
                    loss_sha256=hashlib.sha256(said.encode()).hexdigest(),
                    formatted_chars=len(text),
                )
            )
        kinds = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
        return pa.array(out, pa.struct([*kinds, ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return read


def conversation_digests(formatted: DataFrame, definition: str) -> DataFrame:
    """What formatted conversations hold, read back from their text, tokens and loss ranges.

    ``turns_sha256`` is over role, line end, text, line end of every turn;
    ``loss_sha256`` is over the texts decoded from the tokens that carry the loss.
    """
    kind = "struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>"
    read = F.arrow_udf(_reader(with_control_tokens(definition, START, BODY, END)), kind)
    return formatted.select("conv_id", read("formatted", "tokens", "loss").alias("d")).select("conv_id", "d.*")
