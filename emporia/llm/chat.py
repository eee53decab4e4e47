"""Conversations as training text, with a mask over what the model should learn.

A conversation is rendered as one text and encoded once, with each token's
place in the text.  Turns are spans of that text, so the tokens of assistant
turns are found by binary search over sorted offsets.  Tasks hold a few
conversations at a time, however many they are given.

Rendering: a turn of role ``user`` is ``[INST]text[/INST]``, one of role
``assistant`` is ``text</s>``, and one of any other role is
``[ROLE]role[INST]text[/INST]``; a conversation starts with ``<s>``.  Where a
text holds one of these control strings itself, a backslash is put behind its
first character, and taken out again when the text is read back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from emporia.sources.feeds import read_table

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "<|endoftext|>")
LEARNED_ROLE = "assistant"
STRETCH = 1 << 15
"""Long conversations are encoded in stretches of at least so many characters."""
HELD_CHARS = 1 << 20
_CONTROL = re.compile("|".join(re.escape(c) for c in CONTROLS))
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)({_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_TAILS})")


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The conversation's text, and start and end of each assistant text in it."""
    parts, spans, at = ["<s>"], [], 3
    for role, text in turns:
        lead = "" if role == LEARNED_ROLE else "[INST]" if role == "user" else f"[ROLE]{escape(role)}[INST]"
        body, close = escape(text), "</s>" if role == LEARNED_ROLE else "[/INST]"
        if role == LEARNED_ROLE:
            spans.append((at, at + len(body)))
        parts += (lead, body, close)
        at += len(lead) + len(body) + len(close)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_back(rendered: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns, role, begin = [], LEARNED_ROLE, 0
    for control in _CONTROL.finditer(rendered):
        text = unescape(rendered[begin:control.start()])
        if control[0] == "[ROLE]":
            role = None
        elif control[0] == "[INST]":
            role = text if role is None else "user"
        elif control[0] in ("[/INST]", "</s>"):
            turns.append((role, text))
            role = LEARNED_ROLE
        begin = control.end()
    return turns


def learned_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens, given their sorted ``(start, end)`` offsets, lie in one of the sorted spans."""
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    edge = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, np.maximum(first, last), -1)
    return np.cumsum(edge)[:-1] > 0


def chat_tokenizer(content: str) -> Tokenizer:
    """A byte-level tokenizer that takes each control string as one token and reports exact offsets."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.add_special_tokens([AddedToken(c, special=True, normalized=False) for c in CONTROLS])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def encoded(tokenizer: Tokenizer, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of a rendered conversation, and ``(start, end)`` of each token.

    No token reaches over a control string, so stretches that begin with one
    give the tokens of the whole text, in memory for one stretch.
    """
    ids, offsets, start = [np.zeros(0, np.int32)], [np.zeros((0, 2), np.int64)], 0
    while start < len(text):
        control = _CONTROL.search(text, start + STRETCH)
        end = control.start() if control else len(text)
        tokens = tokenizer.encode(text[start:end], add_special_tokens=False)
        ids.append(np.array(tokens.ids, np.int32))
        offsets.append(np.array(tokens.offsets, np.int64).reshape(-1, 2) + start)
        start = end
    return np.concatenate(ids), np.concatenate(offsets)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)], dtype=np.int32), pa.array(np.concatenate(parts)))


def encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer) -> Iterator[pa.RecordBatch]:
    """The rows of ``formatted`` for batches of ``(conv_id, turns)``, about a million characters at a time."""
    for batch in batches:
        first = chars = 0
        texts, ids, masks = [], [], []
        for i, turns in enumerate(batch["turns"], 1):
            text, spans = render([(t["role"], t["text"]) for t in turns.as_py()])
            tokens, offsets = encoded(tokenizer, text)
            texts.append(text)
            ids.append(tokens)
            masks.append(learned_tokens(offsets, spans))
            chars += len(text)
            if chars >= HELD_CHARS or i == batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"].slice(first, i - first), pa.array(texts, pa.string()), _lists(ids), _lists(masks)],
                    names=["conv_id", "formatted", "token_ids", "loss_mask"])
                first, chars = i, 0
                texts, ids, masks = [], [], []


def formatted(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(conv_id, formatted, token_ids, loss_mask)``, one row per conversation.

    ``conversations(conv_id, turn, role, text)`` may be in any order.  NULL
    roles and texts count as empty.  Rows that share a turn number follow each
    other by role and text, and repeated rows stay repeated; rows without
    ``conv_id`` form one conversation.
    """
    content = Path(tokenizer_path).read_text()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_batches(batches, chat_tokenizer(content))

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(encode, f"conv_id {kind}, formatted string, token_ids array<int>, loss_mask array<boolean>")


def digests(chats: DataFrame, tokenizer_path: str) -> DataFrame:
    """What formatted conversations hold, read from their text, tokens and mask.

    ``turns_sha256`` is over role, newline, text, newline of every turn;
    ``loss_sha256`` over all text under the mask, and ``loss_chars`` its length.
    """
    content = Path(tokenizer_path).read_text()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(content)
        for batch in batches:
            rows = []
            for text, tokens, mask in zip(batch["formatted"], batch["token_ids"], batch["loss_mask"]):
                text, tokens = text.as_py(), tokens.values.to_numpy()
                turns = read_back(text)
                # Masked runs are decoded one by one: each is one assistant text.
                edges = np.flatnonzero(np.diff(mask.values.to_numpy(zero_copy_only=False).astype(np.int8), prepend=0, append=0))
                learned = "".join(unescape(tokenizer.decode(tokens[a:b].tolist(), skip_special_tokens=False))
                                  for a, b in edges.reshape(-1, 2))
                every = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), _sha256(every), len(learned), _sha256(learned), len(text)))
            columns = [pa.array(c) for c in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "formatted", "token_ids", "loss_mask").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """``digests`` of conversations formatted with the tokenizer in the folder named by TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digests(formatted(conversations, path), path)


def landed_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the landed ``conversations``."""
    return formatted_digests(read_table(spark, root, "conversations"))
