"""Pack tokenised documents into training sequences by vector bin packing."""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lakegate.llm.common import read_documents

# Tokens and documents that are packed together; both bound a task's memory and time.
ROUND_TOKENS = 1 << 22
ROUND_ITEMS = 1 << 13
# Words whose ids are remembered, in each of two generations.
REMEMBERED = 100_000
# Letters with or without punctuation after them: one or two units of the tokenizer.
PLAIN = re.compile(r"([^\W\d_]+)([!-/:-@\[-^{-~]*)")
# Merging by rank takes quadratic time, so longer words go through the tokenizer.
LONGEST_PLAIN = 200
WORD_END = "</w>"
WITH_IDS = T.StructField("ids", T.BinaryType())
PIECES = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


def _piece_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The pieces of a byte-level vocabulary as bytes, with a space for the mark of a word's end."""
    # Printable bytes stand for themselves, the others in order for the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    out = {}
    for piece, i in vocabulary.items():
        body = piece.removesuffix(WORD_END) or piece
        out[bytes(of[c] for c in body) + b" " * (body != piece)] = i
    return out


class WordEncoder:
    """Ids of a text as little-endian unsigned 32-bit integers, one word at a time.

    For byte-level tokenizers with marked word ends that never join characters
    across white space and ignore case. Most words repeat, so their ids are
    remembered: the newest words and those used since the last change of
    generation, a bounded number. New words of letters with or without
    punctuation are merged together by rank; others go through the tokenizer.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.new, self.old = Tokenizer.from_str(tokenizer), {}, {}
        ranks = _piece_bytes(self.tokenizer.get_vocab(with_added_tokens=False))
        self.plain = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for piece, i in ranks.items() if len(piece) > 1 and piece.endswith(b" ")]] = True

    def _learn(self, words: list[bytes]) -> None:
        if len(self.new) > REMEMBERED:
            self.new, self.old = {}, self.new
        plain, texts, units, other = [], [], [], []
        for w in dict.fromkeys(words):
            if w in self.old:
                self.new[w] = self.old[w]
            elif w not in self.new:
                found = self._units(w)
                if found:
                    plain.append(w)
                    texts += found
                    units.append(len(found))
                else:
                    other.append(w)
        if other:
            coded = self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
            for w, e in zip(other, coded):
                self.new[w] = np.array(e.ids, "<u4").tobytes()
        if plain:
            ids = self.plain.encode_to_numpy(" ".join(texts) + " ").astype("<u4", copy=False)
            last = np.flatnonzero(self.ends[ids])[np.cumsum(units) - 1] + 1
            raw, start = ids.tobytes(), 0
            for w, end in zip(plain, (4 * last).tolist()):
                self.new[w] = raw[start:end]
                start = end

    @staticmethod
    def _units(word: bytes) -> list[str]:
        """The one or two units that the tokenizer splits a plain word into; none if it isn't plain."""
        if len(word) > LONGEST_PLAIN:
            return []
        text = word.decode()
        if word.isalpha() and word.islower():
            return [text]
        m = PLAIN.fullmatch(text)
        if m and m[1].isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            return [u for u in m.groups() if u]
        return []

    def __call__(self, text: str) -> bytes:
        raw = text.encode()
        # Upper-case spellings of special tokens are ordinary text.
        words = raw.split() if b"<|" in raw else raw.lower().split()
        out = []
        for at in range(0, len(words), REMEMBERED):
            part = words[at : at + REMEMBERED]
            ids = list(map(self.new.get, part))
            if None in ids:
                self._learn([w for w, i in zip(part, ids) if i is None])
                ids = [i if i is not None else self.new[w] for w, i in zip(part, ids)]
            out.append(b"".join(ids))
        return b"".join(out)


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python worker, so later tasks find the words of earlier ones."""
    return WordEncoder(tokenizer)


def pack(tokens: np.ndarray, loss_from: np.ndarray, limits: tuple[int, int, int]) -> list[list[tuple[int, int, int]]]:
    """Fill sequences with pieces ``(item, start, length)`` under three limits at once.

    ``limits`` are the tokens, pieces and loss-bearing tokens of a sequence. An
    item bears loss from its token ``loss_from`` on. Of the items left, the one
    whose needs have the largest dot product with the room left (both as shares
    of the limits) goes next; what does not fit is cut off and stays in the
    list. The last sequence may be short.
    """
    most = np.array(limits, float)
    start = np.zeros(len(tokens), np.int64)
    alive = np.flatnonzero(tokens > 0)
    out: list[list[tuple[int, int, int]]] = []
    room, open_ = most.copy(), []
    left = (tokens - start).astype(float)
    loss = (tokens - np.maximum(start, loss_from)).clip(0).astype(float)
    gone = left <= 0
    n = len(alive)
    while n:
        score = np.minimum(left, room[0]) * (room[0] / most[0] ** 2) + np.minimum(loss, room[2]) * (room[2] / most[2] ** 2)
        score[gone] = -1
        i = int(score.argmax())
        free = int(min(left[i], room[0]))
        # Prompt tokens before loss_from cost no room for loss.
        take = int(min(free, max(0, loss_from[i] - start[i]) + room[2]))
        if take == 0:
            out.append(open_)
            room, open_ = most.copy(), []
            continue
        open_.append((i, int(start[i]), take))
        end = start[i] + take
        cost = max(0, end - max(start[i], loss_from[i]))
        room -= (take, 1, cost)
        start[i] = end
        left[i] -= take
        loss[i] -= cost
        if left[i] <= 0:
            gone[i] = True
            n -= 1
        if room[0] < 1 or room[1] < 1:
            out.append(open_)
            room, open_ = most.copy(), []
    if open_:
        out.append(open_)
    return out


def _cut_to_powers(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut one sequence into sequences whose lengths are powers of two, longest first."""
    total = sum(p[2] for p in pieces)
    pieces = pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        out = []
        while room:
            i, start, length = pieces.pop()
            take = min(room, length)
            out.append((i, start, take))
            room -= take
            if take < length:
                pieces.append((i, start + take, length - take))
        yield out


def _sequences(items: list, limits: tuple[int, int, int]) -> Iterator[list[tuple[int, int, int]]]:
    """Packed sequences of ``(key, ids, loss_from)`` items, none of which needs padding."""
    tokens = np.array([len(i) // 4 for _, i, _ in items], np.int64)
    for pieces in pack(tokens, np.array([f for _, _, f in items], np.int64), limits):
        if sum(p[2] for p in pieces) < limits[0]:
            yield from _cut_to_powers(pieces)
        else:
            yield pieces


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    end_id: int = 2,
    max_tokens: int = 4096,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Place every token of every document in exactly one piece of one sequence.

    ``tokenizer`` is the content of a ``tokenizers`` file whose vocabulary never
    crosses white space and ignores case. A document's ids are those of its
    prompt (if that column is named), its text and ``end_id``; prompt tokens
    bear no loss. A sequence holds at most ``max_tokens`` tokens, ``max_segments``
    pieces and ``max_loss_tokens`` loss-bearing tokens (by default no further
    limit). Documents may be cut anywhere.

    Returns one row per piece: the id, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    (its place in the sequence) and, if asked for, ``ids`` as little-endian
    unsigned 32-bit integers.

    Each task packs the documents that it reads, in rounds of bounded size, so
    nothing is shuffled and a repeated task gives the same sequences. A sequence
    that closes short, at the end of a round or because it has no room for more
    pieces or loss, is cut into sequences whose lengths are powers of two, which
    need no padding. NULL and empty texts are one ``end_id``;
    repeated rows are packed as often as they occur.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    columns = [F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")]
    columns.append((F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt"))
    rows = docs.select(*columns)
    schema = T.StructType([rows.schema["doc_id"], *PIECES, *([WITH_IDS] if with_ids else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        items, held, id_type = [], 0, None

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in _sequences(items, limits):
                offset = 0
                for i, start, length in pieces:
                    key, ids, _ = items[i]
                    part = ids[4 * start : 4 * (start + length)]
                    row = (key, start, length, zlib.crc32(part), len(ids) // 4, sequence, offset)
                    out.append((*row, part) if with_ids else row)
                    offset += length
                sequence += 1
            types = [id_type] + [pa.int64()] * len(PIECES) + [pa.binary()] * with_ids
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=schema.names)

        for batch in batches:
            id_type = batch.column(0).type
            for key, body, before in zip(*(batch.column(c).to_pylist() for c in range(3))):
                first = encode(before) if before else b""
                ids = first + encode(body or "") + end
                items.append((key, ids, len(first) // 4))
                held += len(ids) // 4
                if held >= ROUND_TOKENS or len(items) >= ROUND_ITEMS:
                    yield flush()
                    items, held = [], 0
        if items:
            yield flush()

    return rows.mapInArrow(run, schema)


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the word-level one of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack_documents(read_documents(spark, tables_dir, "doc_id", "text"), tokenizer_file())
