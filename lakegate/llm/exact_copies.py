"""Exact duplicates, found by comparing ordered lists of content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import read_documents, written

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SMALLEST, LARGEST = 1 << 10, 1 << 16
# A chunk may end where the top bits of the rolling value are zero: once in 4,096 bytes on average.
CUT_BITS = 12
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2 ** 64 divided by the golden ratio


def chunks(body: bytes) -> Iterator[bytes]:
    """Cut a text where its own last eight bytes say so, so equal passages are cut alike.

    A chunk has ``SMALLEST`` to ``LARGEST`` bytes, the last one may have fewer;
    an empty text is one empty chunk.
    """
    start = 0
    if len(body) > SMALLEST:
        for at in range(0, len(body) - 7, 1 << 20):
            part = np.frombuffer(body, np.uint8, min(len(body) - at, (1 << 20) + 7), at).astype(np.uint64)
            value = part[: len(part) - 7].copy()
            for k in range(1, 8):
                value |= part[k : len(part) - 7 + k] << np.uint64(8 * k)
            for end in np.flatnonzero((value * MIX) >> np.uint64(64 - CUT_BITS) == 0) + at + 8:
                while end - start > LARGEST:
                    yield body[start : start + LARGEST]
                    start += LARGEST
                if end - start >= SMALLEST:
                    yield body[start:end]
                    start = int(end)
    while len(body) - start > LARGEST:
        yield body[start : start + LARGEST]
        start += LARGEST
    if start < len(body) or not body:
        yield body[start:]


def chunk_identifier(chunk: bytes, attempt: int) -> bytes:
    """A 128-bit identifier of a chunk; each attempt numbers the chunks anew."""
    return xxhash.xxh3_128_digest(chunk, attempt)


def _each_text(run: Callable[[bytes], Iterator[tuple]], types: list[pa.DataType], names: list[str], carried: int):
    """A mapInArrow function: ``run`` gives the rows of a text without white space."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for *keys, text in zip(*(c.to_pylist() for c in batch.columns)):
                for row in run(text or b""):
                    out.append((*keys, *row))
                    size += sum(len(v) for v in row if isinstance(v, bytes))
                if size > 1 << 24:
                    yield _batch(out, [*(batch.column(i).type for i in range(carried)), *types], names)
                    out, size = [], 0
            if out:
                yield _batch(out, [*(batch.column(i).type for i in range(carried)), *types], names)

    return apply


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def verified_attempt(bodies: DataFrame, identify: Callable[[bytes, int], bytes], attempts: int = 5) -> int:
    """The first attempt whose identifiers belong to one chunk each, by comparing the chunks themselves.

    Copies of a chunk are dropped before the shuffle, so each task sends a
    chunk once however often it occurs.
    """
    for attempt in range(attempts):

        def rows(text: bytes, attempt: int = attempt) -> Iterator[tuple]:
            return ((identify(c, attempt), c) for c in chunks(text.translate(None, WHITE_SPACE)))

        found = bodies.mapInArrow(_each_text(rows, [pa.binary(), pa.binary()], ["id", "chunk"], 0), "id binary, chunk binary")
        if found.distinct().groupBy("id").count().filter("count > 1").isEmpty():
            return attempt
    raise RuntimeError(f"chunk identifiers clashed in {attempts} attempts")


def exact_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    identify: Callable[[bytes, int], bytes] = chunk_identifier,
) -> DataFrame:
    """Group texts that are the same but for ASCII white space and choose the one that stays.

    Texts are cut into content-defined chunks. Chunks get identifiers that are
    checked against the chunks' bytes over the whole table; from then on only
    the short identifier lists are moved and compared. Of each group the row
    with the most code points stays, then the smallest id.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space. NULL counts
    as empty, and all empty texts are one group. Of repeated rows one is kept.
    A NULL id comes after all others.
    """
    bodies = docs.select(F.col(text).cast("binary").alias("text"))
    attempt = verified_attempt(bodies, identify)

    def recipe(text: bytes) -> Iterator[tuple]:
        body = text.translate(None, WHITE_SPACE)
        yield b"".join(identify(c, attempt) for c in chunks(body)), hashlib.sha256(body).hexdigest()

    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).alias("size"), F.col(text).cast("binary").alias("text"))
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    run = _each_text(recipe, [pa.binary(), pa.string()], ["doc_id", "size", "recipe", "text_sha256"], 2)
    rows = keyed.mapInArrow(run, f"doc_id {id_type}, size int, recipe binary, text_sha256 string")
    # The number tells repeated rows apart; writing it fixes it.
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "recipes")
    order = F.struct((-F.col("size")).alias("size"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    # Written, so that the join below deals both sides anew and Spark can split a large group of copies.
    groups = written(rows.groupBy("recipe").agg(F.count("*").alias("group_size"), F.min(order).alias("best")), "copy-groups")
    return rows.join(groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact-copy group of every document and the one that stays."""
    return exact_copies(read_documents(spark, tables_dir, "doc_id", "text"))
