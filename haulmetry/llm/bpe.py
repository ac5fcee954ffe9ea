"""Byte-level BPE encoding in overlapping chunks, and decoding.

A long text is cut into chunks that different tasks split into pieces. Each chunk starts scanning a little before
its own part, so its boundaries have usually fallen into step with the true ones by the time it gets there. It
encodes the pieces that lie safely inside its part and leaves the ends as text. Stitching scans each seam from the
last boundary known to be true. If that scan meets the next chunk's first boundary, the two have resynchronised and
the chunk's ids hold. Otherwise the whole chunk joins the seam, so the ids are always those of the uncut text.

A text that fits in one chunk has no seams and is encoded where it is read, without a shuffle.
"""

from __future__ import annotations

import base64
import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from haulmetry.llm.arrays import to_list_array, offsets
from haulmetry.llm.rows import null_to_empty
from haulmetry.llm.sharing import broadcast_model
from haulmetry.llm.text import let
from haulmetry.llm.vocabulary import LOOKAHEAD, PieceCoder, Vocabulary

_PART_ARROW_TYPE = pa.struct(
    {"head": pa.string(), "peek": pa.string(), "body": pa.binary(), "tail": pa.string()}
)
_PART_TYPE = "struct<head: string, peek: string, body: binary, tail: string>"
_ROWS_PER_BATCH = 256


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 64,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each ``text``. No text stands for a special token.

    Neither ``chunk_chars`` nor ``overlap`` affects the ids. A null or empty text has none. Every row gives one row,
    whether its id is null or it is repeated, and other columns are ignored. Bytes that are not UTF-8 become U+FFFD.
    """
    if not 0 <= overlap <= chunk_chars or chunk_chars < 1:
        raise ValueError("chunk_chars must be positive and no smaller than the overlap")
    shared = broadcast_model(docs.sparkSession, vocabulary)
    texts = docs.select("doc_id", make_valid_utf8(null_to_empty()).alias("text"))
    is_long = length("text") > chunk_chars

    encode_whole = _make_coder_udf(
        shared,
        "array<int>",
        _unpack_token_ids,
        lambda coder, text: coder.encode(coder.split(text)),
    )
    short = texts.filter(~is_long).select(
        "doc_id", encode_whole("text").alias("token_ids")
    )

    encode_part = _make_coder_udf(
        shared,
        _PART_TYPE,
        lambda parts: pa.array(parts, _PART_ARROW_TYPE),
        encode_chunk,
    )
    chunks = _split_into_chunks(texts.filter(is_long), chunk_chars, overlap)
    parts = chunks.withColumn(
        "placed", struct("number", encode_part("chunk").alias("part"))
    )
    gathered = parts.groupBy("doc_id", "version", "copies").agg(
        sort_array(collect_list("placed")).alias("parts")
    )
    join_parts = _make_coder_udf(shared, "array<int>", _unpack_token_ids, stitch)
    long = gathered.select(
        "doc_id", "copies", join_parts("parts.part").alias("token_ids")
    )
    repeated = long.withColumn("copy", explode(sequence(lit(1), "copies")))
    return short.unionByName(repeated.select("doc_id", "token_ids"))


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``: the raw bytes of all ``token_ids`` end to end, which need not be valid UTF-8.

    It is null if the list is null or holds a null or unknown id. A column named ``decoded`` is replaced.
    """
    # As JSON, the table reaches the JVM in one call. Strings there may hold any bytes, and are joined unchanged.
    encoded = json.dumps(
        [token and base64.b64encode(token).decode() for token in vocabulary.tokens()]
    )
    tokens = from_json(lit(encoded), "array<binary>").cast("array<string>")

    def concatenated(pieces: Column) -> Column:
        return when(forall(pieces, isnotnull), array_join(pieces, "").cast("binary"))

    return rows.withColumn(
        "decoded",
        let(transform("token_ids", lambda rank: get(tokens, rank)), concatenated),
    )


def encode_chunk(coder: PieceCoder, chunk: dict) -> dict:
    """Split a chunk's ``own`` text into a ``head``, the packed ids of a ``body`` of whole pieces, and a ``tail``.

    ``peek`` is the start of the body, which stitching needs to confirm the boundary before it.
    """
    text = chunk["run_up"] + chunk["own"]
    own_start = len(chunk["run_up"])
    pieces = coder.split(text)
    boundaries = list(accumulate(map(len, pieces), initial=0))
    first = bisect_left(boundaries, own_start)
    last = bisect_right(boundaries, len(text) - LOOKAHEAD) - 1
    if first >= last:
        return {"head": chunk["own"], "peek": "", "body": b"", "tail": ""}
    begin, end = boundaries[first], boundaries[last]
    body = coder.encode(pieces[first:last])
    return {
        "head": text[own_start:begin],
        "peek": text[begin : begin + LOOKAHEAD],
        "body": body,
        "tail": text[end:],
    }


def stitch(coder: PieceCoder, parts: list[dict]) -> bytes:
    """The packed ids of a whole text, from the results of ``encode_chunk`` in order."""
    packed, seam = [], []
    for part in parts:
        seam.append(part["head"])
        if not part["body"]:
            continue
        text = "".join(seam)
        pieces = coder.split(text + part["peek"])
        boundaries = list(accumulate(map(len, pieces), initial=0))
        if len(text) in boundaries:
            packed += coder.encode(pieces[: boundaries.index(len(text))]), part["body"]
            seam = [part["tail"]]
        else:
            seam = [text, coder.spell(part["body"]), part["tail"]]
    return b"".join([*packed, coder.encode(coder.split("".join(seam)))])


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """The numbered chunks of each distinct row. Counting a row's ``copies`` is the shuffle that spreads them."""

    def with_run_up(owns: Column) -> Column:
        def chunk(own: Column, number: Column) -> Column:
            run_up = coalesce(right(get(owns, number - 1), lit(overlap)), lit(""))
            return struct(run_up.alias("run_up"), own.alias("own"))

        return transform(owns, chunk)

    owns = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    numbered = posexplode(let(owns, with_run_up)).alias("number", "chunk")
    cut = texts.select("doc_id", xxhash64("text").alias("version"), "text").select(
        "doc_id", "version", numbered
    )
    return cut.groupBy(*cut.columns).agg(count("*").alias("copies"))


def _make_coder_udf(
    vocabulary: Callable[[], Vocabulary],
    result_type: str,
    gather: Callable[[list], pa.Array],
    code: Callable,
) -> Callable[[str], Column]:
    """A UDF that calls ``code`` with a coder and each value. One coder, and so one cache, serves the whole task."""

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = cache(lambda: PieceCoder(vocabulary()))
        for values in columns:
            for start in range(0, len(values), _ROWS_PER_BATCH):
                yield gather(
                    [
                        code(coder(), value.as_py())
                        for value in values.slice(start, _ROWS_PER_BATCH)
                    ]
                )

    return arrow_udf(apply, result_type)


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed), np.int32)
    return to_list_array(offsets([len(own) // ids.itemsize for own in packed]), ids)
