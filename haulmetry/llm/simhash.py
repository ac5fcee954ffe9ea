"""Near-duplicate document detection using SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from haulmetry.llm.components import connected_components
from haulmetry.llm.gray_index import IndexLayout, find_near_duplicate_edges
from haulmetry.llm.lanes import salted_join, salt_bucket, salt_bitmask
from haulmetry.llm.rows import (
    DOCUMENT_KEY,
    null_to_empty,
    pack_documents,
    unpack,
    join_document_results,
)
from haulmetry.sources.scratch import materialize

SEED = 42

# The largest batch that cannot overflow the 16-bit counters.
_HASHES_PER_BATCH = (1 << 16) - 1


def group_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Adds ``fingerprint`` (a signed 64-bit integer) and ``component_id``: the group's smallest ``doc_id``, null only
    if all its ids are null. Null and empty texts have fingerprint zero and so form one group. Rows that share an id
    are each grouped by their own text. Input columns are preserved unless a result column has the same name.
    """
    packed = pack_documents(docs)
    groups = _assign_groups(packed, shingle, max_distance, layout)
    results = groups.withColumns(
        {"fingerprint": col("code"), "component_id": col("leader.doc_id")}
    )
    return unpack(join_document_results(packed, results), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unchanged row per ``group_near_duplicates`` group.

    Keeps the row with the smallest ``doc_id``. Ties are broken by text hash, then arbitrarily among duplicate rows.
    """
    packed = pack_documents(docs)
    groups = _assign_groups(packed, shingle, max_distance, layout)
    canonical_keys = groups.filter(
        "id = leader.id AND version = leader.version"
    ).select(*DOCUMENT_KEY)
    return unpack(
        join_document_results(packed, canonical_keys, "inner").dropDuplicates(
            DOCUMENT_KEY
        )
    )


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles, ignoring ASCII case.

    Tied bits are zero. A text with fewer than ``shingle`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _assign_groups(
    packed: DataFrame, shingle: int, max_distance: int, layout: IndexLayout
) -> DataFrame:
    """Return each distinct document's fingerprint (``code``) and its group's canonical document (``leader``).

    Fingerprints are deduplicated before the neighbour search, so exact duplicates add nothing to its cost.
    """
    if shingle < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs at least one word, and max_distance must lie between 0 and 63"
        )

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle) for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(null_to_empty("row.text").cast("binary")).alias(
        "code"
    )
    hashed_docs = materialize(
        packed.select(*DOCUMENT_KEY, "row.doc_id", fingerprint_col).dropDuplicates(
            DOCUMENT_KEY
        )
    )
    hashed_docs = hashed_docs.select("*", salt_bucket(*DOCUMENT_KEY))
    first_doc = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    fingerprints = materialize(
        hashed_docs.groupBy("code").agg(first_doc, salt_bitmask().alias("code_lanes"))
    )

    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, layout)
    ).withColumnRenamed("node", "code")
    members = fingerprints.join(roots, "code", "left").withColumn(
        "root", coalesce("root", "code")
    )
    members = materialize(members.select("*", salt_bucket("code")))
    canonical_docs = members.groupBy("root").agg(
        F.min("first").alias("leader"), salt_bitmask()
    )
    lookup = salted_join(members, canonical_docs, ["root"]).select(
        "code", "leader", col("code_lanes").alias("lanes")
    )
    return salted_join(hashed_docs, lookup, ["code"])
