"""Near-duplicate documents: SimHash fingerprints linked through covering hash tables.

A fingerprint bit is the majority of that bit over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. Texts whose
fingerprints differ in at most ``max_distance`` bits are linked, and chains of
links make one component.

No link is missed and no pair of a group is ever written out:

* Each fingerprint is looked at through ``2 ** (max_distance + 1) - 1`` bit masks
  built so that any ``max_distance`` changed bits leave at least one mask
  untouched (covering hashing). Fingerprints alone in all their buckets have
  no partner and are done.
* The others are written to every value within half the distance of them. Two
  fingerprints meet in such a value exactly if they are close enough, and one
  value can be reached by no more fingerprints than the ball around it holds,
  however large the group of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.similarity import connected_components
from newslens.session import materialize
from newslens.sources.tables import read_dataset

BITS = 64
HASH_SEED = 42


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def covering_masks(max_distance: int) -> list[int]:
    """Masks of which at least one avoids any ``max_distance`` given bits.

    Bit i carries a nonzero vector of ``max_distance + 1`` binary coordinates and
    mask v holds the bits whose vector has an odd product with v. Some nonzero v
    is orthogonal to any ``max_distance`` vectors, so its mask holds none of them.
    """
    vectors = 2 ** (max_distance + 1) - 1
    return [
        _signed(sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & v).bit_count() % 2))
        for v in range(1, vectors + 1)
    ]


def text_fingerprint(text: bytes | None, shingle_words: int) -> np.ndarray:
    """The 64 majority bits of a text's shingle hashes, lowest bit first."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(BITS, dtype=bool)
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    hashes = np.fromiter(map(digest, map(b" ".join, shingles)), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)


def fingerprints(docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, fingerprint bigint) and the columns ``keep`` for every row of ``docs``.

    Only A-Z are lower-cased; words are separated by ASCII white space. A text
    with fewer words than a shingle is one shingle; a null text or one without
    words has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            packed = np.packbits(np.array(bits, dtype=bool).reshape(-1, BITS), axis=1, bitorder="little")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(packed.reshape(-1).view("<i8")), *(batch[c] for c in keep)],
                ["doc_id", "fingerprint", *keep],
            )

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), *keep)
    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return source.mapInArrow(run, f"doc_id long, fingerprint long{kept}")


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_distance`` bits apart.

    Every link joins fingerprints that close, or two that are both that close to
    a third one they are also linked with; components are exactly those of all close pairs.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(max_distance)])
    seen = prints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = (
        seen.groupBy("table", "key")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low < high")
        .select("table", "key")
    )
    partnered = seen.join(shared, ["table", "key"]).select("fingerprint").distinct()

    # Balls of radius r and r' around two values meet exactly if the values are at
    # most r + r' bits apart; for an odd distance one of the two balls is larger.
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << bit)) for bit in range(BITS)])
    reached = partnered.withColumn("meeting", F.col("fingerprint"))
    inner = reached
    for radius in range(1, max_distance - max_distance // 2 + 1):
        reached = reached.select("fingerprint", "meeting", F.explode(flips).alias("flip")).select(
            "fingerprint", F.col("meeting").bitwiseXOR(F.col("flip")).alias("meeting")
        )
        reached = reached.distinct() if radius > 1 else reached
        inner = reached if radius == max_distance // 2 else inner
    reached = reached.withColumn("inner", F.lit(max_distance % 2 == 0))
    if max_distance % 2:
        reached = reached.unionByName(inner.withColumn("inner", F.lit(True)))
    met = (
        reached.groupBy("meeting")
        .agg(
            F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("b"),
            F.collect_set("fingerprint").alias("members"),
        )
        .where(F.col("b").isNotNull() & (F.size("members") > 1))
    )
    return met.select(F.explode("members").alias("a"), "b").where("a <> b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, keep: Sequence[str] = ()
) -> DataFrame:
    """(doc_id, fingerprint bigint, component, component_id) and ``keep`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, itself included.
    ``component`` is a fingerprint that names the component even if no row of it
    has a doc_id. Repeated rows stay repeated; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words, keep))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    links = materialize(close_links(distinct, max_distance))
    linked = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = connected_components(links, linked).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = named.select("fingerprint", "component").join(first, "component")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component", "component_id", *keep)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    found = near_duplicates(read_dataset(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexed.alias("fingerprint"), "component_id")
