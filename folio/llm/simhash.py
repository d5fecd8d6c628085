"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint has 64 bits, one for each bit of the shingle hashes that is set in over half of
them. Two documents link when their fingerprints differ in at most two bits.

To find such pairs without comparing all, a fingerprint is cut into three segments (23, 23
and 18 bits). Two differing bits leave at least one segment whole, and the next segment is
then at most two bits off. The perfect binary Golay code turns a 23-bit segment into the
indices of the codewords that lie near it, one or six of them, and two segments at most two
bits apart always share an index: each word between them decodes to one codeword. So a key is
a whole segment plus a codeword index of the next, and linked fingerprints share a key.

Fingerprints that share a key are candidates. They are verified by a word between them: two
fingerprints differ in at most two bits exactly when some 64-bit word is at most one bit from
each. Candidates list the 65 words around them, and all that meet at one word are linked to
the smallest document there. That gives the same groups as comparing pairs, while the rows
grow only in proportion to the fingerprints, however many share a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.tables import encoded, table
from folio.operators.components import connected_components
from folio.session import work_dir

HASH_SEED = 42
BITS = 64
# (first bit, width) of the segments that keys are made of.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) Golay code.
GOLAY_GENERATOR = 0b110001110101


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of a text: ASCII letters in lower case, words split at ASCII white space,
    hashes of all word shingles, repeats included. A text of fewer words is one shingle; a text
    without words, or NULL, has fingerprint zero."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(x, HASH_SEED) for x in map(b" ".join, zip(*(words[i:] for i in range(shingle))))], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """23-bit words modulo the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return words


def _error_patterns() -> np.ndarray:
    """By remainder, the pattern of at most three bits that leads back to the codeword."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.int64)
    table_ = np.zeros(1 << 11, np.int64)
    table_[_remainder(patterns)] = patterns
    return table_


def codeword_indices(segment: np.ndarray, width: int = 23) -> np.ndarray:
    """For each segment, the indices of the codewords that it or a word one bit away decodes to
    (one row per segment, with repeats)."""
    around = segment[:, None] ^ np.array([0, *(1 << b for b in range(width))], np.int64)
    return (around ^ _error_patterns()[_remainder(around)]) >> 11


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs of unsigned 64-bit fingerprints; two that differ in at most two bits share a key."""
    cut = [(fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for i, whole in enumerate(cut):
        j = (i + 1) % len(SEGMENTS)
        index = np.sort(codeword_indices(cut[j], SEGMENTS[j][1]), axis=1)
        first = np.ones(index.shape, bool)
        first[:, 1:] = index[:, 1:] != index[:, :-1]
        rows.append(np.nonzero(first)[0])
        keys.append(((np.int64(i) << 35) | (whole[:, None] << 12) | index)[first])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, text_hash: bool = False) -> DataFrame:
    """(doc_id, bits) for every row; ``bits`` holds the fingerprint as a signed 64-bit number. With
    ``text_hash``, a hash of the text follows."""
    also = [F.xxhash64(text).alias("text_hash")] if text_hash else []

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x, shingle) for x in encoded(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits), *batch.columns[2:]], names=["doc_id", "bits", *batch.schema.names[2:]])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), *also)
    return rows.mapInArrow(compute, "doc_id long, bits long" + (", text_hash long" if text_hash else ""))


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy(zero_copy_only=False)
        rows, keys = golay_keys(bits.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(bits[rows]), pa.array(keys)], names=["bits", "key"])


def _words_around(max_bits: int) -> Column:
    """The words at which fingerprints meet exactly when they differ in at most ``max_bits`` bits:
    for two, the fingerprint with at most one bit flipped; for one, with one named bit cleared."""
    one = [F.shiftleft(F.lit(1).cast("long"), b) for b in range(BITS)]
    if max_bits == 2:
        return F.array(*(F.struct(F.lit(0).alias("bit"), F.col("bits").bitwiseXOR(x).alias("word")) for x in [F.lit(0).cast("long"), *one]))
    return F.array(*(F.struct(F.lit(b).alias("bit"), F.col("bits").bitwiseAND(F.bitwise_not(x)).alias("word")) for b, x in enumerate(one)))


def _grouped(own: DataFrame, max_bits: int) -> DataFrame:
    """(bits, component_id) for each distinct fingerprint of ``own``, which has doc_id and bits."""
    nodes = own.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    if not max_bits:
        return nodes.withColumnRenamed("first_id", "component_id")
    keys = nodes.select("bits").mapInArrow(_with_keys, "bits long, key long")
    shared = keys.groupBy("key").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).filter("low != high").select("key")
    candidates = keys.join(shared, "key").select("bits").distinct().join(nodes.dropna(), "bits")
    around = candidates.select("first_id", F.explode(_words_around(max_bits)).alias("at")).select("first_id", "at.*")
    met = around.groupBy("bit", "word").agg(F.min("first_id").alias("least"), F.max("first_id").alias("most")).filter("least != most")
    links = around.join(met, ["bit", "word"]).filter("first_id != least").select("first_id", "least").distinct()
    groups = connected_components(links, "first_id", "least")
    return nodes.join(groups, nodes["first_id"] == groups["node"], "left").select("bits", F.coalesce("label", "first_id").alias("component_id"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached over links of at most ``max_bits`` (0 to 2) differing bits.

    Equal fingerprints are one node, so copies cost nothing beyond their own row. Repeated rows
    come back as often as they came; a NULL doc_id links nothing and has the group's id."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the keys find fingerprints that differ in at most two bits")
    work_dir(docs.sparkSession)
    own = fingerprints(docs, doc_id, text, shingle).checkpoint()
    return own.join(_grouped(own, max_bits), "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, at most two differing bits."""
    return near_duplicate_groups(table(spark, base_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents, of each near-duplicate group exactly one row: the one with the smallest doc_id,
    or one without an id if none has any. Rows that share an id are told apart by their texts."""
    work_dir(spark)
    own = fingerprints(docs, text_hash=True).checkpoint()
    # Groups are made of fingerprints alone, as ids may be missing or stand for several texts.
    groups = _grouped(own.select(F.col("bits").alias("doc_id"), "bits"), max_bits=2)
    first = (
        own.join(groups, "bits").groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
        .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    )
    hashed = docs.withColumn("__text_hash", F.xxhash64("text"))
    kept = hashed.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("__text_hash") == F.col("first_hash")), "left_semi")
    # Only where whole rows were delivered twice are the texts shuffled once more.
    if not own.groupBy("doc_id", "text_hash").count().filter("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "__text_hash"])
    return kept.drop("__text_hash")
