"""Fingerprint documents with closed syncmers (Edgar, 2021), using only DataFrame functions.

Text is tokenised into *pieces* by splitting after every vowel, which gives about three characters
per piece in prose, code and base64 alike. A k-mer is a sequence of k consecutive pieces. It is a
closed syncmer, or *anchor*, if its first or last s-mer has the minimum hash of all its s-mers.
Splitting and selection depend only on the k-mer itself, so a passage has the same anchors at any
position, and any shared passage of 2k - s - 1 pieces contains a shared anchor.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lag,
    least,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    struct,
    transform,
    translate,
    trim,
    xxhash64,
)

from cuadre.llm.expressions import let, shingle_hashes, shingle_starts, valid_utf8_text

# About 2 / (k - s + 1) of all k-mers are anchors.
KMER_PIECES = 6
INNER_PIECES = 2

# Characters that end a piece: Latin, Greek and Cyrillic vowels, the digits 0 and 5, and every code
# point from the Armenian block onwards, since those scripts write few or no vowels.
_ENDINGS = r"aeiouAEIOU05αεηιουωаеиоуыя\x{530}-\x{10FFFF}"


def fingerprint_documents(
    docs: DataFrame, *, k: int = KMER_PIECES, s: int = INNER_PIECES
) -> DataFrame:
    """Return ``(doc_id, anchors)`` per input row, including rows with duplicate or null ids.

    Texts of all lengths are processed the same way, without truncation. Empty input returns no rows.
    """
    return docs.select("doc_id", anchors(valid_utf8_text(), k=k, s=s).alias("anchors"))


def pieces(text: Column) -> Column:
    """Split text into pieces, the unit in which offsets are measured.

    Concatenating the pieces gives the text with whitespace trimmed and collapsed to single spaces.
    """
    normalised = trim(regexp_replace(coalesce(text, lit("")), r"\s\s+|[\t-\r]", " "))
    return regexp_extract_all(normalised, lit(f"(?s)(?=.)[^{_ENDINGS}]*+.?"), 0)


def anchors(text: Column, *, k: int = KMER_PIECES, s: int = INNER_PIECES) -> Column:
    """Compute the fingerprint: the ``offset`` and ``hash`` of each closed syncmer, in order.

    The text is padded with k - 1 empty pieces at both ends so that even very short texts have
    anchors; leading offsets may therefore be negative. A first or last s-mer that ties for the
    minimum hash qualifies. Null text is treated as empty.
    """
    if not 0 < s < k:
        raise ValueError("the inner run must be shorter than the k-mer")
    # The s-mers that tile a k-mer identify it, and are faster to hash than its pieces.
    tile_offsets = [*range(s, k - s, s), k - s]

    def select_anchors(smer_hashes: Column) -> Column:
        def build_anchor(pos: Column) -> Column:
            kmer_hash = xxhash64(
                smer_hashes[pos], *[smer_hashes[pos + i] for i in tile_offsets]
            )
            return struct((pos - (k - 1)).alias("offset"), kmer_hash.alias("hash"))

        starts = F.filter(
            shingle_starts(smer_hashes, k - s + 1),
            lambda pos: _is_closed_syncmer(smer_hashes, pos, k - s),
        )
        return transform(starts, build_anchor)

    padding = array_repeat(lit(""), k - 1)
    return let(
        shingle_hashes(concat(padding, pieces(text), padding), s), select_anchors
    )


def digest(fingerprint: Column) -> Column:
    """Return a 32-character hex digest of a fingerprint's anchors and their offsets."""
    halves = [lpad(F.hex(xxhash64(lit(salt), fingerprint)), 16, "0") for salt in (0, 1)]
    return translate(concat(*halves), "ABCDEF", "abcdef")


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct anchor hashes, from 0 to 1."""
    a_hashes, b_hashes = first["hash"], second["hash"]
    return size(array_intersect(a_hashes, b_hashes)) / size(
        array_union(a_hashes, b_hashes)
    )


def find_shared_passages(
    pairs: DataFrame, *, k: int = KMER_PIECES, min_anchors: int = 2
) -> DataFrame:
    """Find the passages shared by the two fingerprints in each ``(pair_id, first, second)`` row.

    Returns ``(pair_id, first_offset, second_offset, pieces, anchors)`` for each chain of
    overlapping anchors with the same offset shift. Repeated anchors are matched by occurrence
    number to avoid a many-to-many join. A null fingerprint produces no matches.
    """

    def explode_anchors(side: str) -> DataFrame:
        exploded = pairs.select("pair_id", inline(side)).distinct()
        occurrence = row_number().over(
            Window.partitionBy("pair_id", "hash").orderBy("offset")
        )
        return exploded.withColumn("occurrence", occurrence).withColumnRenamed(
            "offset", side
        )

    matches = explode_anchors("first").join(
        explode_anchors("second"), ["pair_id", "hash", "occurrence"]
    )
    window = Window.partitionBy("pair_id", "shift").orderBy("first")
    is_chain_start = coalesce(col("first") - lag("first").over(window) > k, lit(True))
    return (
        matches.withColumn("shift", col("second") - col("first"))
        .withColumn("breaks", is_chain_start)
        .withColumn("chain", count_if("breaks").over(window))
        .groupBy("pair_id", "shift", "chain")
        .agg(
            F.min("first").alias("first_offset"),
            F.min("second").alias("second_offset"),
            (F.max("first") - F.min("first") + k).alias("pieces"),
            count("*").alias("anchors"),
        )
        .filter(col("anchors") >= min_anchors)
        .drop("shift", "chain")
    )


def _is_closed_syncmer(hashes: Column, start: Column, span: int) -> Column:
    """Check whether the minimum of ``hashes[start : start + span + 1]`` is at either end."""
    endpoint_min = least(hashes[start], hashes[start + span])
    interior = [hashes[start + offset] for offset in range(1, span)]
    return endpoint_min <= reduce(least, interior) if interior else lit(True)
