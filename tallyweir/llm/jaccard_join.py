"""Exact Jaccard similarity self-join of word shingle sets, using vertical partitioning.

Shingles are ordered globally, rarest first, and the ordering is partitioned into fragments. Each
document's set is split into one segment per fragment. The overlap of two documents is counted
per fragment, and the partial counts are summed per pair (Rong et al.,
"Fast and scalable distributed set similarity joins for big data analytics", 2017).

Candidate pairs are selected with lossless filters. Identical sets are deduplicated before the join.
Prefix filtering requires similar sets to share a shingle in their *prefixes*, roughly the rarest
fifth of each set, which excludes widely quoted passages. Size, positional and bitmap filters then
give upper bounds on the overlap.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tallyweir.llm import arrays
from tallyweir.llm.arrays import TextBuffer, Words
from tallyweir.llm.blocks import Block, DocumentBlocks, ShardLookup
from tallyweir.llm.components import connected_components
from tallyweir.operators.skew import lookup_join
from tallyweir.session import freeze, shuffle_partitions

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
PAIRS_PER_LANE = 250_000
FREQUENCY_CELLS_PER_BYTE = 8
BITMAP_WORDS = 16

# A shingle's rank packs its log document frequency into the high bits and this many bits of its
# hash into the low bits. Each fragment covers half of the ranks for one log frequency.
HASH_BITS = 57
FRAGMENT_BITS = HASH_BITS - 1

LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
RANKED_SET_SCHEMA = (
    "doc_id bigint, size bigint, shared bigint, digest binary, bitmap array<bigint>,"
    " prefix array<bigint>, segments array<array<bigint>>"
)


class JaccardLinks(NamedTuple):
    """The full join result. Documents with identical sets are represented by their minimum id.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative_id``. ``links`` has one row per
    similar pair of representatives, with ``left_id`` < ``right_id`` and their ``jaccard``.
    """

    members: DataFrame
    links: DataFrame

    def counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents similar to it.

        Exact duplicates count as links, but are counted by group size and never expanded to pairs.
        """
        group_sizes = self.members.groupBy("representative_id").agg(
            count("*").alias("n")
        )
        edges = self.links.select("left_id", "right_id")
        neighbours = (
            edges.union(edges.select("right_id", "left_id"))
            .join(group_sizes.toDF("right_id", "n"), "right_id")
            .select("left_id", "n")
        )
        link_counts = (
            group_sizes.union(neighbours)
            .groupBy("representative_id")
            .agg((F.sum("n") - 1).alias("n_links"))
            .filter(col("n_links") > 0)
        )
        members_with_counts = lookup_join(
            self.members, link_counts, ["representative_id"], "left"
        )
        return members_with_counts.select(
            "doc_id", coalesce("n_links", lit(0)).alias("n_links")
        )


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's minimum id.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. A document's set holds
    its distinct shingles of ``shingle_words`` words, compared by hash; a shorter text is a single
    shingle. Two documents link when their Jaccard similarity is at least ``threshold``.

    Large near-duplicate clusters avoid all-pairs comparison. Each document is first compared with
    the hub (most central document) of each shingle in its prefix, then with every remaining
    candidate outside its component. The resulting components are the same as for the full join.

    Null or blank texts have an empty set and no links. Rows that share an id are treated as one
    document with the union of their sets, and rows with a null id are dropped. Other columns are
    ignored.
    """
    join = _JaccardSelfJoin(docs, shingle_words, threshold)
    components = connected_components(
        join.links(join.pairs_with_hubs()).drop("jaccard")
    )
    cross_component_links = freeze(
        join.links(join.pairs_across(components)).drop("jaccard")
    )
    if not cross_component_links.isEmpty():
        components = connected_components(components.union(cross_component_links))
    return (
        join.members()
        .join(
            components.toDF("representative_id", "component"),
            "representative_id",
            "left",
        )
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component", "representative_id").alias("component_id"),
        )
    )


def find_jaccard_links(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> JaccardLinks:
    """Find all links between distinct shingle sets, as defined in :func:`cluster_by_jaccard`.

    The number of links is quadratic in the size of a near-duplicate cluster. If only the clusters
    are needed, :func:`cluster_by_jaccard` is much cheaper.
    """
    join = _JaccardSelfJoin(docs, shingle_words, threshold)
    empty_components = docs.sparkSession.range(0).select(
        col("id").alias("member"), "id"
    )
    return JaccardLinks(join.members(), join.links(join.pairs_across(empty_components)))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep rows with the minimum id of their :func:`cluster_by_jaccard` cluster, or a null id."""
    components = cluster_by_jaccard(docs, shingle_words, threshold)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


class _JaccardSelfJoin:
    """Candidate generation and verification over the ranked shingle sets of a corpus."""

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be in (0, 1]"
            )
        self.threshold = min_similarity = Fraction(threshold).limit_denominator(10**6)
        blocks = DocumentBlocks(docs)
        frequencies = blocks.look_up(
            ShardLookup(
                blocks.cells(FREQUENCY_CELLS_PER_BYTE),
                (np.uint32,),
                _log_frequency,
                np.uint8,
            ),
            lambda block: _ShingleSets(block, shingle_words).census(),
        )
        self.sets = freeze(
            blocks.map(
                lambda block, log_frequency: _ShingleSets(block, shingle_words).ranked(
                    log_frequency, min_similarity
                ),
                RANKED_SET_SCHEMA,
                frequencies,
            )
        )
        linkable = self.sets.filter(col("digest").isNotNull())
        duplicate_digests = freeze(
            linkable.groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
            .filter(col("copies") > 1)
            .drop("copies")
        )
        self.copies = freeze(
            linkable.select("digest", "doc_id")
            .join(duplicate_digests, "digest")
            .filter(col("doc_id") != col("first_id"))
            .drop("digest")
        )
        self.distinct = lookup_join(
            linkable, self.copies.select("doc_id"), ["doc_id"], "left_anti"
        )

    def members(self) -> DataFrame:
        return self.sets.join(self.copies, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("first_id", "doc_id").alias("representative_id"),
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and return the pairs that meet the threshold."""
        ordered_ids = least("doc_id", "other_id"), greatest("doc_id", "other_id")
        pairs = freeze(
            pairs.select(*ordered_ids).toDF("left_id", "right_id").distinct()
        )
        candidate_ids = pairs.select(
            explode(array(*pairs.columns)).alias("doc_id")
        ).distinct()
        segments = (
            lookup_join(self.distinct, candidate_ids, ["doc_id"], "left_semi")
            .select("doc_id", "size", explode("segments").alias("ranks"))
            .withColumn("fragment", shiftright(get("ranks", 0), FRAGMENT_BITS))
        )
        left = segments.toDF("left_id", "size", "ranks", "fragment")
        right = segments.toDF("right_id", "other_size", "other_ranks", "fragment")
        overlap = col("overlap")
        return (
            pairs.join(left, "left_id")
            .join(right, ["right_id", "fragment"])
            .withColumn("partial", size(array_intersect("ranks", "other_ranks")))
            .groupBy("left_id", "right_id", "size", "other_size")
            .agg(F.sum("partial").alias("overlap"))
            .filter(self._is_enough(overlap))
            .withColumn(
                "jaccard", overlap / (col("size") + col("other_size") - overlap)
            )
            .select("left_id", "right_id", "jaccard")
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each prefix shingle's documents with its hub, the one with fewest rarer shingles."""
        postings = self._postings(self.distinct)
        # Break ties by id so that documents in a cluster select the same hub.
        hub_sort_key = (col("size") - col("rest")) * 2**31 + pmod("doc_id", lit(2**31))
        hubs = (
            postings.groupBy("rank")
            .agg(
                min_by("doc_id", hub_sort_key).alias("other_id"),
                count("*").alias("holders"),
            )
            .filter(col("holders") > 1)
            .drop("holders")
        )
        return lookup_join(postings, hubs, ["rank"]).filter(
            col("doc_id") != col("other_id")
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all pairs across ``components`` that share a prefix shingle and pass the filters.

        Members of a shingle's largest component are never joined to each other. The smaller set of
        a pair must contain the shingle in an even shorter prefix, so only those postings are
        indexed. High-frequency shingles are salted with ``lane`` to reduce join skew.
        """
        labelled_sets = lookup_join(
            self.distinct, components.toDF("doc_id", "group"), ["doc_id"], "left"
        )
        labelled_sets = labelled_sets.withColumn("group", coalesce("group", "doc_id"))
        postings = self._postings(labelled_sets, "group", "bitmap")
        n_docs = F.sum("count")
        n_outside_largest = F.sum("count") - F.max("count")
        required_buckets = ceil(n_docs / PAIRS_PER_LANE * n_outside_largest)
        salt_buckets = least(
            required_buckets, lit(shuffle_partitions(postings.sparkSession))
        )
        cross_component_shingles = (
            postings.groupBy("rank", "group")
            .count()
            .groupBy("rank")
            .agg(max_by("group", "count").alias("largest"), salt_buckets.alias("lanes"))
            .filter(col("lanes") > 0)
        )
        postings = lookup_join(postings, cross_component_shingles, ["rank"])
        is_outside_largest = col("group") != col("largest")
        probe_flags = when(is_outside_largest, lit([True, False])).otherwise(
            lit([True])
        )
        probes = postings.withColumn("outsider", explode(probe_flags)).withColumn(
            "lane", pmod(xxhash64("doc_id"), "lanes")
        )
        filter_cols = ("size", "rest", "group", "bitmap")
        index = postings.filter(self._is_enough(col("rest"), other_size="size")).select(
            "rank",
            explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
            is_outside_largest.alias("outsider"),
            col("doc_id").alias("other_id"),
            *(col(name).alias(f"other_{name}") for name in filter_cols),
        )
        return probes.join(index, ["rank", "outsider", "lane"]).filter(
            (col("group") != col("other_group"))
            & (col("other_size") <= col("size"))
            & self._is_enough(least("rest", "other_rest"))
            & self._is_enough(_bitmap_overlap_bound())
        )

    @staticmethod
    def _postings(sets: DataFrame, *columns: str) -> DataFrame:
        """Emit each prefix shingle's ``rank`` and ``rest``, the number of shingles from it onward."""
        rows = sets.select("*", posexplode("prefix").alias("place", "rank"))
        suffix_size = (col("shared") - col("place")).alias("rest")
        return rows.select("rank", "doc_id", "size", suffix_size, *columns)

    def _is_enough(self, overlap: Column, other_size: str = "other_size") -> Column:
        union_size = col("size") + col(other_size) - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def _bitmap_overlap_bound() -> Column:
    """Return an upper bound on the overlap of two sets from their bitmaps.

    Each shingle flips one bit, so each differing bit implies at least one unshared shingle.
    """
    hamming_distance = sum(
        bit_count(get("bitmap", word).bitwiseXOR(get("other_bitmap", word)))
        for word in range(BITMAP_WORDS)
    )
    return shiftright(col("size") + col("other_size") - hamming_distance, 1)


def _log_frequency(cell: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Return log2 of the document frequency, rounded up; zero for a shingle in only one document.

    Hash collisions within a cell can only move shingles later in the ordering.
    """
    return np.ceil(np.log2(np.bincount(cell, docs)))[cell]


class _ShingleSets:
    """The distinct shingles of each document in one block."""

    def __init__(self, block: Block, shingle_words: int) -> None:
        rows = block.rows.filter(block.has_id)
        data, bounds = TextBuffer.of(rows["text"])
        words = Words(TextBuffer(LOWERCASE_TABLE[data], bounds))
        # Zero-pad short, non-empty texts to the length of one shingle.
        padding = np.where(
            words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0
        )
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], padding), 0
        )
        lengths = words.counts + padding
        counts = np.maximum(lengths - shingle_words + 1, 0)
        hashes = arrays.rolling_reduce(padded_hashes, shingle_words)[
            arrays.concat_ranges(arrays.offsets(lengths)[:-1], counts)
        ]
        self.doc_ids, row_to_doc = np.unique(
            rows["doc_id"].to_numpy(), return_inverse=True
        )
        self.hashes, shingles = np.unique(hashes, return_inverse=True)
        self.docs, self.shingles = arrays.distinct_pairs(
            np.repeat(row_to_doc, counts), shingles
        )

    def census(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and their document frequencies within this block."""
        return self.hashes, np.bincount(self.shingles)

    def ranked(self, log_frequency: np.ndarray, threshold: Fraction) -> pa.Table:
        """Return one row per document, listing shingle ranks only if it shares enough to link."""
        n_docs = len(self.doc_ids)
        is_shared = log_frequency[self.shingles] > 0
        set_sizes = np.bincount(self.docs, minlength=n_docs)
        n_shared = np.bincount(self.docs[is_shared], minlength=n_docs)
        min_overlap = -(-set_sizes * threshold.numerator // threshold.denominator)
        is_linkable = (set_sizes > 0) & (n_shared >= min_overlap)
        n_shared, prefix_sizes = (
            n_shared * is_linkable,
            (n_shared - min_overlap + 1) * is_linkable,
        )

        digests = [None] * n_docs
        bounds = arrays.offsets(set_sizes)
        for doc in np.flatnonzero(is_linkable):
            doc_shingles = self.shingles[bounds[doc] : bounds[doc + 1]]
            digests[doc] = xxhash.xxh3_128_digest(self.hashes[doc_shingles].tobytes())

        linkable_mask = is_linkable[self.docs]
        docs = self.docs[linkable_mask]
        shingles = self.shingles[linkable_mask]
        is_shared = is_shared[linkable_mask]
        low_bits = (self.hashes[shingles] % np.uint64(2**HASH_BITS)).astype(np.int64)
        bitmaps = np.zeros(n_docs * BITMAP_WORDS, np.int64)
        word_indexes = docs * BITMAP_WORDS + (low_bits >> 6) % BITMAP_WORDS
        np.bitwise_xor.at(bitmaps, word_indexes, 1 << (low_bits & 63))

        ranks = log_frequency[shingles].astype(np.int64) << HASH_BITS | low_bits
        docs, ranks = docs[is_shared], ranks[is_shared]
        ranks = ranks[np.lexsort((ranks, docs))]
        segment_starts = arrays.run_starts(docs << 8 | ranks >> FRAGMENT_BITS)
        segments = arrays.to_list_array(
            np.diff(segment_starts, append=len(ranks)), ranks
        )
        prefix_indexes = arrays.concat_ranges(
            arrays.offsets(n_shared)[:-1], prefix_sizes
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "size": set_sizes,
                "shared": n_shared,
                "digest": pa.array(digests, pa.binary()),
                "bitmap": arrays.matrix_to_list_array(
                    bitmaps.reshape(n_docs, BITMAP_WORDS)
                ),
                "prefix": arrays.to_list_array(prefix_sizes, ranks[prefix_indexes]),
                "segments": arrays.to_list_array(
                    np.bincount(docs[segment_starts], minlength=n_docs), segments
                ),
            }
        )
