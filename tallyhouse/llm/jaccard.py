"""An exact Jaccard self-join on word shingles, and the resulting near-duplicate groups.

Shingles are counted over the whole corpus (see ``counting``) and sorted by ascending frequency. Documents with
identical sets are collapsed to one representative. Representatives that share a token-combination signature (see
``signatures``) and pass the size filter become candidate pairs, which are then verified (see ``overlaps``).

A document's set contains its distinct ``shingle_words``-word n-grams, with A-Z lowercased, as 64-bit hashes. A
shorter text is a single shingle. A text with no words has an empty set and matches nothing, not even its duplicates.
Two documents are linked if their intersection is at least ``percent`` percent of their union, regardless of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    length,
    min_by,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    run_start_mask,
    expand_lengths,
    from_binary_array,
    lengths_to_offsets,
    argsort_hashes,
    to_binary_array,
    hash_windows,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.counting import TokenBlock, KeyCounts, build_token_blocks
from tallyhouse.llm.overlaps import (
    passes_parity_filter,
    build_parity_sketches,
    verified_links,
)
from tallyhouse.llm.signatures import (
    TokenSets,
    min_required_overlap,
    compute_prefix_signatures,
)
from tallyhouse.llm.steps import (
    ScratchSpace,
    document_key,
    select_distinct_documents,
    store,
    aggregate_for_join,
)
from tallyhouse.llm.texts import Columns, map_arrow_partitions, slice_batches
from tallyhouse.plans.sizing import MAX_TASKS, get_core_count

_SET_COLUMNS = """
    node BIGINT, doc STRUCT<doc_id: BIGINT, variant: INT>, size BIGINT, n_rare BIGINT, n_common BIGINT,
    tokens BINARY, sketch ARRAY<BIGINT>"""

# Nodes are hashed into this many buckets, processed in rounds; later rounds skip pairs whose groups have already merged.
_TURNS = 1 << 30
FIRST_TURN_PAIRS = 1_000_000

# Groups with at least this many nodes are size-filtered as a unit; smaller groups are pooled and filtered together.
LARGE_GROUP = 32

# Target number of comparisons per task when a skewed signature is split across tasks.
PAIRS_PER_TASK = 8_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria for documents. The token-class frequency thresholds affect performance only."""

    shingle_words: int = 5
    percent: int = 80
    rare_up_to: int = 64
    common_up_to: int = 4096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 50 <= self.percent <= 100
            or self.rare_up_to > self.common_up_to
        ):
            raise ValueError(
                "shingles need a word, percent must be from 50 to 100, and the class limits in order"
            )


class SimilarPairs(NamedTuple):
    """``members`` (doc_id, n_shingles, set_id), and ``links`` (left, right, jaccard) between set ids."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return each link between distinct sets once. The output is quadratic in the size of a near-duplicate group."""
    with ScratchSpace() as scratch:
        join = _SimilarityJoin(docs, similarity, scratch)
        members = join.members.selectExpr(
            "doc.doc_id", "size AS n_shingles", "node AS set_id"
        )
        candidates = (
            _filter_smaller_set_postings(join.postings)
            .join(_rename_as_other(join.postings), "signature")
            .filter(_passes_size_filter())
        )
        return SimilarPairs(store(members), store(join.verify(candidates)))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc`` (the document key), ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null.
    ``kept`` flags one document per group, the one with that id, along with its exact duplicates. The groups match
    those implied by :func:`find_similar_pairs`, but documents already known to share a group are never compared.
    Pairs just below the similarity threshold must still be rejected individually, mostly by their sketches.
    """
    with ScratchSpace() as scratch:
        join = _SimilarityJoin(docs, similarity, scratch)
        members = _with_roots(join.members, join.components())
        canonical_doc = F.min(
            struct(col("doc.doc_id").isNull().alias("nameless"), "doc")
        ).doc
        grouped = members.join(
            aggregate_for_join(members, ["root"], first=canonical_doc), "root"
        )
        columns = (
            "doc",
            "doc.doc_id",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "doc = first AS kept",
        )
        return store(grouped.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns."""
    return select_distinct_documents(
        docs, find_near_duplicate_groups(docs, similarity).filter("kept")
    )


class _SimilarityJoin:
    """The materialised intermediate results of a similarity join.

    ``members`` maps each row to the ``node`` that represents its set, ``sets`` holds the nodes with enough shared
    tokens to have a match, and ``postings`` holds their signatures.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
    ) -> None:
        self.similarity = similarity
        self.scratch = scratch
        with ScratchSpace() as setup_scratch:
            rows = _build_ordered_sets(docs, similarity, setup_scratch)
            all_tokens_shared = (col("size") > 0) & (
                length("tokens") == 8 * col("size")
            )
            dedup_key = when(all_tokens_shared, sha2("tokens", 256)).otherwise(
                col("node").cast("string")
            )
            keyed_rows = setup_scratch.store(
                rows.select("node", "doc", "size", dedup_key.alias("identity"))
            )
            representatives = aggregate_for_join(
                keyed_rows, ["identity"], node=F.min("node")
            )
            self.members = scratch.store(
                keyed_rows.drop("node")
                .join(representatives, "identity")
                .drop("identity")
            )
            self.sets = scratch.store(
                rows.filter("length(tokens) > 0").join(
                    representatives, "node", "left_semi"
                )
            )
        self.postings = scratch.store(_build_postings(self.sets, similarity.percent))

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate (``node``, ``other``) pairs that meet the similarity threshold."""
        pairs = candidates.selectExpr(
            "least(node, other) AS left",
            "greatest(node, other) AS right",
            "size + other_size AS sizes",
        )
        distinct_pairs = self.scratch.store(pairs.filter("left < right").distinct())
        return verified_links(distinct_pairs, self.sets, self.similarity.percent)

    def components(self) -> DataFrame:
        """Return the connected-component root of each linked node.

        Each node is first compared with the pivot (highest ``reach / size``) of each of its signatures, which
        connects a near-duplicate group with a few comparisons per member. The remaining cross-group pairs are
        processed in rounds: the first has about as many pairs as there are postings, and each later round has
        twice as many as all previous rounds combined.
        """
        reach_ratio = col("reach") / col("size")
        signature_stats = aggregate_for_join(
            self.postings, ["signature"], best=F.max(reach_ratio), n=count("*")
        ).filter("n > 1 AND best >= 1")
        postings = self.scratch.store(
            self.postings.join(signature_stats.drop("n"), "signature")
        )
        pivots = aggregate_for_join(
            postings.filter(reach_ratio == col("best")),
            ["signature"],
            **{name: min_by(name, "node") for name in ("node", "size", "reach")},
        )
        links = self.verify(
            postings.join(_rename_as_other(pivots), "signature").filter(
                _passes_size_filter()
            )
        )
        roots = connected_components(links, self.scratch)

        start_bucket = 0
        pair_budget = max(postings.count(), FIRST_TURN_PAIRS)
        node_bucket = pmod(xxhash64("node"), _TURNS)
        while start_bucket < _TURNS:
            postings = self._spanning(postings.select(*self.postings.columns), roots)
            candidate_groups = self.scratch.store(
                _join_candidate_groups(postings).filter(node_bucket >= start_bucket)
            )
            n_pairs = candidate_groups.agg(F.sum("n_others")).first()[0]
            if not n_pairs:
                break
            end_bucket = start_bucket + max(
                1, 2 * start_bucket, (_TURNS - start_bucket) * pair_budget // n_pairs
            )
            links = self.scratch.store(
                self.verify(
                    self._meet(
                        candidate_groups.filter(node_bucket < end_bucket),
                        postings,
                        n_pairs,
                    )
                )
            )
            if not links.isEmpty():
                roots = connected_components(
                    links.select("left", "right").union(roots), self.scratch
                )
            start_bucket = end_bucket
        return roots

    def _spanning(self, postings: DataFrame, roots: DataFrame) -> DataFrame:
        """Keep the postings whose signature spans multiple groups, adding ``root``, ``sketch`` and ``party``.

        ``party`` is the group's root for large groups and -1 otherwise.
        """
        group_labels = aggregate_for_join(
            roots, ["root"], party=when(count("*") >= LARGE_GROUP, col("root"))
        )
        nodes = _with_roots(self.sets.select("node", "sketch"), roots).join(
            group_labels, "root", "left"
        )
        root_bounds = aggregate_for_join(
            _with_roots(postings, roots),
            ["signature"],
            low=F.min("root"),
            high=F.max("root"),
        )
        cross_group_postings = postings.join(
            root_bounds.filter("low < high"), "signature", "left_semi"
        )
        return self.scratch.store(
            cross_group_postings.join(nodes.fillna({"party": -1}), "node")
        )

    def _meet(
        self, candidate_groups: DataFrame, postings: DataFrame, n_pairs: int
    ) -> DataFrame:
        """Expand candidate groups with a salted join, keeping cross-group pairs that pass the size and sketch filters."""
        salt_counts = aggregate_for_join(
            candidate_groups,
            ["signature", "party"],
            shares=ceil(F.sum("n_others") / PAIRS_PER_TASK),
        )
        left_df = candidate_groups.join(salt_counts, ["signature", "party"]).withColumn(
            "share", expr("pmod(hash(node), shares)")
        )
        right_df = _rename_as_other(postings).join(salt_counts, ["signature", "party"])
        right_df = right_df.withColumn(
            "share", expr("explode(sequence(0L, shares - 1))")
        )
        join_keys = ["signature", "party", "share"]
        n_cores = get_core_count(candidate_groups.sparkSession)
        n_tasks = min(MAX_TASKS, n_cores + n_pairs // PAIRS_PER_TASK)
        pairs = left_df.repartition(n_tasks, *join_keys).join(
            right_df.repartition(n_tasks, *join_keys).hint("merge"), join_keys
        )
        return pairs.filter("root != other_root").filter(
            _passes_size_filter() & passes_parity_filter(self.similarity.percent)
        )


def _filter_smaller_set_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that can belong to the smaller set of a pair. Every pair has one, so no match is lost."""
    return postings.filter("reach >= size")


def _join_candidate_groups(postings: DataFrame) -> DataFrame:
    """Join each posting to every group (``party``) that shares its signature and passes the size filter."""
    aggregations = {
        "other_size": F.min("size"),
        "other_reach": F.max("reach"),
        "n_others": count("*"),
    }
    group_stats = aggregate_for_join(postings, ["signature", "party"], **aggregations)
    joined = (
        _filter_smaller_set_postings(postings)
        .drop("party")
        .join(group_stats, "signature")
    )
    return (
        joined.filter("root != party")
        .filter(_passes_size_filter())
        .drop("other_size", "other_reach")
    )


def _rename_as_other(postings: DataFrame) -> DataFrame:
    renames = {name: f"other_{name}" for name in ("size", "reach", "root", "sketch")}
    return postings.withColumnsRenamed({"node": "other", **renames})


def _passes_size_filter() -> Column:
    return expr("other_size <= reach AND size <= other_reach")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _hash_shingles(
    block: TokenBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's shingle hashes, including duplicates, and the document index of each."""
    n_words = np.diff(block.offsets)
    doc_indices, positions = expand_lengths(
        np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    )
    # Pad each document so that a short one still yields a single shingle.
    padded = np.insert(block.words, np.repeat(block.offsets[1:], shingle_words - 1), 0)
    hashes = hash_windows(padded, shingle_words)
    return (
        hashes[
            block.offsets[doc_indices] + doc_indices * (shingle_words - 1) + positions
        ],
        doc_indices,
    )


def _build_ordered_sets(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each row's set size and, if it has enough for a match, its shared tokens in global frequency order."""

    def get_shingle_keys(block: TokenBlock) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = _hash_shingles(block, similarity.shingle_words)
        return hashes, np.ones((1, len(hashes)), bool)

    def build_block_sets(block: TokenBlock, counts: np.ndarray) -> Columns:
        def count_per_document(doc_indices: np.ndarray) -> np.ndarray:
            return np.bincount(doc_indices, minlength=len(block.rows))

        hashes, doc_indices = _hash_shingles(block, similarity.shingle_words)
        order = argsort_hashes(hashes)
        hashes, doc_indices = hashes[order], doc_indices[order]
        is_new_hash = run_start_mask(hashes)
        run_starts = np.flatnonzero(is_new_hash | run_start_mask(doc_indices))
        counts, in_doc_counts = counts[np.cumsum(is_new_hash[run_starts]) - 1], np.diff(
            run_starts, append=len(hashes)
        )
        hashes, doc_indices, is_shared = (
            hashes[run_starts],
            doc_indices[run_starts],
            counts > in_doc_counts,
        )

        sizes = count_per_document(doc_indices)
        can_match = count_per_document(doc_indices[is_shared]) >= min_required_overlap(
            sizes, similarity.percent
        )
        selected = np.flatnonzero(is_shared & can_match[doc_indices])
        selected = selected[np.lexsort((counts[selected], doc_indices[selected]))]
        hashes, doc_indices, counts = (
            hashes[selected],
            doc_indices[selected],
            counts[selected],
        )
        class_counts = (
            count_per_document(doc_indices[counts <= limit])
            for limit in (similarity.rare_up_to, similarity.common_up_to)
        )
        tokens = to_binary_array(
            hashes, lengths_to_offsets(count_per_document(doc_indices))
        )
        sketches = build_parity_sketches(hashes, doc_indices, sizes)
        return [
            block.first_row + np.arange(len(sizes)),
            block.rows.field("doc"),
            sizes,
            *class_counts,
            tokens,
            sketches,
        ]

    with ScratchSpace() as counting_scratch:
        blocks = counting_scratch.store(
            build_token_blocks(docs.select(document_key(), "text"))
        )
        counts = KeyCounts(
            blocks, get_shingle_keys, counting_scratch, keys_per_token=1, passes=2
        )
        return scratch.store(counts.map_blocks(build_block_sets, _SET_COLUMNS))


def _build_postings(sets: DataFrame, percent: int) -> DataFrame:
    def generate_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, _ in slice_batches(batches, column="tokens"):
            tokens, offsets = from_binary_array(rows["tokens"], np.uint64)
            sizes, n_rare, n_common = (
                rows[name].to_numpy() for name in ("size", "n_rare", "n_common")
            )
            set_indices, positions = expand_lengths(np.diff(offsets))
            token_classes = (
                1
                + (positions >= n_rare[set_indices])
                + (positions >= n_common[set_indices])
            )
            posting_rows, hashes, max_match_sizes = compute_prefix_signatures(
                TokenSets(sizes, offsets, tokens, token_classes), percent
            )
            yield [
                hashes.view(np.int64),
                rows["node"].take(posting_rows),
                sizes[posting_rows],
                max_match_sizes,
            ]

    schema = "signature BIGINT, node BIGINT, size BIGINT, reach BIGINT"
    return map_arrow_partitions(sets.drop("doc", "sketch"), generate_signatures, schema)
