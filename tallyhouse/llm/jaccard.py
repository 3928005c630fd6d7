"""Near-duplicate detection using an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Batches,
    to_list_array,
    from_list_array,
    hash_ngrams,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_words,
)
from tallyhouse.llm.census import DocumentBlock, map_with_global_counts
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.corpus import DOC_KEY_COLUMNS, key_to_doc_id, document_key
from tallyhouse.llm.prefixes import TokenSets, generate_signatures, assign_token_classes
from tallyhouse.llm.workspace import Materializer, materialize, workspace

_SETS_SCHEMA = (
    "doc bigint, variant bigint, size int, high bigint, low bigint, "
    "tokens array<bigint>, classes array<tinyint>"
)
_SIGNATURES_SCHEMA = "signature bigint, node bigint, size int, reach int, leads boolean"
_DIGEST_COLUMNS = ["high", "low"]
_BYTES_PER_WORD = 6
_TOKENS_PER_BATCH = 1 << 17


class SimilarityJoinResult(NamedTuple):
    """The documents in each equivalence class of identical shingle sets, and the similar pairs of classes."""

    members: DataFrame
    pairs: DataFrame


def _build_shingle_sets(
    block: DocumentBlock, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingle hashes in ascending order, with per-document offsets."""
    data = block.data
    lowercased = data + 32 * ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8)
    word_starts, hashes = hash_words(
        lowercased, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    word_counts = np.diff(np.searchsorted(word_starts, block.offsets))
    # Zero-pad between documents so that a text shorter than the shingle width still yields one shingle.
    padded_offsets = sizes_to_offsets(word_counts + words - 1)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hashes
    shingles = hash_ngrams(padded_hashes, range(words))
    sizes = np.where(word_counts > 0, np.maximum(word_counts - words + 1, 1), 0)
    for start, size in zip(padded_offsets.tolist(), sizes.tolist()):
        shingles[start : start + size].sort()
    is_first = np.diff(shingles, prepend=np.uint64(0)) != 0
    is_first[padded_offsets[:-1][sizes > 0]] = True
    positions = concat_ranges(padded_offsets[:-1], sizes)
    positions = positions[is_first[positions]]
    return shingles[positions], np.searchsorted(positions, padded_offsets)


def _build_ordered_sets(
    block: DocumentBlock,
    count_of,
    words: int,
    percent: int,
    frequent_from: Sequence[int],
) -> Batches:
    """Yield each document's set size, 128-bit set digest and shared tokens, ordered rarest first.

    A token that occurs in only one document cannot be in any intersection. A set with too many such
    tokens cannot reach the similarity threshold, so its token list is left empty.
    """
    tokens, offsets = _build_shingle_sets(block, words)
    doc_freqs = count_of(tokens)
    doc_idx = offsets_to_segment_ids(offsets)
    sizes = np.diff(offsets)
    num_shared = np.diff(sizes_to_offsets(doc_freqs > 1)[offsets])
    num_shared[100 * num_shared < percent * sizes] = 0
    shared_idx = np.flatnonzero((doc_freqs > 1) & (num_shared > 0)[doc_idx])
    # Bucket document frequencies by powers of two, which keeps the tokens of a group adjacent.
    shared_idx = shared_idx[
        np.argsort(
            doc_idx[shared_idx] * 32 + np.frexp(doc_freqs[shared_idx])[1], kind="stable"
        )
    ]

    def compute_digest(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values.view(np.int64))[offsets])

    shared_offsets = sizes_to_offsets(num_shared)
    yield pa.record_batch(
        {
            "doc": block.doc,
            "variant": block.variant,
            "size": sizes.astype(np.int32),
            "high": compute_digest(mix64(tokens)),
            "low": compute_digest(mix64(~tokens)),
            "tokens": to_list_array(tokens[shared_idx].view(np.int64), shared_offsets),
            "classes": to_list_array(
                assign_token_classes(doc_freqs[shared_idx], frequent_from).astype(
                    np.int8
                ),
                shared_offsets,
            ),
        }
    )


def _emit_signatures(batches: Batches, percent: int, top_class: int) -> Batches:
    for batch in batches:
        boundaries = run_offsets(
            from_list_array(batch["tokens"])[1][:-1] // _TOKENS_PER_BATCH
        )
        for chunk in (
            batch.slice(start, end - start)
            for start, end in zip(boundaries[:-1], boundaries[1:])
        ):
            (tokens, offsets), (classes, _) = from_list_array(
                chunk["tokens"]
            ), from_list_array(chunk["classes"])
            sets = TokenSets(
                chunk["size"].to_numpy().astype(np.int64),
                offsets,
                tokens.view(np.uint64),
                classes,
            )
            for signature, set_idx, max_overlap, in_index_prefix in generate_signatures(
                sets, percent, top_class
            ):
                yield pa.record_batch(
                    {
                        "signature": signature.view(np.int64),
                        "node": chunk["node"].take(set_idx),
                        "size": chunk["size"].take(set_idx),
                        "reach": max_overlap.astype(np.int32),
                        "leads": in_index_prefix,
                    }
                )


def _join_candidates(
    entries: DataFrame, partners: DataFrame, join_keys: list[str], percent: int
) -> DataFrame:
    """Join index entries to each `partner` with the same signature, where both can reach the required overlap."""
    return entries.join(partners, join_keys).filter(
        f"{100 + percent}L * least(reach, partner.reach) >= {percent}L * (size + partner.size)"
    )


def _pair_with_leaders(
    index: DataFrame, materializer: Materializer, percent: int
) -> DataFrame:
    """Pair each set with one leader per signature: the set with the smallest fraction of tokens before it."""
    leader_rank = F.struct(
        (-F.col("reach") / F.col("size")).alias("lag"), "node", "size", "reach"
    )
    leaders = index.groupBy("signature").agg(
        F.min(leader_rank).alias("partner"), F.count("*").alias("members")
    )
    pairs = _join_candidates(
        index, materializer(leaders.filter("members > 1")), ["signature"], percent
    )
    return pairs.filter("node != partner.node").selectExpr(
        "node AS a", "partner.node AS b"
    )


def _find_cross_group_pairs(
    entries: DataFrame, materializer: Materializer, percent: int, tile: int
) -> DataFrame:
    """Return all candidate pairs of index entries whose sets have different group `root`s.

    For each signature, only sets outside its largest group probe for matches. They are joined to the
    signature's sets in tiles of about `tile` by `tile`, which spreads skewed signatures across tasks.
    """
    group_sizes = entries.groupBy("signature", "root").agg(
        F.count("*").alias("n"), F.bool_or("leads").alias("led")
    )
    cross_group_signatures = materializer(
        group_sizes.groupBy("signature")
        .agg(
            F.max(F.struct("n", "root")).alias("top"),
            F.sum("n").alias("n"),
            F.bool_or("led").alias("led"),
        )
        .filter("led AND n > top.n")
        .selectExpr(
            "signature",
            "top.root AS main",
            f"ceil(n / {tile}) AS ys",
            f"ceil((n - top.n) / {tile}) AS xs",
        )
    )
    cross_group_entries = materializer(
        entries.join(cross_group_signatures, "signature")
    )
    tiled_entries = cross_group_entries.selectExpr(
        "*", "pmod(xxhash64(node), ys) AS y", "explode(sequence(0, xs - 1)) AS x"
    )
    tiled_probes = cross_group_entries.filter("root != main").selectExpr(
        "signature",
        "struct(node, size, reach, leads, root) AS partner",
        "pmod(xxhash64(node), xs) AS x",
        "explode(sequence(0, ys - 1)) AS y",
    )
    pairs = _join_candidates(
        tiled_entries, tiled_probes.hint("merge"), ["signature", "x", "y"], percent
    )
    return pairs.filter(
        "(root = main OR root < partner.root) AND if(size <= partner.size, leads, partner.leads)"
    ).selectExpr("node AS a", "partner.node AS b")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the (a, b) pairs that meet the Jaccard threshold, with their intersection and union sizes."""
    candidates = pairs.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    for side in "ab":
        side_sets = sets.selectExpr(
            f"node AS {side}", f"size AS {side}_size", f"tokens AS {side}_tokens"
        )
        candidates = candidates.join(side_sets.hint("merge"), side)
    overlap = "size(array_intersect(a_tokens, b_tokens))"
    return candidates.filter(
        f"{100 + percent}L * {overlap} >= {percent}L * (a_size + b_size)"
    ).selectExpr(
        "a",
        "b",
        f"bigint({overlap}) AS n_shared",
        f"bigint(a_size) + b_size - {overlap} AS n_union",
    )


def _build_signature_index(
    docs: DataFrame,
    materializer: Materializer,
    words: int,
    percent: int,
    frequent_from: Sequence[int],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set digest, the distinct sets that could match (keyed by `node`), and their signatures."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("Need at least one word, and a percentage from 1 to 100")
    with workspace(docs.sparkSession) as temp_materializer:
        build_sets = partial(
            _build_ordered_sets,
            words=words,
            percent=percent,
            frequent_from=frequent_from,
        )
        doc_sets = temp_materializer(
            map_with_global_counts(
                docs,
                temp_materializer,
                lambda block: _build_shingle_sets(block, words)[0],
                _BYTES_PER_WORD,
                build_sets,
                _SETS_SCHEMA,
            )
        )
        distinct_sets = (
            doc_sets.filter("size(tokens) > 0")
            .drop(*DOC_KEY_COLUMNS)
            .dropDuplicates(_DIGEST_COLUMNS)
        )
        sets = materializer(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        members = materializer(
            doc_sets.select(*DOC_KEY_COLUMNS, "size", *_DIGEST_COLUMNS)
        )
    emit_signatures = partial(
        _emit_signatures, percent=percent, top_class=len(frequent_from) + 1
    )
    return (
        members,
        sets,
        materializer(sets.mapInArrow(emit_signatures, _SIGNATURES_SCHEMA)),
    )


def _assign_groups(
    docs: DataFrame, words: int, percent: int, frequent_from: Sequence[int], tile: int
) -> DataFrame:
    """Return each input row's key, its set `size`, and the key of the `first` document in its group."""
    with workspace(docs.sparkSession) as materializer:
        members, sets, index = _build_signature_index(
            docs, materializer, words, percent, frequent_from
        )
        leader_edges = _verify_pairs(
            _pair_with_leaders(index, materializer, percent), sets, percent
        )
        roots = find_connected_components(leader_edges.select("a", "b"), materializer)
        entries = materializer(
            index.join(roots, "node", "left").withColumn(
                "root", F.coalesce("root", "node")
            )
        )
        edges = materializer(
            _verify_pairs(
                _find_cross_group_pairs(entries, materializer, percent, tile),
                sets,
                percent,
            ).select("a", "b")
        )
        if not edges.isEmpty():
            roots = find_connected_components(edges.union(roots), materializer)

        groups = sets.join(roots, "node", "left").select(
            *_DIGEST_COLUMNS, F.coalesce("root", "node").alias("root")
        )
        assignments = materializer(
            members.join(materializer(groups), _DIGEST_COLUMNS, "left").withColumn(
                "first", F.struct(*DOC_KEY_COLUMNS)
            )
        )
        grouped = assignments.filter("root IS NOT NULL")
        singletons = assignments.filter("root IS NULL")
        representatives = materializer(
            grouped.groupBy("root").agg(F.min("first").alias("first"))
        )
        return materialize(
            grouped.drop("first")
            .join(representatives, "root")
            .unionByName(singletons)
            .select(*DOC_KEY_COLUMNS, "size", "first")
        )


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    frequent_from: Sequence[int] = (32, 16384),
    tile: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its group) for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by the set
    of 64-bit hashes of its shingles of `words` words; a shorter text is a single shingle. Documents
    match if their Jaccard similarity is at least `percent` percent, and groups are the connected
    components of the matches.

    Shingles that occur in at least `frequent_from[0]` documents are indexed in pairs, those above the
    next threshold in triples, and so on. Identical sets are indexed once. The first pass verifies
    each set against the leaders of its signatures, which connects a large cluster of near duplicates
    in linear time. The second pass verifies every candidate pair that still spans two groups, so the
    components are exact. Neither `frequent_from` nor `tile` affects the result.

    Null or blank texts have no shingles and no matches. A null `doc_id` sorts last. Repeated rows get
    the same result. Other columns are ignored. Empty input produces empty output.
    """
    return _assign_groups(docs, words, percent, frequent_from, tile).select(
        key_to_doc_id(F.col("doc")).alias("doc_id"),
        F.col("size").cast("long").alias("n_shingles"),
        key_to_doc_id(F.col("first.doc")).alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    frequent_from: Sequence[int] = (32, 16384),
    tile: int = 256,
) -> SimilarityJoinResult:
    """Return every similar pair underlying `near_duplicate_groups`, with overlap sizes for review.

    Documents with identical sets form one equivalence class, identified by its smallest `doc_id`, and
    are not paired with each other. `members` has one row per input row with `doc_id`, `n_shingles`,
    `class_id` and `n_links`, the number of other documents it matches. `pairs` has one row per pair
    of similar classes with `class_a` (the smaller id), `class_b`, `n_shared` and `n_union`. A cluster
    of n distinct near duplicates produces about n^2 / 2 pairs, so prefer `near_duplicate_groups`
    when only the groups are needed.

    A null or blank text forms its own class with no matches, and long texts are never truncated.
    A null `doc_id` sorts last. Repeated rows count as one document and get the same result. Other
    columns are ignored. Empty input produces empty output.
    """
    with workspace(docs.sparkSession) as materializer:
        members, sets, index = _build_signature_index(
            docs, materializer, words, percent, frequent_from
        )
        assignments = materializer(
            members.join(sets.select(*_DIGEST_COLUMNS, "node"), _DIGEST_COLUMNS, "left")
        )
        class_members = (
            assignments.filter("node IS NOT NULL")
            .select("node", *DOC_KEY_COLUMNS)
            .distinct()
        )
        classes = materializer(
            class_members.groupBy("node").agg(
                F.min("doc").alias("first"), F.count("*").alias("copies")
            )
        )

        candidates = _find_cross_group_pairs(
            index.withColumn("root", F.col("node")), materializer, percent, tile
        )
        edges = _verify_pairs(candidates, sets, percent)
        for side in "ab":
            edges = edges.join(
                classes.toDF(side, f"{side}_first", f"{side}_copies"), side
            )
        edges = materializer(edges)

        neighbor_counts = edges.selectExpr(
            "stack(2, a, b_copies, b, a_copies) AS (node, copies)"
        )
        counts_by_node = classes.unionByName(
            neighbor_counts, allowMissingColumns=True
        ).groupBy("node")
        degrees = materializer(
            counts_by_node.agg(
                F.min("first").alias("first"), (F.sum("copies") - 1).alias("n_links")
            )
        )
        member_stats = assignments.join(degrees, "node", "left").select(
            key_to_doc_id(F.col("doc")).alias("doc_id"),
            F.col("size").cast("long").alias("n_shingles"),
            key_to_doc_id(F.coalesce("first", "doc")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        pairs = edges.select(
            key_to_doc_id(F.least("a_first", "b_first")).alias("class_a"),
            key_to_doc_id(F.greatest("a_first", "b_first")).alias("class_b"),
            "n_shared",
            "n_union",
        )
        return SimilarityJoinResult(materialize(member_stats), materialize(pairs))


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    frequent_from: Sequence[int] = (32, 16384),
    tile: int = 256,
) -> DataFrame:
    """Keep the first document of each group from `near_duplicate_groups`, with all its columns.

    Among rows with the same `doc_id` and text, keep the one that sorts first when cast to a string.
    """
    groups = _assign_groups(docs, words, percent, frequent_from, tile)
    representatives = materialize(
        groups.filter(F.struct(*DOC_KEY_COLUMNS) == F.col("first"))
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
    ).hint("merge")
    keyed_rows = docs.select(F.struct("*").alias("row"), *document_key())
    deduplicated = keyed_rows.join(
        representatives.filter("count = 1"), DOC_KEY_COLUMNS, "left_semi"
    )
    if not representatives.filter("count > 1").isEmpty():
        tied_rows = keyed_rows.join(
            representatives.filter("count > 1"), DOC_KEY_COLUMNS, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy(*DOC_KEY_COLUMNS).agg(
                F.expr("min_by(row, string(row)) AS row")
            )
        )
    return deduplicated.select("row.*")
