"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Pairs are found by traversing signature trees (see ``signature_tree``). A single tree over the whole
corpus would not fit in a task, and its upper bitmaps would be saturated. The corpus is therefore
first split into candidate groups such that any two similar sets have a group in common:

1. Shingles are ordered by corpus frequency. Similar sets share a shingle in their prefix of rarest
   shingles (Bayardo et al., 2007), so a set whose prefix shingles occur nowhere else is pruned.
2. Identical sets are deduplicated before any shuffle.
3. Each prefix shingle is labelled with the first document that has it in its prefix. A set joins
   the group of each of its labels, usually one or two. A pair belongs to its lowest shared label.
4. A large group is split into tiles of bounded size, each with a tree. A task joins one tree with
   itself or another, and emits link counts and a spanning forest, never the pairs.
5. Every tile is first joined with tile 0 only. That connects nearly all of a large cluster of near
   duplicates, whose members then only need comparing with the sets outside it, not with each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, first, lit

from staywatch.llm.components import connected_components, merge_components
from staywatch.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    pack,
    concat_ranges,
    row_sums,
    is_run_start,
)
from staywatch.llm.segments import Corpus, Segment
from staywatch.llm.signature_tree import (
    TreeLevel,
    build_bitmaps,
    leaf_order,
    find_similar_pairs,
)
from staywatch.llm.words import (
    fingerprints,
    lower_ascii,
    mix64,
    split_words,
    window_fingerprints,
)
from staywatch.operators.joins import disable_broadcast, lookup_join
from staywatch.sources.workspace import short_lived_tables, staged_and_freed

# A set's weight is its shingle count plus this overhead, keeping two tiles' bitmaps below 20 MB.
SET_WEIGHT = 256
TILE_WEIGHT = 2**18

_SHINGLE_SET_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, n_rarest long, shingles array<long>"
)
_LINK_SCHEMA = "digest binary, first_id long, root long, n_links long"


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct
    n-grams of ``words`` words, or a single shingle of all its words if it has fewer; shingles are
    compared by 64-bit hash. Returns, for each row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the minimum id in its connected component.

    ``count_links`` adds ``n_links``, the number of other rows that a row is linked to. Exact
    duplicates are counted at no extra cost, but every link between distinct sets must be evaluated.

    A text that is null or has no words has no shingles or links; long texts are not truncated. A
    row with a null id has no links and a null component. Rows that share an id each get a result,
    in the same component; duplicate rows are linked to each other. Other columns are ignored, and
    empty input gives empty output. ``tile_weight`` only affects how the work is partitioned.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and percent must be from 1 to 100"
        )
    tile_join = _TileJoin(words, percent)
    with short_lived_tables(docs.sparkSession) as stage:
        corpus = Corpus.of(docs, stage)
        sets = stage(
            corpus.map(
                tile_join.sets,
                _SHINGLE_SET_SCHEMA,
                corpus.frequency_classes(tile_join.counted_shingles),
            )
        )
        distinct = stage(_deduplicate_sets(sets.filter("digest IS NOT NULL")))
        members = stage(
            _assign_tiles(
                _explode_labels(distinct).withColumn("settled", lit(False)), tile_weight
            )
        )

        def join_tile_pairs(tiled: DataFrame, partners: str) -> DataFrame:
            pairs = _tile_pairs(tiled, partners, distinct).groupBy(
                "label", "left", "right"
            )
            return pairs.applyInArrow(lambda tiles: tile_join.walk(tiles), _LINK_SCHEMA)

        links = stage(
            join_tile_pairs(
                members, "n_tiles" if count_links else "IF(tile = 0, n_tiles, 1)"
            )
        )
        duplicate_links = distinct.selectExpr(
            "digest", "first_id", "copies - 1 AS n_links"
        )
        link_counts = duplicate_links.unionByName(links.drop("root")).groupBy(
            "digest", "first_id"
        )
        link_counts = (
            link_counts.agg(F.sum("n_links").alias("n_links"))
            if count_links
            else duplicate_links
        )
        rows = lookup_join(
            sets.select("doc_id", "n_shingles", "digest"),
            disable_broadcast(link_counts),
            ["digest"],
        )
        edges = links.select("first_id", "root").union(
            rows.select("doc_id", "first_id")
        )
        roots = connected_components(edges, stage)
        if not count_links and (pending := members.filter("tile > 0")).count():
            tiled = _assign_tiles(stage(_mark_settled(pending, roots)), tile_weight)
            extra_edges = join_tile_pairs(tiled, "IF(settled, n_open, n_tiles)").select(
                "first_id", "root"
            )
            roots = connected_components(roots.union(extra_edges), stage)

        columns = ["doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"]
        columns += ["coalesce(n_links, 0) AS n_links"] if count_links else []
        rows = lookup_join(
            rows, disable_broadcast(roots.toDF("doc_id", "root")), ["doc_id"]
        )
        return staged_and_freed(rows.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` component, with all its columns.

    Ties on that id are broken by ascending text. All rows with a null id are kept.
    """
    components = jaccard_join(docs, words, percent)
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    rows = docs.selectExpr("BIGINT(doc_id) AS doc_id", "struct(*) AS whole")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("whole.text"))
    deduplicated = (
        rows.join(disable_broadcast(canonical_ids), "doc_id", "semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("whole.*").union(docs.filter("doc_id IS NULL"))


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    first_values = (
        first(name).alias(name) for name in ("n_shingles", "n_rarest", "shingles")
    )
    aggregates = expr("min(doc_id) AS first_id"), expr("count(*) AS copies")
    return sets.groupBy("digest").agg(*aggregates, *first_values)


def _explode_labels(distinct: DataFrame) -> DataFrame:
    """Return one row per set and ``label``, with an array of the set's lower labels."""
    prefix_shingles = distinct.selectExpr(
        "digest",
        "first_id",
        f"size(shingles) + {SET_WEIGHT} AS weight",
        "explode(slice(shingles, 1, INT(n_rarest))) AS shingle",
    )
    aggregates = F.min("first_id").alias("label"), count("*").alias("holders")
    labels = (
        prefix_shingles.groupBy("shingle")
        .agg(*aggregates)
        .filter("holders > 1")
        .drop("holders")
    )
    labelled = lookup_join(
        prefix_shingles, disable_broadcast(labels), ["shingle"], "inner"
    )
    return (
        labelled.groupBy("digest", "first_id", "weight")
        .agg(expr("sort_array(collect_set(label)) AS labels"))
        .selectExpr("*", "posexplode(labels) AS (place, label)")
        .selectExpr(
            "* EXCEPT (labels, place)", "slice(labels, 1, place) AS lesser_labels"
        )
    )


def _mark_settled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Flag members of each candidate group's largest component, by weight, as ``settled``."""
    with_roots = lookup_join(
        members, disable_broadcast(roots.toDF("first_id", "root")), ["first_id"]
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "first_id"))
    largest_components = (
        with_roots.groupBy("label", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("label")
        .agg(expr("max(struct(weight, root)).root AS heaviest"))
    )
    return lookup_join(
        with_roots, disable_broadcast(largest_components), ["label"]
    ).selectExpr(
        "digest", "weight", "label", "lesser_labels", "root = heaviest AS settled"
    )


def _assign_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Hash-partition each group into ``n_tiles`` tiles; the first ``n_open`` are unsettled."""
    open_tiles, settled_tiles = (
        f"ceil(sum(IF(settled = {is_settled}, weight, 0)) / {tile_weight})"
        for is_settled in (False, True)
    )
    tile_counts = members.groupBy("label").agg(
        expr(f"{open_tiles} AS n_open"),
        expr(f"{open_tiles} + {settled_tiles} AS n_tiles"),
    )
    tile_expr = "IF(settled, n_open, 0) + pmod(xxhash64(digest), IF(settled, n_tiles - n_open, n_open))"
    return lookup_join(members, disable_broadcast(tile_counts), ["label"]).withColumn(
        "tile", expr(tile_expr)
    )


def _tile_pairs(tiled: DataFrame, partners: str, distinct: DataFrame) -> DataFrame:
    """Replicate each member's set to pair its tile with each of the first ``partners`` tiles."""
    members = tiled.selectExpr(
        "digest", "label", "lesser_labels", "tile", f"{partners} AS partners"
    )
    return (
        members.filter("partners > 0")
        .join(disable_broadcast(distinct.drop("n_rarest")), "digest")
        .selectExpr("*", "explode(sequence(0L, partners - 1)) AS other")
        .selectExpr("*", "least(tile, other) AS left", "greatest(tile, other) AS right")
        .drop("partners", "other")
    )


@dataclass(frozen=True)
class _TileJoin:
    words: int
    percent: int

    def _shingles(self, segment: Segment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a segment's distinct shingles and its distinct (row, shingle rank) pairs."""
        data = lower_ascii(segment.data)
        word_spans = split_words(data, segment.bounds)
        n_words = np.diff(word_spans.bounds)
        rows = np.arange(len(n_words))
        # Zero padding stops shingles from spanning texts and completes a short text's only shingle.
        offsets = word_spans.bounds[:-1] + rows * self.words
        padded = np.zeros(len(word_spans.starts) + len(rows) * self.words, np.uint64)
        padded[concat_ranges(offsets, n_words)] = fingerprints(
            data, word_spans.starts, word_spans.lengths
        )
        counts = np.maximum(n_words - self.words + 1, np.minimum(n_words, 1))
        hashes = window_fingerprints(padded, self.words)[concat_ranges(offsets, counts)]
        shingles, ranks = np.unique(hashes, return_inverse=True)
        pairs = np.sort(np.repeat(rows << 32, counts) | ranks)
        pairs = pairs[is_run_start(pairs)]
        return shingles, pairs >> 32, pairs & (2**32 - 1)

    def counted_shingles(self, segment: Segment) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, ranks = self._shingles(segment)
        return shingles, np.bincount(ranks, minlength=len(shingles))

    def sets(self, segment: Segment) -> pa.RecordBatch:
        """Build each document's set. Join candidates get a digest and their shared shingles."""
        shingles, rows, ranks = self._shingles(segment)
        freq_classes = segment.answers[0][ranks]
        sizes = np.bincount(rows, minlength=len(segment.doc_ids))
        n_unique = row_sums(freq_classes == 0, lengths_to_bounds(sizes))
        n_rarest = sizes - (self.percent * sizes + 99) // 100 + 1 - n_unique
        has_id = segment.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        is_candidate = (n_rarest > 0) & (sizes > 0) & has_id

        candidate_mask = is_candidate[rows]
        rows = rows[candidate_mask]
        ranks = ranks[candidate_mask]
        freq_classes = freq_classes[candidate_mask].astype(np.int64)
        hashes = shingles[ranks]
        bounds = lengths_to_bounds(sizes * is_candidate)
        hash_sums = [
            row_sums(values, bounds, np.uint64) for values in (hashes, mix64(hashes))
        ]
        digests = pack(np.column_stack(hash_sums), np.arange(len(sizes) + 1))
        rarest_first = np.sort(
            (rows << 38 | freq_classes << 32 | ranks)[freq_classes > 0]
        ) & (2**32 - 1)
        return pa.record_batch(
            {
                "doc_id": segment.doc_ids,
                "n_shingles": sizes,
                "digest": digests.take(
                    pa.array(np.arange(len(sizes)), mask=~is_candidate)
                ),
                "n_rarest": n_rarest,
                "shingles": to_list_array(
                    shingles[rarest_first].view(np.int64),
                    lengths_to_bounds((sizes - n_unique) * is_candidate),
                ),
            }
        )

    def walk(self, sets: pa.Table) -> pa.Table:
        """Join a pair of tiles, returning each linked set's link count and local component root."""
        left_tile = sets["left"][0].as_py()
        right_tile = sets["right"][0].as_py()
        sizes, tiles, copies, ids = (
            sets[name].to_numpy()
            for name in ("n_shingles", "tile", "copies", "first_id")
        )
        leaves = TreeLevel(
            _lists_to_bitmaps(sets["shingles"]),
            _lists_to_bitmaps(sets["lesser_labels"]),
            sizes,
            sizes,
        )
        order = leaf_order(leaves)
        left = order[tiles[order] == left_tile]
        right = order[tiles[order] == right_tile]
        right_leaves = None if left_tile == right_tile else leaves.take(right)

        n_links = np.zeros(len(sets), np.int64)
        roots = np.arange(len(sets))
        for a, b in find_similar_pairs(leaves.take(left), right_leaves, self.percent):
            a, b = left[a], right[b]
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            roots = merge_components(roots, a, b)
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        link_columns = {"first_id": ids, "root": min_ids[roots], "n_links": n_links}
        return pa.table({"digest": sets["digest"], **link_columns}).filter(n_links > 0)


def _lists_to_bitmaps(lists: pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks()
    return build_bitmaps(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()))
