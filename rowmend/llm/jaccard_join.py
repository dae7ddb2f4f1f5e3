"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

1. Sketch every document, and prune those that share too few blocks with the rest of the corpus to have a match.
2. Collapse the remaining documents into one node per distinct shingle set.
3. Apply prefix filtering: select each node's ``slack + 1`` rarest blocks, at least one of which any two similar
   nodes must share. A block's *pivot* is the smallest node that contains it, and the nodes that select blocks
   with the same pivot form that pivot's *neighbourhood*.
4. Partition neighbourhoods into tiles of bounded size. Each task filters a tile by Hamming distance, verifies
   candidate pairs against the shingle sets, and returns a spanning forest. Across tiles, only nodes that are
   not yet connected are compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.names import column, unique_column_name
from rowmend.llm.arrays import pack, unpack
from rowmend.llm.batches import iter_slices, sanitized_text, apply_text_udf
from rowmend.llm.components import connected_components
from rowmend.llm.parity_sketch import ShingleSets, JaccardThreshold
from rowmend.llm.repeats import (
    ROW_KEY,
    Occurrences,
    estimate_word_count,
    find_repeated_positions,
    row_key,
    join_by_row_key,
)
from rowmend.llm.scratch import SavedTable, ScratchSpace, save
from rowmend.operators.lookup import look_up

TILE_WEIGHT = 1_000_000
NODE_WEIGHT = 500
"""Base weight added to a node's shingle count. Limits a tile to about 2,000 nodes or 8 MB of shingles."""

MIN_PERCENT = 70
"""Minimum similarity threshold. Lower values need so many blocks that most are empty and pigeonhole pruning fails."""


def with_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` among a row and its transitive matches.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Text shorter than ``shingle_words`` words
    is a single shingle. Two rows match if the Jaccard similarity of their shingle sets reaches ``percent``, with
    shingles compared by 64-bit hash. Text that is null or has no words has no shingles and never matches.
    Ids may be duplicated or null; a component with only null ids gets a null ``component_id``.
    """
    groups = _find_duplicate_groups(docs, shingle_words, percent)

    def count_shingles(texts: pa.Array) -> list[np.ndarray]:
        return [ShingleSets.of(texts, shingle_words).sizes]

    group_col = unique_column_name(docs, "_group")
    joined = join_by_row_key(
        apply_text_udf(docs, "n_shingles long", lambda: count_shingles),
        groups.for_join(),
        group_col,
    )
    return joined.withColumn(
        "component_id", F.coalesce(column(group_col, "component_id"), "doc_id")
    ).drop(group_col)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate to one row per `with_near_duplicate_groups` component, keeping the smallest ``doc_id``.

    Exact duplicate rows are kept only once. Rows with no words never match, so they are all kept.
    """
    groups = _find_duplicate_groups(docs, shingle_words, percent)
    group_col = unique_column_name(docs, "_group")
    deduped = join_by_row_key(docs, groups.for_join(), group_col).filter(
        F.coalesce(column(group_col, "stays"), F.lit(True))
    )
    if groups.total:
        is_repeated = F.coalesce(column(group_col, "is_repeated"), F.lit(False))
        deduped = deduped.filter(~is_repeated).unionByName(
            deduped.filter(is_repeated).dropDuplicates([group_col])
        )
    return deduped.drop(group_col)


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, percent: int
) -> SavedTable:
    """Return the component id and deduplication flags for each candidate document, by row key.

    The table's ``total`` is the number of retained row keys that occur more than once.
    """
    if shingle_words < 1 or not MIN_PERCENT <= percent <= 100:
        raise ValueError(
            f"shingle_words must be positive, and percent between {MIN_PERCENT} and 100"
        )
    threshold = JaccardThreshold(percent)
    with ScratchSpace() as scratch:
        candidates = _find_candidates(
            docs.select("doc_id", "text"), shingle_words, threshold, scratch
        )
        by_digest = candidates.groupBy("digest")
        nodes = scratch.save(
            by_digest.agg(
                F.min("number").alias("node"), F.first("shingles").alias("shingles")
            )
        ).rows
        parents = _find_components(nodes.select("node", "shingles"), threshold, scratch)

        roots = _with_group(nodes.select("digest", "node"), parents)
        members = look_up(candidates.drop("shingles"), roots, ["digest"], "set").select(
            "*", "set.group"
        )
        canonical_row = F.min(
            F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *ROW_KEY)
        ).alias("first")
        assignments = (
            look_up(
                members,
                members.groupBy("group").agg(canonical_row),
                ["group"],
                "component",
            )
            .groupBy(*ROW_KEY)
            .agg(
                F.min("component.first.doc_id").alias("component_id"),
                F.expr(
                    "bool_or(row = component.first.row AND checksum = component.first.checksum) AS stays"
                ),
                F.expr("count(*) > 1 AS is_repeated"),
            )
        )
        return save(assignments, total=F.col("stays") & F.col("is_repeated"))


def _find_candidates(
    docs: DataFrame,
    shingle_words: int,
    threshold: JaccardThreshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return rows that share enough blocks to be possible near-duplicates, with their shingles and a unique number."""
    row_dtypes = {**ROW_KEY, "band": np.int32, "in_common": np.int32}

    def extract_occurrences(batch: pa.RecordBatch) -> Occurrences:
        blocks = threshold.blocks(ShingleSets.of(batch["text"], shingle_words))
        return {
            "route": blocks["key"],
            "fingerprint": blocks["key"].astype(np.uint32),
            **{name: blocks[name] for name in ("place", "band", "in_common")},
            **{name: batch[name].to_numpy()[blocks["owner"]] for name in ROW_KEY},
        }

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        return [pack(shingle_sets.hashes, shingle_sets.bounds)]

    estimated_blocks = estimate_word_count(docs) * threshold.blocks_per_shingle
    repeated_blocks = find_repeated_positions(
        docs.select(*row_key(), sanitized_text()),
        extract_occurrences,
        estimated_blocks,
        np.uint32,
        row_dtypes,
    )
    candidate_keys = scratch.save(
        repeated_blocks.filter("size(places) >= in_common").select(*ROW_KEY).distinct()
    )
    candidates = join_by_row_key(docs, candidate_keys.for_join(), "key").filter(
        "key IS NOT NULL"
    )
    with_shingles = apply_text_udf(
        candidates, "shingles binary", lambda: compute_shingles
    )
    digest = F.unhex(F.sha2("shingles", 256))
    row_id = F.monotonically_increasing_id()
    return scratch.save(
        with_shingles.select(
            "doc_id",
            "key.*",
            "shingles",
            digest.alias("digest"),
            row_id.alias("number"),
        )
    ).rows


def _find_components(
    nodes: DataFrame, threshold: JaccardThreshold, scratch: ScratchSpace
) -> DataFrame:
    """Return the `connected_components` of the graph formed by all similar node pairs."""
    members = scratch.save(_build_neighbourhoods(nodes, threshold)).rows
    neighbourhood_stats = members.groupBy("pivot").agg(
        F.count("*").alias("nodes"),
        _tile_count(F.sum("weight")).alias("tiles"),
        F.max(F.struct("typicality", "node"))["node"].alias("centre"),
    )
    members = look_up(members, neighbourhood_stats, ["pivot"], "all").filter(
        "all.nodes > 1"
    )
    members = scratch.save(
        members.select("pivot", "node", "weight", "all.tiles", "all.centre"),
        F.col("tiles") > 1,
    )
    parents = connected_components(
        _find_edges(_assign_initial_tiles(members.rows), nodes, threshold), scratch
    )
    if members.total:
        second_pass_tiles = _tiles_of_strays(
            _with_group(members.rows.filter("tiles > 1"), parents)
        )
        missed_edges = scratch.save(_find_edges(second_pass_tiles, nodes, threshold))
        if missed_edges.count:
            return connected_components(parents.unionByName(missed_edges.rows), scratch)
    return parents


def _build_neighbourhoods(nodes: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return ``(pivot, node)`` rows such that any two similar nodes share a pivot.

    Each row also has the node's ``weight`` and ``typicality``, the mean number of other nodes sharing each block.
    """

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["shingles"])
        ):
            shingle_sets = ShingleSets(*unpack(chunk["shingles"], np.uint64))
            blocks = threshold.blocks(shingle_sets)
            node_columns = [
                chunk["node"].to_numpy()[blocks["owner"]],
                shingle_sets.sizes[blocks["owner"]] + NODE_WEIGHT,
            ]
            columns = [
                *node_columns,
                blocks["band"],
                blocks["slack"],
                blocks["key"].view(np.int64),
            ]
            yield pa.record_batch(columns, ["node", "weight", "band", "slack", "key"])

    blocks = nodes.mapInArrow(
        explode_blocks, "node long, weight long, band int, slack int, key long"
    )
    shared_blocks = (
        blocks.groupBy("key")
        .agg(F.count("*").alias("nodes"), F.min("node").alias("pivot"))
        .filter("nodes > 1")
    )
    sketch_window = Window.partitionBy("node", "band")
    rarer_blocks_window = sketch_window.orderBy("nodes", "pivot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        look_up(blocks, shared_blocks, ["key"], "shared")
        .groupBy("node", "weight", "band", "slack", "shared.nodes", "shared.pivot")
        .agg(F.count("*").alias("blocks"))
        .withColumn("rarer_blocks", F.sum("blocks").over(rarer_blocks_window))
        .withColumn(
            "typicality",
            F.sum(F.expr("blocks * (nodes - 1)")).over(sketch_window)
            / F.sum("blocks").over(sketch_window),
        )
        .filter("pivot IS NOT NULL AND coalesce(rarer_blocks, 0) <= slack")
        .groupBy("pivot", "node", "weight")
        .agg(F.max("typicality").alias("typicality"))
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign nodes to tiles so that a dense cluster is connected in linear time, regardless of the tile count.

    Each node is hashed to two independently chosen tiles, so nodes with many matches end up connected. The node
    with the highest ``typicality`` is replicated to every tile, to catch variants that only match their original.
    """
    tile_ids = F.explode(
        F.array_distinct(F.array(_tile_id("tiles", seed=0), _tile_id("tiles", seed=1)))
    )
    centres = members.filter("tiles > 1 AND node = centre").withColumn(
        "tile", F.expr("explode(sequence(0, tiles - 1))")
    )
    tiled_nodes = members.withColumn("tile", tile_ids).unionByName(centres)
    return tiled_nodes.selectExpr("pivot", "node", "node AS group", "tile")


def _tiles_of_strays(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each node outside its neighbourhood's highest-weight group with all of its neighbours."""
    group_weights = members.groupBy("pivot", "group").agg(
        F.sum("weight").alias("weight")
    )
    largest_groups = group_weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "group"))["group"].alias("group"),
        _tile_count(F.sum("weight") - F.max("weight")).alias("stray_tiles"),
    )
    members = look_up(members, largest_groups, ["pivot"], "core").filter(
        "core.stray_tiles > 0"
    )
    all_nodes = members.withColumn("second", _tile_id("tiles"))
    all_nodes = all_nodes.withColumn(
        "first", F.expr("explode(sequence(0, core.stray_tiles - 1))")
    )
    non_core_nodes = members.filter("group != core.group").withColumn(
        "first", _tile_id("core.stray_tiles")
    )
    non_core_nodes = non_core_nodes.withColumn(
        "second", F.expr("explode(sequence(0, tiles - 1))")
    )
    return all_nodes.unionByName(non_core_nodes).selectExpr(
        "pivot", "node", "group", "first * tiles + second AS tile"
    )


def _find_edges(
    tiled_nodes: DataFrame, nodes: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return edges that connect all groups with similar nodes within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets(*unpack(tile["shingles"], np.uint64))
        edges = np.array(
            list(threshold.spanning_links(shingle_sets, tile["group"].to_numpy())),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "parent": edges[:, 1]})

    # Force a sort-merge join: near-duplicates compress so well that Spark would underestimate and broadcast them.
    with_shingles = look_up(tiled_nodes, nodes.hint("merge"), ["node"], "set").select(
        "pivot", "tile", "group", "set.shingles"
    )
    return with_shingles.groupBy("pivot", "tile").applyInArrow(
        find_tile_edges, "node long, parent long"
    )


def _with_group(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    joined = look_up(nodes, parents, ["node"], "found")
    return joined.withColumn("group", F.coalesce("found.parent", "node")).drop("found")


def _tile_count(weight: Column) -> Column:
    return F.ceil(weight / TILE_WEIGHT)


def _tile_id(tile_count_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col(tile_count_col))
