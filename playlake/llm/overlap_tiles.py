"""Set overlap counting within a tile: the sets of two size-bounded blocks that share a signature."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from playlake.llm.words import RaggedArray

LINKS_SCHEMA = "source long, target long, n_shared long, n_union long"
FOREST_SCHEMA = "source long, target long"


def all_links(tile: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Yield each pair with at least ``percent`` Jaccard similarity once, as an edge from smaller to larger node."""
    nodes = tile["node"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    for row, matches, overlaps in _find_tile_matches(tile, percent):
        endpoints = {
            "source": np.minimum(nodes[row], nodes[matches]),
            "target": np.maximum(nodes[row], nodes[matches]),
        }
        yield pa.record_batch(
            {
                **endpoints,
                "n_shared": overlaps,
                "n_union": sizes[row] + sizes[matches] - overlaps,
            }
        )


def spanning_links(tile: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per set, to the smallest node of its connected component under ``all_links``."""
    nodes = tile["node"].to_numpy()
    roots = nodes.copy()
    for row, matches, _ in _find_tile_matches(tile, percent):
        roots_to_merge = np.unique(np.append(roots[matches], roots[row]))
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    if (is_non_root := roots != nodes).any():
        yield pa.record_batch(
            {"source": nodes[is_non_root], "target": roots[is_non_root]}
        )


def _find_tile_matches(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each ``probing`` row that has matches, with its matching ``indexed`` rows and their overlap counts.

    Builds an inverted index over the indexed sets, with one posting list per shingle. A probing set scans
    the posting lists of its shingles, and the number of hits on a set is their exact intersection size.
    """
    shingle_sets = RaggedArray.from_arrow(tile["shingles"].combine_chunks())
    sizes = tile["n_shingles"].to_numpy()
    is_probing = tile["probing"].to_numpy()
    is_indexed = tile["indexed"].to_numpy()
    row_indices = shingle_sets.owners()
    offsets = shingle_sets.offsets()
    _, shingle_ids = np.unique(shingle_sets.values, return_inverse=True)
    indexed_positions = np.flatnonzero(is_indexed[row_indices])
    postings = row_indices[
        indexed_positions[np.argsort(shingle_ids[indexed_positions])]
    ]
    posting_lengths = np.bincount(
        shingle_ids[indexed_positions], minlength=len(shingle_ids)
    )
    posting_ends = np.cumsum(posting_lengths)

    for row in np.flatnonzero(is_probing).tolist():
        probe_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        cumulative_lengths = np.cumsum(posting_lengths[probe_shingles])
        posting_indices = np.repeat(
            posting_ends[probe_shingles] - cumulative_lengths,
            posting_lengths[probe_shingles],
        ) + np.arange(cumulative_lengths[-1])
        overlaps = np.bincount(postings[posting_indices], minlength=len(sizes))
        if is_indexed[row]:
            overlaps[: row + 1] = 0
        matches = np.flatnonzero(
            100 * overlaps >= percent * (sizes[row] + sizes - overlaps)
        )
        if len(matches):
            yield row, matches, overlaps[matches]
