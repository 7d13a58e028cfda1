"""Hierarchical navigable small-world graphs over unit vectors, as flat neighbour arrays.

Nodes are numbered from the highest level down, so layer ``i`` holds the nodes below
``len(layers[i])`` and is one array with a row of neighbours per node; -1 marks a free place.
All steps work on many nodes or queries at once.
"""

from __future__ import annotations

import numpy as np

#: Neighbours per node, places searched while linking, and nodes linked at a time.
LINKS, BREADTH, BATCH = 16, 48, 512


def best(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``breadth`` nodes found nearest to each query by walking one layer, nearest first."""
    n = len(queries)
    rows = np.arange(n)[:, None]
    nodes = np.full((n, breadth), -1)
    nearness = np.full((n, breadth), -np.inf, np.float32)
    nodes[:, :entries.shape[1]] = entries
    nearness[:, :entries.shape[1]] = np.einsum("qed,qd->qe", vectors[entries], queries)
    seen = np.zeros((n, len(links) + 1), bool)  # the last place stands for free places
    seen[rows, entries], seen[:, -1] = True, True
    walked = nodes < 0
    while True:
        waiting = np.where(walked, -np.inf, nearness)
        ahead = np.argsort(-waiting, axis=1)[:, :2]
        busy = np.flatnonzero(np.isfinite(waiting[np.arange(n), ahead[:, 0]]))
        if not len(busy):
            break
        at = busy[:, None]
        ahead = ahead[busy]
        open_place = np.isfinite(waiting[at, ahead])
        walked[at, ahead] = True
        around = np.where(open_place[:, :, None], links[nodes[at, ahead]], -1).reshape(len(busy), -1)
        around.sort(axis=1)
        fresh = ~seen[at, around]
        fresh[:, 1:] &= around[:, 1:] != around[:, :-1]
        seen[at, around] = True
        near = np.where(fresh, np.einsum("qed,qd->qe", vectors[around], queries[busy]), -np.inf)
        all_nodes = np.concatenate([nodes[busy], around], axis=1)
        all_near = np.concatenate([nearness[busy], near], axis=1)
        all_walked = np.concatenate([walked[busy], ~fresh], axis=1)
        keep = np.argsort(-all_near, axis=1, kind="stable")[:, :breadth]
        r = np.arange(len(busy))[:, None]
        nodes[busy], nearness[busy], walked[busy] = all_nodes[r, keep], all_near[r, keep], all_walked[r, keep]
    order = np.argsort(-nearness, axis=1, kind="stable")
    nearness = nearness[rows, order]
    return np.where(np.isfinite(nearness), nodes[rows, order], -1), nearness


def spread(vectors: np.ndarray, nodes: np.ndarray, nearness: np.ndarray, links: int) -> np.ndarray:
    """Choose up to ``links`` neighbours from candidates, nearest first, that are not nearer to each other.

    Places left over go to the nearest of the rest.
    """
    own = vectors[nodes]
    among = np.einsum("nid,njd->nij", own, own, optimize=True)
    taken = np.zeros(nodes.shape, bool)
    for i in range(nodes.shape[1]):
        crowded = (np.where(taken, among[:, i], -np.inf) > nearness[:, i, None]).any(axis=1)
        taken[:, i] = (nodes[:, i] >= 0) & ~crowded & (taken.sum(axis=1) < links)
    order = np.argsort(np.where(nodes < 0, 2, ~taken), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(nodes, order, axis=1)


def link_back(vectors: np.ndarray, links: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
    """Add each source to its target's neighbours, choosing anew where they are too many."""
    near = np.einsum("ed,ed->e", vectors[sources], vectors[targets])
    order = np.lexsort((-near, targets))
    sources, targets = sources[order], targets[order]
    heads = np.flatnonzero(np.r_[True, targets[1:] != targets[:-1]])
    turn = np.arange(len(targets)) - np.repeat(heads, np.diff(np.r_[heads, len(targets)]))
    some = turn < links.shape[1]
    nodes = targets[heads]
    wide = np.full((len(nodes), 2 * links.shape[1]), -1)
    wide[:, :links.shape[1]] = links[nodes]
    place = np.searchsorted(nodes, targets[some])
    wide[place, links.shape[1] + turn[some]] = sources[some]
    nearness = np.where(wide >= 0, np.einsum("ned,nd->ne", vectors[wide], vectors[nodes]), -np.inf)
    order = np.argsort(-nearness, axis=1, kind="stable")
    links[nodes] = spread(vectors, np.take_along_axis(wide, order, axis=1), np.take_along_axis(nearness, order, axis=1), links.shape[1])


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Entry nodes for the layer below ``layers``, the nearest found on the way down."""
    entries = np.zeros((len(queries), 1), int)
    for links in reversed(layers):
        entries = best(vectors, links, queries, entries, 4)[0][:, :1]
    return entries


def build(vectors: np.ndarray, seed: int = 7) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order in which nodes are numbered, and the layers from the lowest up."""
    n = len(vectors)
    levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
    order = np.argsort(-levels, kind="stable")
    vectors, levels = vectors[order], levels[order]
    upper: list[np.ndarray] = []  # finished layers, highest last
    for level in range(levels[0], -1, -1):
        size = int((levels >= level).sum())
        links = np.full((size, LINKS * (1 if level else 2)), -1)
        done = 1
        while done < size:
            new = np.arange(done, min(size, done + min(done, BATCH)))
            entries = descend(vectors, upper, vectors[new])
            entries = np.where(entries < done, entries, 0)  # the layer may not hold them yet
            found, near = best(vectors, links[:done], vectors[new], entries, BREADTH)
            beside = vectors[new] @ vectors[new].T  # the batch's own nodes are candidates too
            np.fill_diagonal(beside, -np.inf)
            closest = np.argsort(-beside, axis=1)[:, :LINKS]
            closest = closest[:, :max(0, len(new) - 1)]
            nodes = np.concatenate([found, new[closest]], axis=1)
            near = np.concatenate([near, np.take_along_axis(beside, closest, axis=1)], axis=1)
            by = np.argsort(-near, axis=1, kind="stable")[:, :BREADTH]
            chosen = spread(vectors, np.take_along_axis(nodes, by, axis=1), np.take_along_axis(near, by, axis=1), LINKS)
            links[new, :chosen.shape[1]] = chosen
            each, place = np.nonzero(chosen >= 0)
            link_back(vectors, links, new[each], chosen[each, place])
            done = new[-1] + 1
        upper.insert(0, links)
    return order, upper


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, count: int, breadth: int = 96) -> np.ndarray:
    """The ``count`` nodes found nearest to each query; -1 where there are fewer."""
    entries = descend(vectors, layers[1:], queries)
    return best(vectors, layers[0], queries, entries, max(breadth, count))[0][:, :count]
