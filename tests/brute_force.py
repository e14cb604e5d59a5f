"""What the operators compute, written with Python sets and no regard for speed."""

import heapq
import re
from collections import Counter, defaultdict
from itertools import count, groupby, permutations

import numpy as np


def link_sets(links) -> dict:
    sets = defaultdict(set)
    for site, target in links:
        sets[site].add(target)
    return dict(sets)


def referrers(links) -> dict:
    return link_sets((target, site) for site, target in links)


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second)


def scores(links) -> dict[tuple, float]:
    """The Jaccard index of every ordered pair of sites with a common target."""
    degree = Counter(site for site, _ in set(links))
    shared = Counter(
        pair for sites in referrers(links).values() for pair in permutations(sites, 2)
    )
    return {(a, b): n / (degree[a] + degree[b] - n) for (a, b), n in shared.items()}


def integer_value(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and abs(int(text)) < 10**38
        else None
    )


def id_key(text: str) -> tuple:
    return integer_value(text) is None, integer_value(text) or 0, text


def merged_by_text(ids) -> list[str]:
    """Integers and other ids, each in id order, always taking the textually smaller head."""
    ordered = sorted(ids, key=id_key)
    queues = (
        list(queue) for _, queue in groupby(ordered, lambda text: id_key(text)[0])
    )
    return list(heapq.merge(*queues))


def top(pair_scores: dict[tuple, float], k: int, break_ties=sorted) -> list[tuple]:
    by_site = defaultdict(lambda: defaultdict(list))
    for (site, other), score in pair_scores.items():
        by_site[site][score].append(other)
    result = []
    for site, tied in by_site.items():
        ordered = [
            (other, s)
            for s in sorted(tied, reverse=True)
            for other in break_ties(tied[s])
        ]
        result += [(site, *entry, rank) for rank, entry in enumerate(ordered[:k], 1)]
    return sorted(result)


def components(edges) -> dict:
    """The smallest id that each node is connected with."""
    root = {node: node for edge in edges for node in edge}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def core(links, min_targets: int, min_referrers: int) -> set:
    links = set(links)
    while True:
        out, into = Counter(a for a, _ in links), Counter(b for _, b in links)
        kept = {
            (a, b)
            for a, b in links
            if out[a] >= min_targets and into[b] >= min_referrers
        }
        if kept == links:
            return links
        links = kept


def simrank(links, decay: float) -> dict[tuple, float]:
    nodes = sorted({node for link in links for node in link})
    index = {node: position for position, node in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for site, targets in link_sets(links).items():
        step[index[site], [index[target] for target in targets]] = 1 / len(targets)
    similarity = np.eye(len(nodes))
    for _ in range(40):
        similarity = decay * step @ similarity @ step.T
        np.fill_diagonal(similarity, 1)
    return {
        (a, b): similarity[index[a], index[b]]
        for a, b in permutations(link_sets(links), 2)
    }


def spread_topics(recommendations: list[tuple], topics: dict) -> dict:
    """Each reached site's topic and the step that set it."""
    known = {site: (topic, 0) for site, topic in topics.items()}
    for step in count(1):
        heard = defaultdict(list)
        for site, other, _, _ in sorted(recommendations, key=lambda row: row[3]):
            if site not in known and other in known:
                heard[site].append(known[other][0])
        if not heard:
            return known
        known |= {
            site: (max(votes, key=votes.count), step) for site, votes in heard.items()
        }


def area_under_curve(positives, negatives) -> float:
    """The chance that a random positive scores above a random negative, ties counting half."""
    ordered = np.sort(negatives)
    below = sum(np.searchsorted(ordered, positives, side) for side in ("left", "right"))
    return below.mean() / 2 / len(ordered)
