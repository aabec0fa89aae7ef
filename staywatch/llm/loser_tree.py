"""K-way merge of sorted runs with a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = object()


def merge[Key](runs: Sequence[Iterable[Key]]) -> Iterator[tuple[Key, int]]:
    """Merge ascending runs, yielding (key, run index) pairs in ascending key order.

    Each internal node of the tournament tree stores the run that lost there, so replacing the
    winner takes one comparison per level on its path to the root. Only one key per run is held in
    memory. The merge is not stable: the order of equal keys is unspecified.
    """
    if not runs:
        return
    iterators = list(map(iter, runs))
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not _EXHAUSTED and (
            heads[j] is _EXHAUSTED or heads[i] < heads[j]
        )

    n_runs = len(iterators)
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner], winner
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = n_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
