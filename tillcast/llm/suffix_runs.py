"""Front coding for sorted runs of byte strings, and a k-way merge using a loser tree."""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = -1


def common_prefix_length(first: bytes, second: bytes, start: int = 0) -> int:
    """Return the longest common prefix (LCP) length, assuming the first ``start`` bytes match."""
    end = min(len(first), len(second))
    difference = int.from_bytes(first[start:end]) ^ int.from_bytes(second[start:end])
    return end - (difference.bit_length() + 7) // 8


def front_code(strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Encode each string as its LCP length with the previous string and its remaining bytes."""
    previous = b""
    for string in strings:
        lcp = common_prefix_length(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> Iterator[tuple[int, int]]:
    """Merge sorted front-coded runs in ascending order.

    Yields, for each string, its run index and its LCP length with the previous string.

    Each tree node stores the LCP of its loser and winner, and front coding gives the LCP of the
    last emitted string and its successor in the same run. Of two candidates, the one with the
    longer LCP with the last emitted string sorts first. Bytes are therefore compared only on a
    tie, and only past the common prefix.
    """
    n_runs = len(runs)
    heads = [b""] * n_runs
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [0] * n_runs

    def advance(run: int) -> tuple[int, int]:
        """Propagate the run's next string up the tree and return the winner at the root."""
        lcp, tail = next(runs[run], (_EXHAUSTED, b""))
        heads[run] = heads[run][:lcp] + tail
        node = (n_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node] = run, lcp
                run, lcp = other_run, other_lcp
            elif other_lcp == lcp != _EXHAUSTED:
                head, other_head = heads[run], heads[other_run]
                loser_lcps[node] = mismatch = common_prefix_length(
                    head, other_head, lcp
                )
                if other_head[mismatch : mismatch + 1] < head[mismatch : mismatch + 1]:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner = (0, _EXHAUSTED)
    for run in range(n_runs):
        winner = advance(run)
    while winner[1] != _EXHAUSTED:
        yield winner
        winner = advance(winner[0])
