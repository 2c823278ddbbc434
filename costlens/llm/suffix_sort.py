"""Deep-shallow sorting of strings, and what it tells about parts that they share."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

#: Bytes compared at once, and depth up to which quicksort goes before a blind trie takes over.
STEP, SHALLOW = 8, 32


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix; ``known`` bytes are known to be equal."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def deep_shallow_sort(strings: Sequence[bytes]) -> list[int]:
    """The indices of ``strings`` in sorted order.

    Multikey quicksort splits by a few bytes at a time.  Groups that are still together at the
    shallow depth have long common prefixes, which quicksort would read again and again; a
    blind trie orders them, which compares a string with just one other to place it.
    """
    out: list[int] = []
    work = [(list(range(len(strings))), 0)]
    while work:
        group, depth = work.pop()
        if len(group) < 2:
            out += group
        elif depth >= SHALLOW:
            out += _by_trie(strings, group, depth)
        else:
            key = {i: strings[i][depth : depth + STEP] for i in group}
            pivot = sorted(key[i] for i in group[:: len(group) // 3 + 1])[len(group[:: len(group) // 3 + 1]) // 2]
            less, more = [i for i in group if key[i] < pivot], [i for i in group if key[i] > pivot]
            same = [i for i in group if key[i] == pivot]
            # A string that ends within these bytes has nothing left to compare.
            work += [(more, depth), (same, depth + STEP if len(pivot) == STEP else SHALLOW), (less, depth)]
    return out


def _by_trie(strings: Sequence[bytes], group: list[int], depth: int) -> list[int]:
    """Order by a trie whose nodes are (depth, children by next byte); a leaf lists equal strings."""
    root: list | tuple = [group[0]]
    for i in group[1:]:
        text, node = strings[i], root
        while isinstance(node, tuple):  # blindly: bytes between branches are not looked at
            node = node[1].get(text[node[0] : node[0] + 1]) or next(iter(node[1].values()))
        other = strings[node[0]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node.append(i)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = node, node[1][text[node[0] : node[0] + 1]]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][text[shared : shared + 1]] = [i]
            continue
        branch = (shared, {other[shared : shared + 1]: node, text[shared : shared + 1]: [i]})
        if above is None:
            root = branch
        else:
            above[1][text[above[0] : above[0] + 1]] = branch
    out, work = [], [root]
    while work:
        node = work.pop()
        if isinstance(node, tuple):
            work += [child for _, child in sorted(node[1].items(), reverse=True)]
        else:
            out += node
    return out


def shared_parts(lefts: Sequence[bytes], rights: Sequence[bytes], least: int) -> list[list[tuple[int, int]]]:
    """Where texts share ``least`` bytes or more around a common point.

    Text ``i`` reads ``lefts[i]`` backwards from the point and ``rights[i]`` onwards.  The result has
    for each text pairs (left, right): so many bytes on both sides also stand in another text.
    Pairs that lie within another pair of the same text may be missing.

    Both sides are sorted.  Neighbours in the order of the right sides are merged by falling common
    prefix; in a merged set, a text's nearest neighbours by left side share most of it.
    """
    n, out = len(rights), [[] for _ in rights]
    order = deep_shallow_sort(rights)
    rank, by_left = [0] * n, deep_shallow_sort(lefts)
    for place, i in enumerate(by_left):
        rank[i] = place
    shared = [common_prefix(rights[a], rights[b]) for a, b in zip(order, order[1:], strict=False)]
    sets, owner = [[rank[i]] for i in order], list(range(n))

    def root(x: int) -> int:
        while owner[x] != x:
            owner[x] = owner[owner[x]]
            x = owner[x]
        return x

    for k in sorted(range(n - 1), key=lambda k: -shared[k]):
        small, large = sorted((root(k), root(k + 1)), key=lambda x: len(sets[x]))
        owner[small], members = large, sets[large]
        for place in sets[small]:
            at = bisect_left(members, place)
            for near in members[max(0, at - 1) : at + 1]:
                a, b = by_left[place], by_left[near]
                left = common_prefix(lefts[a], lefts[b])
                if left + shared[k] >= least:
                    out[a].append((left, shared[k]))
                    out[b].append((left, shared[k]))
            members.insert(at, place)
        sets[small] = []
    return out
