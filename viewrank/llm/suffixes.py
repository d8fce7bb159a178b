"""Deep-shallow sorting of byte strings that share long beginnings, as the suffixes of repeated text do."""

from __future__ import annotations

from collections.abc import Iterator

# Bytes that quicksort looks at together, and those it sorts by before tries take over.
WORD = 8
SHALLOW = 16

Item = tuple[bytes, object]


def shallow_groups(items: list[Item], depth: int = SHALLOW) -> Iterator[list[Item]]:
    """Multikey quicksort: groups of items in order, those of one group alike in their first ``depth`` bytes."""
    waiting = [(items, 0)]
    while waiting:
        part, at = waiting.pop()
        if len(part) < 2 or at >= depth:
            yield part
            continue
        pivot = part[len(part) // 2][0][at : at + WORD]
        less, same, more = [], [], []
        for item in part:
            word = item[0][at : at + WORD]
            (same if word == pivot else less if word < pivot else more).append(item)
        if more:
            waiting.append((more, at))
        waiting.append((same, at + WORD))
        if less:
            waiting.append((less, at))


def common_bytes(a: bytes, b: bytes) -> int:
    """How many bytes two strings of one length have in common at their start."""
    return len(a) - ((int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_length() + 7) // 8


def trie_runs(items: list[Item]) -> Iterator[list[Item]]:
    """Runs of equal strings in order, from a blind trie.

    A branch of the trie is ``(depth, children by the byte there)`` and a leaf is a list of equal items. A new string
    walks down by the branching bytes alone, is compared once with the leaf it meets, and branches off
    where the two part.
    """
    root: list | tuple = [items[0]]
    for item in items[1:]:
        string, node = item[0], root
        while isinstance(node, tuple):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        met = node[0][0]
        if met == string:
            node.append(item)
            continue
        shared = common_bytes(met, string)
        above, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][string[shared]] = [item]
            continue
        branch = (shared, {met[shared]: node, string[shared]: [item]})
        if above is None:
            root = branch
        else:
            above[1][string[above[0]]] = branch
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            yield node


def equal_runs(items: list[Item]) -> Iterator[list[Item]]:
    """``(string, label)`` items in order of their strings, all of one length, as runs of equal ones."""
    for group in shallow_groups(items):
        if len(group) > 1:
            yield from trie_runs(group)
        elif group:
            yield group
