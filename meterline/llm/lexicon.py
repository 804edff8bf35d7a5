"""A word list with id outputs as a minimal acyclic automaton in one flat file.

Words that share an ending share the states for it, so hundreds of thousands of words take
a few megabytes. Every transition carries the number of words that sort before those behind
it; their sum along a word's path is the word's place in the list, under which its ids are
stored. The file is mapped into memory, so all processes of a machine read one copy.
"""

from __future__ import annotations

import mmap
from array import array


def build(words: dict[bytes, list[int]]) -> bytes:
    """The automaton of ``words`` and their ids, as the bytes of its file."""
    labels, targets, skipped, first, final = bytearray(), array("I"), array("I"), array("I"), bytearray()
    known: dict[tuple, int] = {}
    sizes: list[int] = []

    def close(ends: bool, edges: list[tuple[int, int]]) -> int:
        """The state with these transitions; an equal one that exists already is used again."""
        key = (ends, *edges)
        if key not in known:
            known[key] = len(first)
            first.append(len(labels))
            final.append(ends)
            n = int(ends)
            for label, target in edges:
                labels.append(label)
                targets.append(target)
                skipped.append(n)
                n += sizes[target]
            sizes.append(n)
        return known[key]

    # The open path of the last word: for each depth [is a word, transitions, open label].
    path: list[list] = [[False, [], None]]
    last = b""
    ids, id_ends = array("I"), array("I", [0])

    def shorten(depth: int) -> None:
        while len(path) > depth + 1:
            ends, edges, _ = path.pop()
            path[-1][1].append((path[-1][2], close(ends, edges)))

    for word in sorted(words):
        same = 0
        while same < min(len(last), len(word)) and last[same] == word[same]:
            same += 1
        shorten(same)
        for label in word[same:]:
            path[-1][2] = label
            path.append([False, [], None])
        path[-1][0] = True
        last = word
        ids.extend(words[word])
        id_ends.append(len(ids))
    shorten(0)
    root = close(path[0][0], path[0][1])
    first.append(len(labels))
    parts = [targets, skipped, first, ids, id_ends, labels, final]
    head = array("I", [root, *[len(p) for p in parts]])
    return b"".join(p.tobytes() if isinstance(p, array) else bytes(p) for p in [head, *parts])


class Lexicon:
    """Lookups in a mapped file made by :func:`build`."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self.data)
        self.root, *sizes = view[:32].cast("I").tolist()
        at, parts = 32, []
        for k, size in enumerate(sizes):
            width = 4 if k < 5 else 1
            parts.append((at, at + width * size))
            at += width * size
        self.targets, self.skipped, self.first, self.ids, self.id_ends = (
            view[a:b].cast("I") for a, b in parts[:5])
        self.labels, self.final = parts[5][0], parts[6][0]

    def get(self, word: bytes) -> list[int] | None:
        """The ids of ``word``, or None if the list lacks it."""
        state, place, find, labels = self.root, 0, self.data.find, self.labels
        for k in range(len(word)):
            at = find(word[k:k + 1], labels + self.first[state], labels + self.first[state + 1])
            if at < 0:
                return None
            place += self.skipped[at - labels]
            state = self.targets[at - labels]
        if not self.data[self.final + state]:
            return None
        return self.ids[self.id_ends[place]:self.id_ends[place + 1]].tolist()
