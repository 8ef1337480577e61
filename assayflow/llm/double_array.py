"""A double-array trie (Aoe, 1989) with vectorized lookup from many start positions at once."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ROOT = 0
NO_ENTRY = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A byte trie in which byte `b` transitions from node `n` to `base[n] + b` if `check[base[n] + b] == n`."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: dict[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from non-empty keys and non-negative values, using first-fit allocation for child slots."""
        occupied, nodes = bytearray(b"\1" * 256 + b"\0" * 256), {}
        stack = [(ROOT, NO_ENTRY, 0, sorted(values))]
        while stack:
            node, parent, depth, keys = stack.pop()
            value = values[keys.pop(0)] if keys and len(keys[0]) == depth else NO_ENTRY
            branches = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            min_byte = min(branches, default=0)
            base = occupied.find(0) - min_byte
            while any(
                occupied[base + byte]
                for byte in branches
                if base + byte < len(occupied)
            ):
                base = occupied.find(0, base + min_byte + 1) - min_byte
            occupied += bytes(max(base + 512 - len(occupied), 0))
            for byte, child_keys in branches.items():
                occupied[base + byte] = 1
                stack.append((base + byte, node, depth + 1, child_keys))
            nodes[node] = (base, parent, value)

        arrays = np.full((3, len(occupied)), NO_ENTRY)
        arrays[:, list(nodes)] = np.array(list(nodes.values())).T
        return cls(*arrays)

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (matching starts, key length, values) for the keys that begin at `starts`, by increasing length.

        `data` must end with a sentinel byte that occurs in no key.
        """
        node, length = np.full(len(starts), ROOT), 0
        while len(starts):
            child = self.base[node] + data[starts + length]
            length = length + 1
            active = np.flatnonzero(self.check[child] == node)
            starts, node = starts[active], child[active]
            value = self.value[node]
            matched = np.flatnonzero(value != NO_ENTRY)
            yield starts[matched], length, value[matched]
