"""A minimal acyclic transducer that maps each term of a sorted vocabulary to its place in it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: Ends every term. It sorts before all bytes of terms, so a term comes before its extensions.
END = 0x20


@dataclass
class TermTransducer:
    """Edges in ascending order of (state, byte); a term's place is the sum of ``skips`` on its path.

    ``keys`` holds state << 8 | byte, and one closing entry that nothing equals. ``root`` is
    the first state, and 0 the state that is reached by a whole term with its ``END``.
    """

    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    root: int

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> TermTransducer:
        """From distinct terms in ascending order, none of which holds a byte up to ``END``.

        States are closed as soon as no later term can pass through them, and a closed state
        with the same edges as an earlier one is replaced by it. So what is held in memory
        is the minimal transducer and one path.
        """
        states: dict[tuple, int] = {(): 0}
        sizes = [1]  # terms that end beyond a state
        path: list[list] = [[]]  # open edges of the states along the last term; their targets are still open
        last = b""

        def close(depth: int) -> int:
            """Close the states below ``depth``."""
            target = 0
            while len(path) > depth:
                edges = path.pop()
                if edges:
                    edges[-1] = (edges[-1][0], target)
                target = states.setdefault(tuple(edges), len(states))
                if target == len(sizes):
                    sizes.append(sum(sizes[t] for _, t in edges))
            return target

        for term in terms:
            word = term + bytes([END])
            shared = 0
            while shared < len(last) and last[shared] == word[shared]:
                shared += 1
            if last:
                below = close(shared + 1)
                path[shared][-1] = (path[shared][-1][0], below)
            for byte in word[shared:]:
                path[-1].append((byte, 0))
                path.append([])
            last = word
        root = close(0)
        edges = [(s << 8 | byte, target) for out, s in states.items() for byte, target in out]
        keys, targets = np.array(edges, np.int64).reshape(-1, 2).T
        order = np.argsort(keys)
        keys, targets = keys[order], targets[order]
        before = np.cumsum(np.array(sizes)[targets]) - np.array(sizes)[targets]
        _, first, inverse = np.unique(keys >> 8, return_index=True, return_inverse=True)
        skips = before - before[first][inverse] if len(keys) else before
        return cls(np.append(keys, np.iinfo(np.int64).max), np.append(targets, 0), np.append(skips, 0), root)

    def places(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The places of the terms that start at ``starts`` in ``text``, or -1 for those not in the vocabulary.

        All terms move on by one byte at a time, until each has left the transducer or come
        to its end. ``text`` is an array of bytes in which ``END`` follows each term.
        """
        found = np.full(len(starts), -1, np.int64)
        term, at = np.arange(len(starts)), starts
        state, place = np.full(len(starts), self.root, np.int64), np.zeros(len(starts), np.int64)
        while len(term):
            key = (state << 8) | text[at]
            edge = np.searchsorted(self.keys, key)
            known = self.keys[edge] == key
            edge, term = edge[known], term[known]
            state, place, at = self.targets[edge], place[known] + self.skips[edge], at[known] + 1
            ended = state == 0
            if ended.any():
                found[term[ended]] = place[ended]
                going = ~ended
                term, state, place, at = term[going], state[going], place[going], at[going]
        return found
