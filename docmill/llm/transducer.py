"""A minimal acyclic transducer: sorted terms in, their places among each other out."""

from __future__ import annotations

import numpy as np

_EDGE = np.dtype([("state", "<u4"), ("sign", "<u4"), ("target", "<u4"), ("skip", "<u4")])


class Transducer:
    """Maps each of its terms to its place in sorted order.

    Terms that end alike share their last states, so the automaton is far smaller than
    the list.  An edge says how many terms come before those that go through it; the sum
    along a term's path is its place.
    """

    def __init__(self, edges: dict[int, int], finals: set[int], root: int):
        self.edges, self.finals, self.root = edges, finals, root

    @classmethod
    def build(cls, terms: list[str]) -> Transducer:
        """``terms`` are distinct and in code point order, which is also that of their UTF-8 bytes."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []
        edges: dict[int, int] = {}
        finals: set[int] = set()

        def close(final: bool, ways: list[tuple[int, int]]) -> int:
            """The state with these ways on; equal states are made once."""
            shape = (final, *ways)
            state = known.get(shape)
            if state is None:
                state = known[shape] = len(sizes)
                skip = int(final)
                for sign, target in ways:
                    edges[state << 21 | sign] = target << 32 | skip
                    skip += sizes[target]
                sizes.append(skip)
                if final:
                    finals.add(state)
            return state

        # States along the last term that may still get more ways: whether a term ends there, and its ways.
        path: list[list] = [[False, []]]
        last = ""
        for term in [*terms, ""]:
            shared = 0
            while shared < min(len(term), len(last)) and term[shared] == last[shared]:
                shared += 1
            while len(path) > shared + 1:
                state = close(*path.pop())
                path[-1][1].append((ord(last[len(path) - 1]), state))
            path += [[False, []] for _ in term[shared:]]
            path[-1][0] = path[-1][0] or bool(term)
            last = term
        return cls(edges, finals, close(*path[0]))

    def place(self, term: str) -> int:
        """The term's place from 0, or -1 for other strings."""
        state, place, edges = self.root, 0, self.edges
        for sign in term:
            way = edges.get(state << 21 | ord(sign))
            if way is None:
                return -1
            state, place = way >> 32, place + (way & 0xFFFFFFFF)
        return place if state in self.finals else -1

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Edges, and the final states with the root before them."""
        table = np.array([(k >> 21, k & 0x1FFFFF, v >> 32, v & 0xFFFFFFFF) for k, v in self.edges.items()], _EDGE)
        return table.tobytes(), np.array([self.root, *sorted(self.finals)], "<u4").tobytes()

    @classmethod
    def from_bytes(cls, table: bytes, states: bytes) -> Transducer:
        ways = np.frombuffer(table, _EDGE)
        keys = ways["state"].astype(np.int64) << 21 | ways["sign"]
        values = ways["target"].astype(np.int64) << 32 | ways["skip"]
        root, *finals = np.frombuffer(states, "<u4").tolist()
        return cls(dict(zip(keys.tolist(), values.tolist())), set(finals), root)
