"""Probabilistic automata for the formats of credentials, inferred from examples.

A prefix tree of all examples is folded into an automaton: going outwards from the
root, a state is merged with an earlier one when their counts could well come from one
distribution (Hoeffding's bound, as in the ALERGIA algorithm), along with all that
follows them.  Characters count by class, and within a class all are equally likely.
"""

from __future__ import annotations

import math

CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
_CLASS_OF = {c: members[0] for members in CLASSES for c in members}
_SIZE = {members[0]: len(members) for members in CLASSES}
# Confidence with which two states must differ to stay apart.
ALPHA = 0.05
# Bits for a character that no example has at its place.
UNSEEN = 20.0


class FormatAutomaton:
    def __init__(self, examples: list[str]):
        self.ends: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]
        for example in sorted(examples):
            state = 0
            for c in example:
                c = _CLASS_OF.get(c, c)
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.ends.append(0)
                    self.next.append({})
                    self.seen.append({})
                self.seen[state][c] = self.seen[state].get(c, 0) + 1
                state = self.next[state][c]
            self.ends[state] += 1
        self._merge_states()
        # The least usual examples set what still counts as this format.
        scores = sorted(map(self.bits, examples))
        self.limit = scores[int(0.95 * (len(scores) - 1))]

    def _passed(self, state: int) -> int:
        return self.ends[state] + sum(self.seen[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._passed(a), self._passed(b)
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n ** -0.5 + m ** -0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                if abs(self.seen[a].get(c, 0) / n - self.seen[b].get(c, 0) / m) > bound:
                    return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a state, from which a tree goes out, to another one."""
        todo = [(into, state)]
        while todo:
            a, b = todo.pop()
            self.ends[a] += self.ends[b]
            for c, target in self.next[b].items():
                self.seen[a][c] = self.seen[a].get(c, 0) + self.seen[b][c]
                if c in self.next[a]:
                    todo.append((self.next[a][c], target))
                else:
                    self.next[a][c] = target

    def _merge_states(self) -> None:
        final = [0]
        while True:
            settled = set(final)
            edge = next(((s, c) for s in final for c in sorted(self.next[s]) if self.next[s][c] not in settled), None)
            if edge is None:
                return
            state = self.next[edge[0]][edge[1]]
            match = next((s for s in final if self._compatible(s, state)), None)
            if match is None:
                final.append(state)
            else:
                self.next[edge[0]][edge[1]] = match
                self._fold(match, state)

    def bits(self, text: str) -> float:
        """How unlikely the text is in this format, in bits for each character."""
        state, total = 0, 0.0
        for c in text:
            c = _CLASS_OF.get(c, c)
            if state is None or c not in self.next[state]:
                total, state = total + UNSEEN, None
                continue
            total += math.log2(self._passed(state) * _SIZE.get(c, 1) / self.seen[state][c])
            state = self.next[state][c]
        return total / max(1, len(text))

    def accepts(self, text: str, other: FormatAutomaton | None = None) -> bool:
        """Whether the text is as likely as most examples were, and likelier than in the other format."""
        bits = self.bits(text)
        return bits <= self.limit and (other is None or bits < other.bits(text))
