"""Suffix automata over word numbers, for matching statistics of texts."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """All word runs of a reference, in space linear in its length."""

    def __init__(self, words: Iterable[int]) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        last = 0
        for word in words:
            last = self._add(last, word)

    def _add(self, last: int, word: int) -> int:
        steps, links, lengths = self.steps, self.links, self.lengths
        new = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = links[at]
        if at < 0:
            links.append(0)
            return new
        target = steps[at][word]
        if lengths[target] == lengths[at] + 1:
            links.append(target)
            return new
        # The target also stands for longer runs that do not end here: split it.
        split = new + 1
        links.append(split)
        steps.append(steps[target].copy())
        links.append(links[target])
        lengths.append(lengths[at] + 1)
        links[target] = split
        while at >= 0 and steps[at].get(word) == target:
            steps[at][word] = split
            at = links[at]
        return new

    def long_matches(self, words: Iterable[int], least: int) -> list[int]:
        """Places where a run of at least ``least`` words that the reference holds ends."""
        steps, links, lengths = self.steps, self.links, self.lengths
        at, matched, found = 0, 0, []
        for place, word in enumerate(words):
            to = steps[at].get(word)
            if to is None:
                while at > 0 and to is None:
                    at = links[at]
                    to = steps[at].get(word)
                matched = lengths[at]
                if to is None:
                    continue
            at = to
            matched += 1
            if matched >= least:
                found.append(place)
        return found
