"""Texts as shorter and shorter strings of symbols, the same for equal passages wherever they stand.

Every round first makes one symbol of each run of equal symbols. It then splits the symbols into two
classes by their names and makes one symbol of each first-class symbol followed by a second-class
one. A name is a hash of what the symbol stands for, so all tasks give equal runs and pairs the same
name without asking one another.

Whether a symbol arises depends on a few words around it, its context. Two texts with a passage in
common have all symbols in common whose contexts lie within the passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rxlens.llm.textarrays import mix, range_hasher

ROUNDS = 4
_RUN, _PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOWEST_BIT = np.uint64(1)


@dataclass
class Symbols:
    """Symbols in text order: names, first word and word after the last, context likewise, and text.

    Contexts that reach over the start or end of a text lie partly outside it.
    """

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    low: np.ndarray
    high: np.ndarray
    texts: np.ndarray

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Whether each symbol has one before and one after it in its text."""
        same = self.texts[1:] == self.texts[:-1]
        return np.r_[False, same], np.r_[same, False]

    def _joined(self, firsts: np.ndarray, names: np.ndarray) -> Symbols:
        """The symbols from each of ``firsts`` to the next, as one symbol each."""
        lasts = np.r_[firsts[1:], len(self.names)] - 1
        return Symbols(names, self.starts[firsts], self.ends[lasts], np.minimum.reduceat(self.low, firsts),
                       np.maximum.reduceat(self.high, firsts), self.texts[firsts])

    def runs_joined(self, words: np.ndarray) -> Symbols:
        """Runs of equal symbols as one symbol each; ``words`` are the hashes of the words.

        A different word beside a run proves that the run ends there. Otherwise the neighbour's
        context is needed.
        """
        before, _ = self._neighbours()
        firsts = np.flatnonzero(~before | np.r_[True, self.names[1:] != self.names[:-1]])
        counts = np.diff(np.r_[firsts, len(self.names)])
        names = self.names[firsts]
        out = self._joined(firsts, np.where(counts > 1, mix(names + counts.astype(np.uint64) * _RUN), names))
        before, after = out._neighbours()
        lasts = firsts + counts - 1
        previous, following = np.maximum(firsts - 1, 0), np.minimum(lasts + 1, len(self.names) - 1)
        unclear = before & (words[np.maximum(out.starts - 1, 0)] == words[self.ends[firsts] - 1])
        out.low = np.minimum(out.low, np.where(unclear, self.low[previous], out.starts - 1))
        unclear = after & (words[np.minimum(out.ends, len(words) - 1)] == words[self.starts[firsts]])
        out.high = np.maximum(out.high, np.where(unclear, self.high[following], out.ends + 1))
        return out

    def pairs_joined(self, turn: int) -> Symbols:
        """Pairs of a first-class and a second-class symbol as one symbol each."""
        second = (mix(self.names ^ np.uint64(turn + 1)) & _LOWEST_BIT).astype(bool)
        before, after = self._neighbours()
        opens = ~second & after & np.r_[second[1:], False]
        closes = np.r_[False, opens[:-1]]
        low, high = self.low.copy(), self.high.copy()
        # a single symbol depends on the neighbour with which it might have made a pair
        left, right = np.flatnonzero(second & ~closes), np.flatnonzero(~second & ~opens)
        low[left] = np.where(before[left], np.minimum(self.low[left], self.low[left - 1]), self.starts[left] - 1)
        high[left] = np.maximum(self.high[left], np.where(before[left], self.high[left - 1], 0))
        following = np.minimum(right + 1, len(low) - 1)
        high[right] = np.where(after[right], np.maximum(self.high[right], self.high[following]), self.ends[right] + 1)
        low[right] = np.minimum(self.low[right], np.where(after[right], self.low[following], self.low[right]))
        changed = Symbols(self.names, self.starts, self.ends, low, high, self.texts)
        firsts = np.flatnonzero(~closes)
        names, paired = self.names[firsts], opens[firsts]
        partner = self.names[np.minimum(firsts + 1, len(closes) - 1)]
        return changed._joined(firsts, np.where(paired, mix(names * _PAIR + mix(partner)), names))


def levels(words: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> list[Symbols]:
    """The words of texts (each range of ``bounds``) as symbols, and the symbols after every round."""
    at = np.arange(len(words))
    found = [Symbols(words, at, at + 1, at, at + 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))]
    for turn in range(rounds if len(words) else 0):
        found.append(found[-1].runs_joined(words).pairs_joined(turn))
    return found


def landmarks(words: np.ndarray, bounds: np.ndarray, width: int, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """For every range of words, ``width`` long or longer, whose windows of ``width`` words have one
    landmark: its text, its first and its last window, and the hash of the landmark's context.

    A window's landmark is the symbol of the last round with the smallest name of those with their
    context in the window; if there is none, one of an earlier round. So it depends on the window's
    words alone, and equal windows have equal landmarks.
    """
    windows = np.maximum(np.diff(bounds) - width + 1, 0)
    texts = np.repeat(np.arange(len(windows)), windows)
    at = np.arange(windows.sum()) + np.repeat(bounds[:-1] - (np.cumsum(windows) - windows), windows)
    open_ = np.zeros(len(words) + 1, bool)
    open_[at] = True
    chosen = np.zeros(len(words) + 1, np.int64)
    hashes = np.zeros(len(words) + 1, np.uint64)
    hash_of = range_hasher(words)
    none = np.uint64((1 << 64) - 1)
    reach = width.bit_length()
    base = 0
    for symbols in reversed(levels(words, bounds, rounds)):
        if not open_.any():
            break
        first, last = bounds[symbols.texts], bounds[symbols.texts + 1]
        usable = np.flatnonzero((symbols.low >= first) & (symbols.high <= last) & (symbols.high - symbols.low <= width)
                                & (last - first >= width))
        begin = np.maximum(symbols.high[usable] - width, first[usable])
        stop = np.minimum(symbols.low[usable], last[usable] - width) + 1
        order = (mix(symbols.names[usable]) & np.uint64(0xFFFFFFFF00000000)) | usable.astype(np.uint64)
        # the least of all landmarks over each window: powers of two first, then down to single windows
        least = np.full((reach, len(words) + 1), none)
        power = np.frexp((stop - begin).astype(float))[1] - 1
        np.minimum.at(least, (power, begin), order)
        np.minimum.at(least, (power, stop - (1 << power)), order)
        for k in range(reach - 1, 0, -1):
            half = 1 << (k - 1)
            np.minimum(least[k - 1], least[k], out=least[k - 1])
            np.minimum(least[k - 1, half:], least[k, :-half], out=least[k - 1, half:])
        now = np.flatnonzero(open_ & (least[0] != none))
        symbol = (least[0][now] & np.uint64((1 << 32) - 1)).astype(np.int64)
        chosen[now] = base + symbol
        hashes[now] = hash_of(symbols.low[symbol], symbols.high[symbol])
        open_[now] = False
        base += len(symbols.names)
    own = chosen[at]
    firsts = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (texts[1:] != texts[:-1])][: len(own)])
    lasts = np.r_[firsts[1:], len(own)][: len(firsts)] - 1
    return texts[firsts], at[firsts], at[lasts], hashes[at[firsts]]
