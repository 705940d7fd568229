"""Suffix arrays of byte strings by induced sorting, and the common prefixes of neighbouring suffixes."""

from __future__ import annotations

import numpy as np

from reachkit.llm.decontamination import suffix_array

_BYTES = 256


def _types(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the next one; the last one is not."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change] < text[change + 1], False)
    return np.repeat(rises, np.diff(np.concatenate([[-1], change, [text.size - 1]])))


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Orders all suffixes, given the order of the leftmost smaller ones.

    A bucket holds the suffixes with one first byte. What its entries put into the bucket itself is the next
    wave of entries, so each wave is one step over arrays.
    """
    end = np.cumsum(np.bincount(text, minlength=_BYTES))
    begin = np.append(0, end[:-1])
    head, tail = begin.copy(), end.copy()
    out = np.empty(text.size, np.int64)

    def before(wave: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The preceding suffixes of one type by first byte, their numbers, and the place of each in its bucket."""
        found = wave[wave > 0] - 1
        found = found[smaller[found] == kind]
        found = found[np.argsort(text[found], kind="stable")]
        count = np.bincount(text[found], minlength=_BYTES)
        return found, count, np.arange(found.size) - np.repeat(np.cumsum(count) - count, count)

    def put_larger(wave: np.ndarray) -> None:
        found, count, nth = before(wave, False)
        out[np.repeat(head, count) + nth] = found
        head[:] += count

    def put_smaller(wave: np.ndarray) -> None:
        found, count, nth = before(wave[::-1], True)
        out[np.repeat(tail, count) - 1 - nth] = found
        tail[:] -= count

    put_larger(np.array([text.size]))
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    edge = np.searchsorted(text[seeds], np.arange(_BYTES + 1))
    for byte in range(_BYTES):
        done = begin[byte]
        while done < head[byte]:
            done, wave = head[byte], out[done:head[byte]]
            put_larger(wave)
        put_larger(seeds[edge[byte]:edge[byte + 1]])
    for byte in reversed(range(_BYTES)):
        done = end[byte]
        while done > tail[byte]:
            done, wave = tail[byte], out[tail[byte]:done]
            put_smaller(wave)
        put_smaller(out[begin[byte]:head[byte]])
    return out


def _names(text: np.ndarray, order: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Numbers the substrings from each seed to the next by their order; equal ones get the same number."""
    nth = np.full(text.size, -1)
    nth[seeds] = np.arange(seeds.size)
    ranked = nth[order]
    ranked = ranked[ranked >= 0]
    length = np.diff(np.append(seeds, text.size)) + 1
    length[-1] = 0  # ends with the text and equals no other
    same = length[ranked[1:]] == length[ranked[:-1]]
    left, k = np.flatnonzero(same), 0
    while left.size:
        equal = text[seeds[ranked[left]] + k] == text[seeds[ranked[left + 1]] + k]
        same[left[~equal]] = False
        k += 1
        left = left[equal & (length[ranked[left]] > k)]
    names = np.empty(seeds.size, np.int64)
    names[ranked] = np.cumsum(np.append(0, ~same))
    return names


def induced_suffix_array(text: np.ndarray) -> np.ndarray:
    """The positions of ``text`` (unsigned bytes) in the order of the suffixes from them on."""
    if text.size < 2:
        return np.arange(text.size)
    smaller = _types(text)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if seeds.size > 1:
        names = _names(text, _induce(text, smaller, seeds), seeds)
        seeds = seeds[suffix_array(names, names.size)]
    return _induce(text, smaller, seeds)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` has in common with the one before it, up to ``most``.

    They are found in the order of the text, where a value is mostly the one before it less one. Only the
    others are compared byte by byte.
    """
    n = text.size
    if not n:
        return np.empty(0, np.int64)
    previous = np.empty(n, np.int64)
    previous[order] = np.append(-1, order[:-1])
    at = np.arange(n)
    follows = (at > 0) & (previous > 0) & (text[at - 1] == text[np.maximum(previous, 1) - 1])
    first = np.flatnonzero(~follows)
    run = np.diff(np.append(first, n))
    limit = np.where(previous[first] < 0, 0, np.minimum(most + run, n - np.maximum(first, previous[first])))
    common = np.zeros(first.size, np.int64)
    left = np.flatnonzero(limit > 0)
    while left.size:
        left = left[text[first[left] + common[left]] == text[previous[first[left]] + common[left]]]
        common[left] += 1
        left = left[common[left] < limit[left]]
    permuted = np.repeat(common + first, run) - at
    return np.minimum(permuted, most)[order]
