"""Stretches of a text that repeat themselves with a fixed period.

A run is a longest stretch of words in which every word equals the one a period later; only its
smallest period counts. Short periods are found by comparing each word with the one a lag further on.
Longer ones are found scale by scale: inside a run the smallest word sequence of a window recurs one
period later, so pairs of equal minima at that distance are seeds, which are then extended both ways.
Texts are read whole, each in one task, and take time that is nearly linear in their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
SHORT = 16                 # periods below this are searched lag by lag
CHUNK_WORDS = 400_000      # texts are searched together up to this many words
PRIMES = (2_147_483_647, 2_147_483_629)

RUN = "struct<start:long,length:long,period:long>"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of pairs."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ np.uint64(0xD6E8FEB86659FD93))
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


def _over_windows(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` over the ``width`` values that begin at each place, fewer at the end."""
    out, done = values.copy(), 1
    while done < min(width, len(out)):
        step = min(done, width - done)
        out[:-step] = best(out[:-step], out[step:])
        done += step
    return out


class _Prefixes:
    """Compares any two stretches of a sequence in constant time by hashes of its prefixes."""

    def __init__(self, ids: np.ndarray, seed: int):
        self.size, self.tables = len(ids), []
        code = _mix(ids.astype(np.uint64), np.full(len(ids), seed, np.uint64))
        for prime in PRIMES:
            power, base = np.ones(len(ids) + 1, np.int64), 1_000_003 + 2 * seed
            done = 1
            while done < len(power):
                more = power[:min(done, len(power) - done)] * pow(base, done, prime) % prime
                power[done:done + len(more)] = more
                done += len(more)
            terms = (code % np.uint64(prime)).astype(np.int64) * power[:-1] % prime
            self.tables.append((prime, power, np.concatenate([[0], np.cumsum(terms) % prime])))

    def equal(self, a: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from ``a`` and from ``a + lag`` are equal."""
        same = np.ones(len(a), bool)
        for prime, power, total in self.tables:
            left, right = total[a + length] - total[a], total[a + lag + length] - total[a + lag]
            same &= left % prime * power[lag] % prime == right % prime
        return same

    def extend(self, a: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around ``a`` whose words all equal those ``lag`` later: start and end."""
        ahead, behind = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for bit in range(self.size.bit_length(), -1, -1):
            more = ahead + (1 << bit)
            fits = np.flatnonzero(a + lag + more <= self.size)
            fits = fits[self.equal(a[fits], lag[fits], more[fits])]
            ahead[fits] = more[fits]
            more = behind + (1 << bit)
            fits = np.flatnonzero(a >= more)
            fits = fits[self.equal(a[fits] - more[fits], lag[fits], more[fits])]
            behind[fits] = more[fits]
        return a - behind, a + ahead


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) without repeats and without multiples of a stretch's period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)]] if len(runs) else runs


def _short_runs(ids: np.ndarray) -> np.ndarray:
    """Runs with periods under SHORT, by direct comparison."""
    found = [np.empty((0, 3), np.int64)]
    for lag in range(1, min(SHORT, len(ids))):
        same = np.zeros(len(ids) - lag + 2, np.int8)
        same[1:-1] = ids[lag:] == ids[:-lag]
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= lag]
        found.append(np.column_stack([edges[:, 0], edges[:, 1] + lag, np.full(len(edges), lag)]))
    return _smallest_periods(np.concatenate(found))


def _seeds(place: np.ndarray, code: np.ndarray, words: int, scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal sequences of ``words`` words, ``scale`` to under ``2 * scale`` words apart.

    ``code`` is the hash of the sequence at each ``place``. A sequence that lies in a run of a far smaller
    period recurs throughout that run; moving such a pair to the left meets the beginning of a run, so
    only pairs with a beginning are taken. Other equal sequences cannot overlap by half, hence are few.
    """
    lowest = np.concatenate([np.zeros(words, np.uint64), _over_windows(np.minimum, code, words + 1)])
    chosen = _over_windows(np.maximum, lowest, words + 1)[:len(code)] == code
    chosen[:words] = True
    inner = runs[(runs[:, 2] * 2 <= words) & (runs[:, 1] - runs[:, 0] >= words)]
    first = np.searchsorted(place, inner[:, 0])
    here = first < len(place)
    inner, first = inner[here], first[here]
    here = place[first] == inner[:, 0]  # texts that are too short for the scale have no places
    inner, first = inner[here], first[here]
    depth = np.zeros(len(code) + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, first + inner[:, 1] - inner[:, 0] - words + 1, -1)
    periodic = np.cumsum(depth[:-1]) > 0
    head = chosen & ~periodic
    head[first] = True

    at = np.flatnonzero(chosen | periodic)
    at = at[np.argsort(code[at], kind="stable")]
    rank = np.cumsum(np.r_[0, code[at][1:] != code[at][:-1]])
    several = np.bincount(rank)[rank] > 1 if len(at) else np.zeros(0, bool)
    at, rank = at[several], rank[several]
    width = int(place[-1]) + 4 * scale + 1
    key = rank * width + place[at] + 2 * scale
    starts, own = at[head[at]], key[head[at]]
    pairs = []
    for low, high in ((scale, 2 * scale), (1 - 2 * scale, 1 - scale)):
        a, b = np.searchsorted(key, own + low), np.searchsorted(key, own + high)
        n = b - a
        partner = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs.append(np.column_stack([place[np.repeat(starts, n)], place[at[partner]]]))
    pairs = np.sort(np.concatenate(pairs), axis=1)
    return pairs[:, 0], pairs[:, 1] - pairs[:, 0]


def find_runs(texts: list[np.ndarray], min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of at least ``min_words`` words and two periods.

    ``texts`` holds a number for each word, equal for equal words.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    top = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    ids = np.empty(int((sizes + 1).sum()), np.int64)
    for k, (at, text) in enumerate(zip(first.tolist(), texts)):
        ids[at:at + len(text)] = text
        ids[at + len(text)] = top + k  # a word that occurs once, so that no run crosses texts
    short = _short_runs(ids)
    for seed in count(1):
        runs, long = short, []
        place, prefixes = np.arange(len(ids)), None
        code, words, scale = _mix(ids.astype(np.uint64), np.full(len(ids), seed, np.uint64)), 1, SHORT
        room = np.repeat(sizes, sizes + 1)
        while len(place):
            while words < scale // 2:
                later = np.concatenate([code[words:], np.arange(min(words, len(code)), dtype=np.uint64)])
                code, words = _mix(code, later), words * 2
            stays = room[place] >= 2 * scale
            place, code = place[stays], code[stays]
            if not len(place):
                break
            at, lag = _seeds(place, code, words, scale, runs)
            if len(at):
                prefixes = prefixes or _Prefixes(ids, seed)
                start, end = prefixes.extend(at, lag)
                enough = end - start >= lag
                new = _smallest_periods(np.column_stack([start, end + lag, lag])[enough])
                runs = _smallest_periods(np.concatenate([runs, new]))
                long.append(new)
            scale *= 2
        # Hashes may take unlike stretches for equal ones, never the reverse; then others are tried.
        if all(np.array_equal(ids[a:b - p], ids[a + p:b]) for new in long for a, b, p in new.tolist()):
            break
    length = runs[:, 1] - runs[:, 0]
    runs, length = runs[length >= min_words], length[length >= min_words]
    text = np.searchsorted(first, runs[:, 0], "right") - 1
    return np.column_stack([text, runs[:, 0] - first[text], length, runs[:, 2]])


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that stand in a run after its first period."""
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()])


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the runs of each whole ``text`` and the text without its repetitions.

    Words are separated by ASCII white space. Adds n_words; runs, an array of start (a word's number,
    from 0), length and period in words, by start, then period; and collapsed, the words that are left,
    joined by spaces. A null or blank text has no words, no runs and an empty collapsed text. Columns of
    ``docs`` with these names are replaced; all other columns and repeated rows stay as they are.
    """
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.concat_arrays([_searched(held, min_words) for held in _chunks(column)] or [_searched([], min_words)])

    found = F.arrow_udf(search, f"n_words long, runs array<{RUN}>, collapsed string")
    return (docs.withColumn("_found", found("text"))
            .withColumns({c: F.col(f"_found.{c}") for c in ("n_words", "runs", "collapsed")}).drop("_found"))


def _chunks(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of the texts, in lists of texts with about CHUNK_WORDS words together."""
    held, words = [], 0
    for text in column.cast(pa.binary()):
        held.append((text.as_py() or b"").split())
        words += len(held[-1])
        if words >= CHUNK_WORDS:
            yield held
            held, words = [], 0
    if held:
        yield held


def _searched(texts: list[list[bytes]], min_words: int) -> pa.Array:
    number: dict[bytes, int] = {}
    runs = find_runs([np.array([number.setdefault(w, len(number)) for w in t], np.int64) for t in texts], min_words)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
    left = [collapse(t, runs[a:b, 1:]) for t, a, b in zip(texts, offsets[:-1], offsets[1:])]
    return pa.StructArray.from_arrays(
        [pa.array([len(t) for t in texts], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields),
         pa.array(left, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])
