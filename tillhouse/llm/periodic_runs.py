"""Repeated stretches of words, found exactly by recompression.

A run is a stretch in which the words ``period`` apart are equal, four periods long or
more. Candidates come from a grid that is the wider the longer the period, so all periods
together cost little more than one look at each word. How far a candidate reaches is
answered by a grammar of the text.

The grammar comes from recompression: equal neighbours become one symbol with a count,
then pairs of different symbols become one symbol, and so on until one is left. Equal
stretches are compressed alike but for their ends, so two places are compared by climbing
from their words to ever longer symbols while these are equal, and down again where they
first differ.

Documents are worked on many at a time, as one text with a word of its own between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import in_parts

LEAST_WORDS, LEAST_PERIODS = 6, 4
DOCUMENTS = 500


class Level(NamedTuple):
    """The text in symbols, and how the next level's symbols lie over them.

    ``parents`` has, for each gap between symbols, how many of the next level's symbols
    begin before it; ``starts`` has the gap at which each of these begins.
    """

    symbols: np.ndarray
    starts: np.ndarray
    parents: np.ndarray
    blocks: bool


def _level(symbols: np.ndarray, begins: np.ndarray, blocks: bool) -> Level:
    starts = np.append(np.flatnonzero(begins), len(symbols)).astype(np.int32)
    parents = np.concatenate([[0], np.cumsum(begins, dtype=np.int32)]).astype(np.int32)
    return Level(symbols, starts, parents, blocks)


def _named(symbols: np.ndarray, own: np.ndarray, keys: np.ndarray, free: int) -> tuple[np.ndarray, int]:
    """The symbols, where those at ``own`` get new numbers from ``free`` on: equal ones for equal keys."""
    names, which = np.unique(keys, return_inverse=True)
    symbols[own] = free + which
    return symbols, free + len(names)


def grammar(text: np.ndarray) -> list[Level]:
    """The levels of a text of numbers from 0, the words first. Its first and last numbers occur once."""
    levels = []
    symbols = text.astype(np.int64)
    free = int(text.max()) + 1
    turn = 0
    while len(symbols) > 1:
        begins = np.append(True, symbols[1:] != symbols[:-1])
        if not begins.all():
            level = _level(symbols, begins, True)
            levels.append(level)
            sizes = np.diff(level.starts)
            symbols = symbols[level.starts[:-1]]
            own = np.flatnonzero(sizes > 1)
            symbols, free = _named(symbols, own, symbols[own] << 31 | sizes[own], free)
            if len(symbols) == 1:
                break
        # A pair is a symbol of the first half and one of the second. Which half a symbol is in changes each time.
        turn += 1
        mixed = (symbols.astype(np.uint64) + np.uint64(turn << 40)) * np.uint64(0x9E3779B97F4A7C15)
        first = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1
        pairs = first[:-1] & ~first[1:]
        if not pairs.any():
            continue
        begins = np.append(True, ~pairs)
        level = _level(symbols, begins, False)
        levels.append(level)
        own = np.flatnonzero(np.diff(level.starts) == 2)
        at = level.starts[own]
        keys = symbols[at] << 31 | symbols[at + 1]
        symbols, free = _named(symbols[level.starts[:-1]], own, keys, free)
    return levels


def _block_left(level: Level, gap: np.ndarray, step: int) -> np.ndarray:
    """How many symbols of the block next to each gap lie in the direction of ``step``."""
    parent = level.parents[gap]
    if step < 0:
        return gap - level.starts[parent - 1]
    inside = level.starts[parent] != gap
    return level.starts[parent + 1 - inside] - gap


def extension(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words from gap ``a`` on equal those from gap ``b`` on, backwards if ``step`` is -1.

    ``a`` and ``b`` differ, and neither is at the end of the text where the count begins.
    """
    side = min(step, 0)
    left = a, b = a.astype(np.int64), b.astype(np.int64)
    active = np.arange(len(a))
    stopped: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for level in levels:
        same = level.symbols[a + side] == level.symbols[b + side]
        further = np.zeros(len(a), np.int64)
        inside = (level.starts[level.parents[a]] != a) | (level.starts[level.parents[b]] != b)
        go = np.flatnonzero(same & inside)
        if level.blocks:
            rest = _block_left(level, a[go], step), _block_left(level, b[go], step)
            further[go] = np.minimum(*rest)
            same[go] = rest[0] == rest[1]
        else:
            further[go] = 1
        a, b = a + step * further, b + step * further
        stopped.append((active[~same], a[~same], b[~same]))
        active, a, b = active[same], level.parents[a[same]].astype(np.int64), level.parents[b[same]].astype(np.int64)
    # Down again: of two different symbols, those within differ at once, or after what they begin with.
    who, a, b = stopped.pop()
    for level in reversed(levels[:-1]):
        a, b = level.starts[a].astype(np.int64), level.starts[b].astype(np.int64)
        go = np.flatnonzero(level.symbols[a + side] == level.symbols[b + side])
        further = np.minimum(_block_left(level, a[go], step), _block_left(level, b[go], step)) if level.blocks else 1
        a[go] += step * further
        b[go] += step * further
        more = stopped.pop()
        who, a, b = (np.concatenate(x) for x in zip((who, a, b), more, strict=True))
    count = np.zeros(len(left[0]), np.int64)
    count[who] = (a - left[0][who]) * step
    return count


def candidates(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, periods): words that equal the one a period on, as do neighbours of theirs.

    In a run of four periods or more, three periods of words equal those a period on, so
    one of these words is on a grid with a place every three periods.
    """
    places, periods = [], []
    for period in range(1, longest // LEAST_PERIODS + 1):
        step = max((LEAST_PERIODS - 1) * period, LEAST_WORDS - period)
        here = text[step : len(text) - period - 1 : step]
        found = np.flatnonzero(here == text[step + period : len(text) - 1 : step])
        if len(found):
            places.append((found + 1) * step)
            periods.append(np.full(len(found), period))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, period = np.concatenate(places), np.concatenate(periods)
    likely = (text[at - 1] == text[at - 1 + period]) | (text[at + 1] == text[at + 1 + period])
    return at[likely], period[likely]


def runs(text: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of every run, in this order.

    ``text`` has numbers from 0; its first and last occur once, and so do those that
    separate its documents, of which none has more than ``longest`` words.
    """
    at, period = candidates(text, longest)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    levels = grammar(text)
    start = at - extension(levels, at, at + period, -1)
    stop = at + period + extension(levels, at, at + period, 1)
    enough = stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.stack([start, stop - start, period], axis=1)[enough]
    found = found[np.lexsort(found.T[::-1])]
    # A run with a period also has its multiples.
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))] if len(found) else found


SCHEMA = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string"
)


def _rows(texts: list[str | None]) -> Iterator[tuple[np.ndarray, str]]:
    """(runs, the text without repetitions) of each text."""
    words = [(text or "").encode().split() for text in texts]
    numbers: dict[bytes, int] = {}
    sizes = [len(w) for w in words]
    bounds = np.cumsum([1, *(n + 1 for n in sizes)])
    joined = np.zeros(bounds[-1], np.int64)
    for first, each in zip(bounds, words, strict=False):
        joined[first : first + len(each)] = [numbers.setdefault(w, len(numbers)) for w in each]
    joined[bounds - 1] = len(numbers) + np.arange(len(bounds))
    found = runs(joined, max(sizes, default=0))
    parts = np.searchsorted(found[:, 0], bounds)
    for i, each in enumerate(words):
        own = found[parts[i] : parts[i + 1]] - (bounds[i], 0, 0)
        if len(own):
            kept = np.ones(len(each), bool)
            for start, length, period in own:
                kept[start + period : start + length] = False
            each = [each[k] for k in np.flatnonzero(kept)]
        yield own, b" ".join(each)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document: one row per row of ``docs`` (doc_id, text).

    Words are what ASCII white space separates. A run is a stretch of at least six words
    and four periods in which words ``period`` apart are equal, that is no longer with one
    more word, and has no smaller period. ``start`` (from 0), ``length``, ``period`` and
    ``exponent_milli`` (a thousand times length / period, rounded down) tell of the run
    with the most periods, the first of equals; they are NULL without any.
    ``runs_sha256`` is the digest of a line ``start,length,period`` per run.
    ``collapsed_sha256`` is that of the text in which each run is left with its first period.
    NULL counts as the empty text, and other columns are ignored.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, DOCUMENTS):
            rows = []
            for found, collapsed in _rows(batch.column("text").to_pylist()):
                each = found.tolist()
                lines = "".join([f"{s},{n},{p}\n" for s, n, p in each]).encode()
                best = (None, None, None, None)
                if each:
                    start, length, period = each[0]
                    for s, n, p in each:
                        if n * period > length * p:
                            start, length, period = s, n, p
                    best = (start, length, period, 1000 * length // period)
                rows.append((len(each), *best, hashlib.sha256(lines).hexdigest(), hashlib.sha256(collapsed).hexdigest()))
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            found = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *found], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, SCHEMA)
