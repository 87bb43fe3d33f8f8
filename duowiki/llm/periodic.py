"""Periodic runs in texts: stretches of words that say the same thing four
times or more in a row.

Runs are found by string synchronising sets.  At scale t (a power of two) a
position is selected when, of all windows of t words that start in the t + 1
places from it on, the first or last has the least hash.  So equal
surroundings select equal positions, and about 2 in t are selected.  A run whose period q
lies between t and 2t therefore holds selected positions q apart with equal
contexts of 2t words, and no equal context between them: neighbours among
equal contexts propose all periods.  Windows of a shorter period than t / 4 are
left out of the selection, or they would tie; they lie in runs that smaller
scales have found, and the first of those, up to ``SMALL`` words, come from
comparing all words that far apart.  Every proposal is checked on the words
themselves.  The work grows as n log n, and two hashes of 64 bits would have to
collide within a text to hide a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS, LEAST_WORDS = 4, 6
SMALL = 3
BLOCK_WORDS = 1 << 20  # words of short texts that are searched together
NEVER = np.uint64(2 ** 64 - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _twice(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of windows of 2 * size words from those of size words."""
    return _mixed(hashes[:-size] * np.uint64(0xBF58476D1CE4E5B9) + hashes[size:])


def _alike(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` with this period: first word, end."""
    end, step = at + period, 64
    while end < len(words):
        other = words[end:end + step] != words[end - period:end - period + len(words[end:end + step])]
        if other.any():
            end += int(other.argmax())
            break
        end, step = min(end + step, len(words)), 2 * step
    start, step = at, 64
    while start > 0:
        low = max(0, start - step)
        other = (words[low:start] != words[low + period:start + period])[::-1]
        if other.any():
            start -= int(other.argmax())
            break
        start, step = low, 2 * step
    return start, end


def _small_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, SMALL + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        starts, ends = np.flatnonzero(same[1:] > same[:-1]), np.flatnonzero(same[1:] < same[:-1])
        long = ends - starts >= (REPEATS - 1) * period
        yield from zip(starts[long].tolist(), (ends[long] + period).tolist(), [period] * int(long.sum()))


def _selected(hashes: np.ndarray, size: int, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """The synchronising set of windows of ``size`` words with these hashes."""
    periodic = np.zeros(len(hashes) + 1, np.int64)
    for (start, end), period in runs.items():
        if REPEATS * period <= size <= end - start:
            periodic[start] += 1
            periodic[end - size + 1] -= 1
    order = np.where(np.cumsum(periodic[:-1]) > 0, NEVER, hashes)
    least, width = order, 1
    while width < size:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least < NEVER) & ((order[:len(least)] == least) | (order[size:] == least)))


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of every stretch of numbered words that
    repeats its first words ``REPEATS`` times or more and can't be extended.
    ``longest`` bounds the length of a run."""
    longest = len(words) if longest is None else longest
    runs: dict[tuple[int, int], int] = {}
    if len(words) <= SMALL:
        words = np.concatenate([words, -1 - np.arange(SMALL + 1)])
    for start, end, period in _small_periods(words):
        runs.setdefault((start, end), period)
    size, hashes = 1, _mixed(words.astype(np.uint64) + np.uint64(1))
    while REPEATS * size <= longest:
        if size > SMALL:
            contexts = _twice(hashes, size)
            places = _selected(hashes, size, runs)
            places = places[places < len(contexts)]
            order = np.argsort(contexts[places], kind="stable")
            context, place = contexts[places][order], places[order]
            distance = np.diff(place)
            near = (context[1:] == context[:-1]) & (distance >= size) & (distance < 2 * size)
            reached = {}
            for at, period in sorted(zip(place[:-1][near].tolist(), distance[near].tolist())):
                if at >= reached.get(period, 0):
                    start, end = _alike(words, at, period)
                    reached[period] = end - period
                    if end - start >= REPEATS * period:
                        runs.setdefault((start, end), period)
        hashes, size = _twice(hashes, size), 2 * size
    return sorted((start, end, period) for (start, end), period in runs.items())


def _runs_of_texts(words: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The runs of many texts, by text.  Texts of like length are searched as
    one, with a number of its own after each that no run can cross."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in offsets[1:]]
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] >= LEAST_WORDS]
    block = np.cumsum(lengths[order]) // BLOCK_WORDS
    for texts in np.split(order, np.flatnonzero(np.diff(block)) + 1):
        if not len(texts):
            continue
        joined = np.concatenate([part for t in texts for part in (words[offsets[t]:offsets[t + 1]], [-1 - t])])
        starts = np.cumsum([0, *(lengths[texts] + 1)])
        runs = [r for r in find_runs(joined.astype(np.int64), int(lengths[texts].max())) if r[1] - r[0] >= LEAST_WORDS]
        for (start, end, period), text in zip(runs, np.searchsorted(starts, [r[0] for r in runs], side="right") - 1):
            found[texts[text]].append((int(start - starts[text]), end - start, period))
    return found


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole text and keep one period of each.

    Words are what ASCII white space separates.  A run repeats its first
    ``period`` words four times or more, has six words or more and can't be
    extended.  Returns per row doc_id, runs (start, length and period in words,
    ordered by start, then period) and text, the words that no run repeats,
    joined by a space.  Null and blank texts have no runs and an empty text;
    rows that repeat a doc_id are all returned.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = pc.ascii_split_whitespace(pc.fill_null(batch["text"], ""))
            parts, offsets = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
            filled = pc.greater(pc.binary_length(parts), 0)
            offsets = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[offsets]
            parts = parts.filter(filled)
            runs = _runs_of_texts(parts.dictionary_encode().indices.to_numpy(), offsets)
            repeated = np.zeros(len(parts) + 1, np.int64)
            for first, own in zip(offsets.tolist(), runs):
                for start, length, period in own:
                    repeated[first + start + period] += 1
                    repeated[first + start + length] -= 1
            kept = np.cumsum(repeated[:-1]) == 0
            offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts.filter(pa.array(kept))), " ")
            spans = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind), texts], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        collapsed, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
