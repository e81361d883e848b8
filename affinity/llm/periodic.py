"""Periodic runs: stretches of text that repeat the same few words again and again.

A word inside a run occurs at least four times in it.  So a word that occurs
less often within its segment of the text cannot belong to a run, and splits
the segment.  The shorter segments make more words too rare; splitting goes on
until nothing changes, which leaves little of ordinary text.

The remaining segments are scanned lag by lag.  A run with period p covers
four places in a row of any grid with spacing p, so only every p-th word is
compared, and only where four agree is the run measured word by word.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.text import NOT_WHITE, mix, slices

REPEATS = 4
"""A run has at least so many periods."""

LEAST_WORDS = 6


def _segments(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in runs, and a code for each: equal words of one segment have equal codes."""
    places, segment = np.arange(len(words)), texts
    while True:
        _, codes, counts = np.unique(mix(segment.astype(np.uint64)) ^ words[places], return_inverse=True, return_counts=True)
        keep = counts[codes] >= REPEATS
        if keep.all():
            return places, codes
        # A segment ends where its text does, and where a word was left out.
        places, segment = places[keep], segment[keep]
        cut = np.ones(len(places), bool)
        cut[1:] = (np.diff(places) > 1) | (np.diff(segment) != 0)
        segment = np.cumsum(cut)
        long_enough = np.bincount(segment)[segment] >= LEAST_WORDS
        places, segment = places[long_enough], segment[long_enough]


def _equal_from(codes: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal the word ``lag`` places later."""
    n, size = 0, 64
    while True:
        a = at + n * step
        size = min(size, len(codes) - lag - a if step > 0 else a + 1)
        if size <= 0:
            return n
        places = slice(a, a + size) if step > 0 else slice(a - size + 1, a + 1)
        same = (codes[places] == codes[places.start + lag:places.stop + lag])[::step]
        if not same.all():
            return n + int(same.argmin())
        n, size = n + size, size * 2


def runs_in(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs in ``words``, the words of several texts in a row, by start and period.

    A run has its smallest period, at least :data:`REPEATS` times and
    :data:`LEAST_WORDS` words, and no neighbouring word continues it.
    """
    places, codes = _segments(words, texts)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    longest = np.bincount(np.cumsum(np.concatenate([[True], np.diff(places) > 1]))).max()
    period_at, end_at = np.ones(len(codes), np.int64), np.zeros(len(codes), np.int64)  # of a run found there
    found = {}
    for lag in range(1, longest // REPEATS + 1):
        grid = codes[::lag]
        same = grid[1:] == grid[:-1]
        hits = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * lag
        # A run is found at its period; at multiples of the period the same words would agree again.
        hits = hits[(lag % period_at[hits] != 0) | (end_at[hits] <= hits + (REPEATS - 1) * lag)]
        upto = 0
        for hit in hits.tolist():
            if hit < upto:
                continue
            start = hit - _equal_from(codes, hit, lag, -1) + 1
            upto = hit + _equal_from(codes, hit, lag, 1)
            end = upto + lag
            if end - start >= max(LEAST_WORDS, REPEATS * lag) and (start, end) not in found:
                found[start, end] = lag
                period_at[start:end], end_at[start:end] = lag, end
    result = np.array([(places[start], end - start, lag) for (start, end), lag in found.items()], np.int64).reshape(-1, 3)
    return result[np.lexsort((result[:, 2], result[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs in each row of ``docs`` (doc_id, text), and the text without the repetition.

    Words are delimited by ASCII white space and compared as they are.
    Returns doc_id, runs, an array of (start, length, period) counted in words
    from 0, and collapsed: the words joined by one space, without those that
    a run holds beyond its first period.

    A null or empty text has no runs and collapses to an empty text.  Rows
    without doc_id or with a repeated one are searched one by one; other
    columns do not matter.
    """
    schema = pa.schema({"doc_id": pa.int64(), "runs": pa.list_(pa.struct(
        {"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})), "collapsed": pa.string()})

    def search(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                words = part.words(NOT_WHITE, fold_case=False)
                n = len(words.counts)
                texts = np.repeat(np.arange(n), words.counts)
                runs = runs_in(words.hashes, texts)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(change)[:-1] == 0
                borders = np.searchsorted(runs[:, 0], words.offsets)
                runs_of_texts, collapsed = [], []
                for i, first in enumerate(words.offsets[:-1].tolist()):
                    own = runs[borders[i]:borders[i + 1]]
                    runs_of_texts.append([{"start": a - first, "length": b, "period": p} for a, b, p in own.tolist()])
                    text = part.data[part.offsets[i]:part.offsets[i + 1]].tobytes().split()
                    collapsed.append(b" ".join(compress(text, kept[first:words.offsets[i + 1]]) if len(own) else text).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(runs_of_texts, schema.field("runs").type),
                     pa.array(collapsed, pa.string())], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        search, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
