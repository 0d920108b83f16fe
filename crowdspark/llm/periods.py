"""Find stretches of a text in which the same words come round again and again.

A run is a stretch of at least ``LEAST`` words and ``TIMES`` periods that can't be made longer.  Compared
with itself, moved by its period, it agrees for at least ``SEED`` words.  So every run holds a string of ``SEED``
words that comes again one period later.  An index of these strings gives the pairs to start from.  Each pair is
extended along its diagonal (its lag), unless an earlier extension already covers it there.

A string that comes a thousand times would make half a million pairs.  A string at least as long as the period
comes again no sooner than one period later, so its next place is enough.  Longer periods therefore get longer
strings, doubled step by step.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.llm.hashing import mixed, powers

LEAST = 24
TIMES = 3
#: The least of max(LEAST - period, (TIMES - 1) * period) over all periods.
SEED = 16
#: Bytes of a text that are split into words at once.
PIECE = 1 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0D]")

RUNS = "array<struct<start: long, length: long, period: long>>"


def numbered_words(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """A number for each word between ASCII white space, and the distinct words by number."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    parts, at = [np.zeros(0, np.int64)], 0
    while at < len(text):
        blank = _BLANK.search(text, at + PIECE)
        end = blank.start() if blank else len(text)
        words = text[at:end].split()
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        at = end
    return np.concatenate(parts), list(numbers)


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many values the two have in common from the start."""
    most, at, size = min(len(a), len(b)), 0, 64
    while at < most:
        end = min(most, at + size)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, size = end, size * 2
    return most


def next_places(words: np.ndarray, sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``size`` words come again, and how much later they do next."""
    at = np.arange(len(words) - size + 1)
    strings = (sums[at + size] - sums[at]) * powers(len(sums))[1][at]
    order = np.argsort(strings, kind="stable")
    again = strings[order[1:]] == strings[order[:-1]]
    first = order[:-1][again]
    return first, order[1:][again] - first


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by start and period."""
    found, covered, size = [], {}, SEED
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mixed(words.astype(np.uint64) + np.uint64(1)) * powers(len(sums))[0][: len(words)], out=sums[1:])
    while len(words) >= max(LEAST, size):
        first, lag = next_places(words, sums, size)
        if not len(first):
            break  # longer strings don't come again either
        fits = (lag <= size) & ((lag > size // 2) | (size == SEED))
        first, lag = first[fits], lag[fits]
        order = np.lexsort((first, lag))
        first, lag = first[order], lag[order]
        # Neighbours on a diagonal are one extension.
        heads = np.append(True, (lag[1:] != lag[:-1]) | (first[1:] != first[:-1] + 1))[: len(first)]
        for at, period in zip(first[heads].tolist(), lag[heads].tolist(), strict=True):
            if covered.get(period, 0) > at:
                continue
            end = at + _alike(words[at:], words[at + period :])
            start = at - _alike(words[:at][::-1], words[: at + period][::-1])
            covered[period] = end
            if end - start + period >= max(LEAST, TIMES * period):
                found.append((start, end - start + period, period))
        size *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: np.ndarray, names: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by spaces."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([names[i] for i in words[np.cumsum(change[:-1]) == 0].tolist()])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            some, rows = batch.slice(at, 200), []
            for text in some.column(1):
                words, names = numbered_words(text.as_py() or b"")
                runs = find_runs(words)
                rows.append(([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], collapsed(words, names, runs)))
            columns = [pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays([some.column(0), *columns], ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, its ``runs`` and the text without their repetitions, ``collapsed``.

    Runs are (start, length, period) in words, the first word being number 0.  Only the first period of a
    run stays in ``collapsed``, whose words are joined by single spaces.  Words compare exactly, also in case.  A null text
    counts as empty and has no runs.  Rows that share an id are judged one by one.  Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = texts.mapInArrow(_search, f"doc_id long, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    more = "run.length * best.period > best.length * run.period"
    best = F.expr(f"if(size(runs) = 0, null, aggregate(runs, element_at(runs, 1), (best, run) -> if({more}, run, best)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return periodic_runs(documents).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
