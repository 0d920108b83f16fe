"""Remove passages that repeat earlier text, exactly, by an external sort of sampled suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a document
with a smaller id, or earlier in the same one.

Sorting all suffixes would move the text many times over.  Instead, every window of ``LENGTH``
bytes is represented by the least hash among the short strings in it.  Neighbouring windows
mostly share theirs and form a run, so a run stands for dozens of suffixes.  Equal windows have equal
least hashes, wherever they stand.  A word or line said over and over can fill a run with equal windows;
all but the first of these are repeats at once, and the run is split there.  Spark sorts the runs by that hash and their content, spilling to disk as
needed, and one pass over neighbours decides most of them: a run equal to the one before it is a
repeat.  Only runs that share the hash but not the content (at the edges of a repeated passage) are
resolved window by window.  Their windows travel together, one short hash each.  Where very many runs
share a hash, each task first settles the windows that it holds itself, and the others are dealt one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.llm.hashing import running_sums, stretches
from crowdspark.llm.saved import saved
from crowdspark.llm.texts import once, picked

LENGTH = 100
#: Length of the short strings, of which the least hash represents a window.
SEED = 32
#: Hashes with more than one in so many of the open runs have their windows dealt one by one; so there are no more than that.
CROWDED = 1_000
#: Texts whose windows are settled together.
TEXTS = 500


def raw(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def said_again(sums: np.ndarray, seeds: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Whether each window equals an earlier one of its run; ``seeds`` are the hashes of the short strings.

    Such a run has its least hash at two places or more, so only the windows of those runs are compared.
    """
    width = LENGTH - SEED + 1
    around = np.pad(~least, width - 1, constant_values=np.iinfo(np.uint64).max)
    places = seeds[sliding_least(around, width) == ~seeds]  # in the order of the runs, one or more for each
    heads = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    several = np.diff(np.append(heads, len(places))) > 1
    again = np.zeros(len(least), bool)
    if several.any():
        run = np.cumsum(np.append(False, least[1:] != least[:-1]))
        at = np.flatnonzero(several[run])
        again[at] = True
        again[at[np.unique(stretches(sums, at, at + LENGTH), return_index=True)[1]]] = False
    return again


def text_runs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows in a text: least hash, hash of all they cover, first and last start, and whether the text had them before.

    The windows of a run that it did not have before differ from each other.
    """
    data = raw(text)
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    sums = running_sums(data)
    at = np.arange(len(data) - SEED + 1)
    seeds = stretches(sums, at, at + SEED)
    least = sliding_least(seeds, LENGTH - SEED + 1)
    again = said_again(sums, seeds, least)
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (again[1:] != again[:-1])))
    last = np.append(first[1:], len(least)) - 1
    return least[first], stretches(sums, first, last + LENGTH), first, last, again[first]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            some = batch.slice(at, TEXTS)
            found = [text_runs(text.as_py()) for text in some.column(1)]
            least, content, first, last, again = (np.concatenate([f[k] for f in found]) for k in range(5))
            ids = np.repeat(some.column(0).to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (least.view(np.int64), content.view(np.int64), ids, first, last, again)],
                ["least", "content", "doc_id", "first", "last", "again"],
            )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted runs, those equal to the one before (``repeat``), and those that remain open.

    What comes before and after this partition is unknown, so the first run of its first and of its
    last hash stay open.
    """
    before = waiting = None  # hash and content of the last run; first run of its hash, while that has one content
    names = ["least", "doc_id", "first", "last", "repeat"]
    for batch in batches:
        if not batch.num_rows:
            continue
        least, content = (batch.column(k).to_numpy() for k in (0, 1))
        rows = batch.select(["least", "doc_id", "first", "last"])
        new_least = np.append(True, least[1:] != least[:-1])
        new_content = new_least | np.append(True, content[1:] != content[:-1])
        if before:
            new_least[0] = least[0] != before[0]
            new_content[0] = new_least[0] or content[0] != before[1]
        heads = np.flatnonzero(new_content)
        opened = ~new_least[heads]
        if waiting is not None and len(heads):
            if opened[0]:
                yield pa.RecordBatch.from_arrays([*waiting.columns, pa.array([False])], names)
            waiting = None
        followed = np.append(opened[1:], False)
        is_open = opened | followed
        if before is None:
            is_open[0] = True
        if len(heads) and not is_open[-1]:
            waiting = rows.slice(int(heads[-1]), 1)
        out = ~new_content
        out[heads[is_open]] = True
        yield pa.RecordBatch.from_arrays([*rows.filter(pa.array(out)).columns, pa.array(~new_content[out])], names)
        before = (least[-1], content[-1])
    if waiting is not None:
        yield pa.RecordBatch.from_arrays([*waiting.columns, pa.array([False])], names)


def _windows(crowded: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows with the hashes of all windows of an open run, or with one window if very many runs share the least hash.

    ``part`` is equal for equal windows.  Of the windows that stand alone, those that these texts had before are ``late`` at once.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS):
                found = []
                for doc_id, text, runs in zip(*(batch.column(k).slice(begin, TEXTS) for k in range(3)), strict=True):
                    least, first, last = (runs.values.field(k).to_numpy() for k in range(3))
                    size = last - first + 1
                    start = np.cumsum(size) - size
                    at = np.repeat(first - start, size) + np.arange(size.sum())
                    head = np.zeros(len(at), bool)
                    head[start] = True
                    content = stretches(running_sums(raw(text.as_py())), at, at + LENGTH).view(np.int64)
                    found.append((np.repeat(least, size), content, np.full(len(at), doc_id.as_py()), at, head))
                least, content, doc_id, at, head = (np.concatenate([f[k] for f in found]) for k in range(5))
                alone = np.flatnonzero(np.isin(least, crowded))
                alone = alone[np.lexsort((at[alone], doc_id[alone], content[alone], least[alone]))]
                late, part = np.zeros(len(at), bool), least.copy()
                late[alone[1:]] = (least[alone[1:]] == least[alone[:-1]]) & (content[alone[1:]] == content[alone[:-1]])
                head[alone] = True
                part[alone] = np.where(late[alone], doc_id[alone], content[alone])
                heads = np.flatnonzero(head)
                hashes = pa.ListArray.from_arrays(pa.array(np.append(heads, len(at)), pa.int32()), pa.array(content))
                columns = [pa.array(x[heads]) for x in (part, least, doc_id, at, late)]
                yield pa.RecordBatch.from_arrays([*columns, hashes], ["part", "least", "doc_id", "first", "late", "hashes"])

    return expand


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted windows, those equal to the one before and those known to be late, as runs of one."""
    before = None
    for batch in batches:
        if batch.num_rows:
            least, content = (batch.column(k).to_numpy() for k in (0, 1))
            same = np.append(before == (least[0], content[0]), (least[1:] == least[:-1]) & (content[1:] == content[:-1]))
            before = (least[-1], content[-1])
            late = batch.filter(pc.or_(pa.array(same, pa.bool_()), batch.column(4)))
            yield pa.RecordBatch.from_arrays([late.column(2), late.column(3), late.column(3)], ["doc_id", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove what repeated windows cover."""
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1), batch.column(2), strict=True):
            data = raw(text.as_py())
            change = np.zeros(len(data) + 1, np.int32)
            if runs.is_valid and len(runs):
                first, last = (runs.values.field(k).to_numpy() for k in (0, 1))
                np.add.at(change, first, 1)
                np.add.at(change, last + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(len(gone) and gone[0])
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate([pa.int64()] * 3 + [pa.binary()])]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes, ``kept``.

    Texts are taken as UTF-8 bytes, null as empty; what remains may begin or end inside a
    character.  Repeats are judged on the texts as given.  Rows with the same id and text
    are one document and give one row; different texts must have different ids.  Other columns
    are not read.
    """
    texts = once(documents.select(F.col("doc_id").cast("long"), "text"))
    order = ["least", "content", "doc_id", "first"]
    columns = "least long, content long, doc_id long, first long, last long, again boolean"
    runs = saved(texts.mapInArrow(_runs, columns), "runs")
    judged = saved(
        runs.filter("not again")
        .drop("again")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_judge, "least long, doc_id long, first long, last long, repeat boolean"),
        "judged",
    )
    unsettled = judged.filter("not repeat")
    often = unsettled.groupBy("least").count().filter(F.col("count") * CROWDED > unsettled.count())
    crowded = often.select("least").toArrow().column(0).to_numpy()
    opened = saved(unsettled.groupBy("doc_id").agg(F.collect_list(F.struct("least", "first", "last")).alias("runs")), "opened")
    windows = picked(texts, opened.select("doc_id")).join(opened, "doc_id").mapInArrow(
        _windows(crowded), "part long, least long, doc_id long, first long, late boolean, hashes array<long>"
    )
    late = (
        windows.repartition("part")
        .select("least", "doc_id", "first", "late", F.posexplode("hashes").alias("step", "content"))
        .select("least", "content", "doc_id", (F.col("first") + F.col("step")).alias("at"), "late")
        .sortWithinPartitions("least", "content", "doc_id", "at")
        .mapInArrow(_later, "doc_id long, first long, last long")
    )
    span = F.struct("first", "last")
    place = ["doc_id", "first", "last"]
    repeats = judged.filter("repeat").select(place).union(runs.filter("again").select(place)).union(late)
    covered = saved(repeats.groupBy("doc_id").agg(F.collect_list(span).alias("runs")), "covered")
    ids = covered.select("doc_id")
    whole = picked(texts, ids, others=True).withColumn("runs", F.lit(None).cast(covered.schema["runs"].dataType))
    return picked(texts, ids).join(covered, "doc_id").union(whole).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
