"""Compare the word use of each language's sources.

Every task folds whole documents into stripes: for a term, the number of documents that have it and how often
each source uses it.  Stripes leave a task when they fill its memory, and are added up by key.  The merged
stripes of the frequent terms then give all differences between sources at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdspark.llm.saved import saved

#: Counts that a task holds before it passes its stripes on.
HELD = 400_000
#: Counts (terms times sources) that are compared at once.
CELLS = 1 << 21
#: Shares are whole numbers of this unit.
UNIT_STEPS = (1000, 1000, 1000)
SMOOTHING = 5

#: ASCII letters in lower case, bytes of other characters as they are, all else a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

class Stripe:
    """The number of documents that have a term, and how often each source uses it."""

    __slots__ = ("documents", "counts")

    def __init__(self) -> None:
        self.documents, self.counts = 0, {}


Stripes = defaultdict[str, dict[bytes, Stripe]]


def _entries(stripes: Stripes) -> Iterator[pa.RecordBatch]:
    """One row for each count of a stripe; the first has the number of documents too, the others 0."""
    for lang, terms in stripes.items():
        sizes = [len(s.counts) for s in terms.values()]
        places = np.repeat(np.arange(len(terms)), sizes)
        documents = np.zeros(len(places), np.int64)
        documents[np.append(True, places[1:] != places[:-1])[: len(places)]] = [s.documents for s in terms.values()]
        columns = [
            pa.array([lang], pa.string()).take(pa.array(np.zeros(len(places), np.int64))),
            pa.array(terms, pa.binary()).cast(pa.string()).take(pa.array(places)),
            pa.array([source for s in terms.values() for source in s.counts], pa.string()),
            pa.array(documents),
            pa.array([n for s in terms.values() for n in s.counts.values()], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "source", "documents", "n"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes: Stripes = defaultdict(dict)
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(k) for k in range(3)), strict=True):
            terms, source = stripes[lang.as_py()], source.as_py()
            for term, n in Counter(text.as_py().translate(TERM_BYTES).split()).items():
                stripe = terms.get(term)
                if stripe is None:
                    stripe = terms[term] = Stripe()
                stripe.documents += 1
                counts = stripe.counts
                if source in counts:
                    counts[source] += n
                else:
                    counts[source] = n
                    held += 1
            if held >= HELD:
                yield from _entries(stripes)
                stripes.clear()
                held = 0
    yield from _entries(stripes)


def shares(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """Smoothed shares of ``totals`` in billionths, rounded down and raised by one.

    Long division in steps of 1,000 keeps all numbers exact in 64 bits, for totals up to 9 * 10^15.
    """
    whole = totals + SMOOTHING * terms
    out, rest = np.divmod(counts + SMOOTHING, whole)
    for step in UNIT_STEPS:
        more, rest = np.divmod(rest * step, whole)
        out = out * step + more
    return out + 1


def _compare(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def differences(sources: pa.Table, stripes: pa.Table) -> pa.Table:
        sources, stripes = sources.sort_by("source"), stripes.sort_by("term")
        names, totals = sources["source"].to_pylist(), sources["total"].to_numpy()
        rows: list[tuple[str, str, str, int]] = []
        if names:
            kept = sources["kept"][0].as_py()
            place = {name: i for i, name in enumerate(names)}
            counts = np.zeros((stripes.num_rows, len(names)), np.int64)
            for i, stripe in enumerate(stripes["counts"]):
                for entry in stripe.as_py():
                    counts[i, place[entry["source"]]] = entry["n"]
            own = shares(counts, totals, kept) if len(counts) else counts
            terms, usual = stripes["term"].to_pylist(), None
            if terms:
                usual = shares(stripes["n"].to_numpy(), sources["lang_total"][0].as_py(), kept)
            for i, name in enumerate(names):
                apart = np.abs(own - own[:, i : i + 1]).sum(0).tolist()
                rows += [(name, "pair", other, apart[j]) for j, other in enumerate(names) if j != i]
                if terms:
                    more = own[:, i] - usual
                    typical = np.flatnonzero((counts[:, i] > 0) & (more > 0))
                    typical = typical[np.argsort(-more[typical], kind="stable")[:top]]
                    rows += [(name, "term", terms[j], int(more[j])) for j in typical.tolist()]
        lang = [sources["lang"][0].as_py()] * len(rows) if rows else []
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
        return pa.table([pa.array(lang, pa.string()), *columns], ["lang", "source", "part", "item", "value"])

    return differences


def merged_stripes(texts: DataFrame, least: int) -> DataFrame:
    """Per ``lang`` and ``term`` in ``least`` documents or more: its count ``n``, and ``counts`` by source."""
    entries = texts.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _fold, "lang string, term string, source string, documents long, n long"
    )
    return (
        entries.repartition("lang", "term")  # tasks have added up their own, so both sums need this shuffle only
        .groupBy("lang", "term", "source")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .filter(F.col("documents") >= least)
        .drop("documents")
    )


def source_divergences(documents: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """How each source's word use differs from that of others: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters (A-Z in lower case) and of characters outside ASCII; those in
    ``least`` documents of a language or more count.  A source's share of a term is smoothed and given in
    billionths.  In part ``pair``, ``item`` is another source of the language, and ``value`` adds up the differences of
    all shares (0 if the language has no such terms).  In part ``term``, ``item`` is a term that the source
    uses more than its language does, and ``value`` by how much; the ``top`` of them are returned.  Ranks
    go by descending value, then by item.

    Null texts, languages and sources count as empty.  Repeated rows count each time.  Other columns are not read.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    stripes = saved(merged_stripes(texts, least), "stripes")
    used = stripes.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = stripes.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    none = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "kept", "lang_total")]
    sources = (
        texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(languages, "lang", "left")
    ).select("lang", "source", *none)
    sources = saved(sources, "sources")
    cells = sources.groupBy("lang").agg((F.count("*") * F.max("kept")).alias("cells")).agg(F.max("cells")).first()[0]
    parts = -(-(cells or 1) // CELLS) or 1
    by_part = sources.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    terms = stripes.withColumn("share", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
    found = (
        by_part.groupBy("lang", "share")
        .cogroup(terms.groupBy("lang", "share"))
        .applyInArrow(_compare(top), "lang string, source string, part string, item string, value long")
    )
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))
