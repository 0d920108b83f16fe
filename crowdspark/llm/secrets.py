r"""Find secrets in texts: by fixed patterns, and by how random a string looks.

Three kinds of secret have a fixed form: a value assigned to a telling name, an
access key id, and a long hexadecimal number.  Other long strings are judged by two
Markov models of character classes, one of random strings and one of ordinary
identifiers and words.  The logarithm of the ratio of their likelihoods decides.

Positions count code points; ends are exclusive.  All work is done in Spark
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdspark.llm.saved import saved

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in their order, with their pattern. A run is only ended by a character outside of it.
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
SHORTEST_VALUE = 6
#: Strings that the models judge.
LONG_STRING = "[A-Za-z0-9+/_=-]{16,}"
KINDS = [*PATTERNS, "random"]

#: Strings of either label that the models learn from, at most.
SAMPLE_SIZE = 20_000
#: A string is a secret if it is so many times likelier as a random one (natural logarithm).
MARGIN = 12.0

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches that don't overlap, as an array of (start, kind, end, value), by start."""
    # \G ties each match, with the text before it, to the end of the last one.
    whole = rf"(?s)\G(.*?)({pattern})"
    gaps = F.regexp_extract_all(text, F.lit(whole), F.lit(1))
    values = F.regexp_extract_all(text, F.lit(whole), F.lit(2))

    def add(found: Column, pair: Column) -> Column:
        last = F.coalesce(F.get(found, F.size(found) - 1)["end"], F.lit(0))
        start = last + F.length(pair["gap"])
        span = F.struct(
            start.alias("start"),
            F.lit(kind).alias("kind"),
            (start + F.length(pair["value"])).alias("end"),
            pair["value"].alias("value"),
        )
        return F.concat(found, F.array(span))

    pairs = F.zip_with(gaps, values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.aggregate(pairs, F.array().cast(SPANS), add)


def fixed_spans(text: Column) -> dict[str, Column]:
    """The matches of each fixed kind. Texts without a telling word skip the search for it."""
    none = F.array().cast(SPANS)
    lower = F.lower(text)
    told = F.lit(False)
    for word in ("password", "passwd", "secret", "token", "api"):
        told = told | F.contains(lower, F.lit(word))
    assign = F.filter(
        matches(text, PATTERNS["assign"], 0),
        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= SHORTEST_VALUE,
    )
    return {
        "assign": F.when(told, assign).otherwise(none),
        "access": F.when(F.contains(text, F.lit("AKIA")), matches(text, PATTERNS["access"], 1)).otherwise(none),
        "hex": F.when(F.rlike(text, F.lit(PATTERNS["hex"])), matches(text, PATTERNS["hex"], 2)).otherwise(none),
    }


def scan(documents: DataFrame) -> DataFrame:
    """Add ``fixed``, the spans of each fixed kind, and ``long``, the long strings outside of them.

    A null text counts as empty.  Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.withColumn("fixed", F.struct(*(s.alias(kind) for kind, s in fixed_spans(text).items())))
    known = F.concat(*(F.col(f"fixed.{kind}") for kind in PATTERNS))
    apart = F.filter(
        matches(text, LONG_STRING, len(PATTERNS)),
        lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    return found.withColumn("long", F.when(F.rlike(text, F.lit(LONG_STRING)), apart).otherwise(F.array().cast(SPANS)))


def made_random(spark: SparkSession, size: int) -> DataFrame:
    """``size`` random strings (``value``) of 43 characters or fewer, in the alphabets that keys and tokens use."""
    text = F.rtrim(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), F.lit("="))
    plain = F.translate(text, "+/", "")
    style = F.col("id") % 4
    return spark.range(size).select(F.when(style == 0, text).when(style == 1, F.lower(plain)).when(style == 2, F.upper(plain)).otherwise(plain).alias("value"))


def samples(scanned: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Labelled strings (``value``, ``random``) from scanned documents, up to ``size`` found ones of each label.

    Random ones are access key ids, hexadecimal numbers and a quarter of ``size`` made for this, as a corpus shows
    too few of the alphabets in which secrets come.  Long strings outside of any match are the ordinary ones, without
    those that a first pair of models finds likelier to be random: these are secrets themselves.  The smallest
    hashes are taken, whatever the order of the rows.
    """

    def some(spans: Column) -> DataFrame:
        values = scanned.select(F.explode(spans).alias("s")).select("s.value")
        return values.orderBy(F.xxhash64("value"), "value").limit(size)

    random = some(F.concat("fixed.access", "fixed.hex")).union(made_random(scanned.sparkSession, size // 4))
    random = saved(random.withColumn("random", F.lit(True)), "random")
    ordinary = saved(some(F.col("long")).withColumn("random", F.lit(False)), "ordinary")
    first = ratio_table(fit(random.union(ordinary)))
    return random.union(ordinary.filter(log_ratio(F.col("value"), first) <= 0))


def codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.ascii(c))


def char_class(code: int) -> int:
    """Letters are classes of their own; digits are one class, and so are all signs."""
    char = chr(code)
    return ord("0") if char.isdigit() else code if char.isalpha() else ord("+")


def fit(labelled: DataFrame) -> list[float]:
    """The log likelihood ratio, random to ordinary, of each pair of adjacent ASCII characters.

    ``labelled`` has rows (``value``, ``random``); null and one-letter values teach
    nothing.  Each pair of classes counts once more than seen, so unseen ones stay
    possible.  Without rows, all ratios are 0.  Only the counts of pairs reach the driver.
    """
    code = codes(F.col("value"))
    pair = F.zip_with(code, F.slice(code, F.lit(2), F.size(code)), lambda a, b: a * 128 + b)
    counted = labelled.select("random", F.explode(pair).alias("pair")).filter("pair >= 0").groupBy("random", "pair").count()
    kinds = sorted({char_class(c) for c in range(128)})
    seen = {label: {a: dict.fromkeys(kinds, 1.0) for a in kinds} for label in (True, False)}
    for random, pair_code, count in counted.collect():
        if pair_code < 128 * 128:
            seen[random][char_class(pair_code // 128)][char_class(pair_code % 128)] += count
    total = {label: {a: sum(row.values()) for a, row in rows.items()} for label, rows in seen.items()}

    def ratio(a: int, b: int) -> float:
        return math.log(seen[True][a][b] / total[True][a]) - math.log(seen[False][a][b] / total[False][a])

    return [round(ratio(char_class(a), char_class(b)), 3) for a in range(128) for b in range(128)]


def ratio_table(ratios: list[float]) -> Column:
    return F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")


def log_ratio(value: Column, table: Column) -> Column:
    """How much likelier a string is as a random one than as an ordinary one (natural logarithm)."""
    code = codes(value)
    each = F.zip_with(code, F.slice(code, F.lit(2), F.size(code)), lambda a, b: F.get(table, a * 128 + b))
    return F.aggregate(each, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))


def judged(scanned: DataFrame, ratios: list[float], margin: float = MARGIN) -> DataFrame:
    """Add ``spans``: all secrets as (start, kind, end, value), by start and kind."""
    table = ratio_table(ratios)
    found = F.concat(*(F.col(f"fixed.{kind}") for kind in PATTERNS), F.filter("long", lambda s: log_ratio(s["value"], table) >= margin))
    return scanned.withColumn("spans", F.array_sort(found))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every stretch that spans cover replaced by ``mark``."""
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def cut(done: Column, span: Column) -> Column:
        kept = F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(
            F.when(span["start"] >= done["at"], F.concat(done["parts"], kept)).otherwise(done["parts"]).alias("parts"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    def join(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, join)).otherwise(text)


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ","
    )


def secret_digests(scanned: DataFrame, ratios: list[float]) -> DataFrame:
    """Per document: how many secrets of each fixed kind, a digest of their spans, and all spans."""
    fixed = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return judged(scanned, ratios).select(
        "doc_id",
        *(F.size(f"fixed.{kind}").cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(describe(fixed), 256).alias("base_sha256"),
        describe(F.col("spans")).alias("spans"),
    )
