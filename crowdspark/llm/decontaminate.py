"""Find passages of a benchmark in training documents, tolerating substituted words.

Each mask picks some of the positions in a stretch of words and ignores the rest.  A
stretch whose ignored words were replaced still has the same hash.  Documents and
benchmark meet on these hashes, and each meeting proposes one alignment of an item
with a document, which is verified word by word.  All work is done in Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Positions that each mask compares. In items of 12 words or more, one of them avoids the replaced words, wherever they are.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 4, 5, 8))
#: Items under ``SHORT`` words need these too. They match more by chance, so other items do without.
SHORT = 12
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
#: Words in a stretch that must overlap (all of them for shorter items), and the share that must agree.
STRETCH = 13
AGREE = 0.8
#: Hashes of the benchmark that are broadcast at most (about 100 MB); with more, both sides are shuffled.
BROADCAST_HASHES = 2_000_000

SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Lower-case words between ASCII white space; a null or blank text has none."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE)
    return F.filter(split, lambda w: w != "")


def seeds(df: DataFrame, kept: list[str], masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """The columns ``kept`` for each word position and mask that fits there, with ``at`` and the hash ``key``.

    The outer explode keeps the optimizer from splitting each text a second time, for a
    filter; a row without a position or hash has a null ``key``.
    """
    some = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    placed = df.select(*{"words": None, **dict.fromkeys(kept)}, F.explode_outer(some).alias("at"))
    keys = []
    for mask in masks:
        picked = [F.get("words", F.col("at") + i) for i in mask]
        keys.append(F.when(F.col("at") + mask[-1] < F.size("words"), F.xxhash64(F.lit(sum(1 << i for i in mask)), *picked)))
    return placed.select(*kept, "at", F.explode_outer(F.array(*keys)).alias("key"))


def overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    Returns ``doc_id``, ``item_id``, ``first_word`` (of the item's place in the document,
    from 0; negative if the document starts inside the item) and ``agreeing`` (the most words
    that agree within a stretch), one row per pair, for its best alignment.  A passage
    counts if ``AGREE`` of the words agree within ``STRETCH`` words, or within the whole item
    if that is shorter.  Items under five words, null or empty texts match nothing.  Only the
    named columns are read; repeated rows give no further pairs.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") >= len(MASKS[0]))
    sized = items.withColumn("item_size", F.size("words"))
    short = sized.filter(F.col("item_size") < SHORT)
    item_seeds, masks = seeds(sized, ["item_id", "item_size"]), MASKS
    if not short.isEmpty():
        item_seeds = item_seeds.union(seeds(short, ["item_id", "item_size"], SHORT_MASKS))
        masks += SHORT_MASKS
    item_seeds = item_seeds.filter("key is not null").withColumnRenamed("at", "item_at").distinct()
    texts = documents.select("doc_id", words(F.col("text")).alias("words"))
    first = (F.col("at") - F.col("item_at")).alias("first_word")
    pair = ["doc_id", "item_id", "first_word"]
    if item_seeds.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
        hits = seeds(texts, ["doc_id", "words"], masks).join(F.broadcast(item_seeds), "key")
        hits = hits.select("doc_id", "item_id", first, "item_size", "words")
    else:
        hits = seeds(texts, ["doc_id"], masks).filter("key is not null").join(item_seeds, "key")
        hits = hits.select("doc_id", "item_id", first, "item_size").distinct().join(texts, "doc_id")
    before = F.least(F.col("first_word"), F.lit(0))
    there = F.slice("words", F.greatest(F.col("first_word"), F.lit(0)) + 1, F.col("item_size") + before)
    aligned = hits.select(*pair, there.alias("there")).dropDuplicates(pair)
    compared = aligned.join(items, "item_id").withColumn(
        "same",
        F.zip_with(
            F.slice("words", F.greatest(-F.col("first_word"), F.lit(0)) + 1, F.size("words")),
            "there",
            lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"),
        ),
    )
    stretch = F.least(F.lit(STRETCH), F.size("words"))
    sums = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("same") - stretch + 1, F.lit(1))),
        lambda i: F.aggregate(F.slice("same", i, stretch), F.lit(0), lambda s, x: s + x),
    )
    return (
        compared.select("doc_id", "item_id", "first_word", F.array_max(sums).alias("agreeing"), stretch.alias("stretch"))
        .filter(F.col("agreeing") >= F.col("stretch") * AGREE)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("first_word", "agreeing"), F.struct("agreeing", -F.col("first_word"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
