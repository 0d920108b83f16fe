"""Projects that share backers: a top-k join of sets by similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdspark.operators.ranking import number_rows
from crowdspark.operators.validate import everywhere, written
from crowdspark.sources.store import Platform

#: Backers of more projects than this are left to the second step.
ACTIVE = 1000
#: Projects with more backers than this, and than one pledge in so many, are compared from the other side.
POPULAR = 1000
#: The longest lists of backed projects are sent to every executor, up to so many projects in all (some 100 MB).
LISTED = 10_000_000
#: Pairs of a project and another's backer that one task counts.
COUNTED = 4_000_000


def _similarity(shared: str) -> Column:
    return F.expr(f"double({shared}) / (size + other_size - ({shared}))")


def _both_ways(pairs: DataFrame) -> DataFrame:
    names = {"id": "other_id", "other_id": "id", "size": "other_size", "other_size": "size", "busy": "other_busy", "other_busy": "busy"}
    turned = pairs.select(*(F.col(names.get(c, c)).alias(c) for c in pairs.columns))
    return pairs.unionByName(turned)


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "other_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every two projects that a backer has in common, once for each such backer, the smaller id first."""
    found = left.select("email", F.col("id").alias("_a")).join(right.select("email", F.col("id").alias("_b")), "email")
    found = found.filter("_a != _b")
    return found.select(F.least("_a", "_b").alias("id"), F.greatest("_a", "_b").alias("other_id"))


def _nearest(backs: DataFrame, k: int, popular: int, listed: int) -> DataFrame:
    """The ``k`` most similar projects of each, from the lists of projects that each backer has.

    A project gets the lists of its backers and counts the others in them, so pairs are never shuffled, only lists.
    The longest ones would be sent most often; these are broadcast once instead, and named by their backer.
    A popular project would get too many lists in one task.  It only gets the more popular projects of each; the others
    count what they share with it, and each task passes on the best ``k`` of these.

    A project is one number in here, its size before its place in the order of ids.
    """
    sizes = number_rows(backs.groupBy("id").agg(F.count("*").alias("size")), [F.col("id").asc()], "place")
    projects = written(sizes.select("id", F.expr("shiftleft(size, 32) + place").alias("project")), "projects")
    lists = backs.join(everywhere(projects), "id").groupBy("email").agg(F.collect_list("project").alias("others"))
    lists = written(lists.select("others", F.monotonically_increasing_id().alias("backer")), "lists")
    # No more rows than lengths that differ, so about the square root of the number of pledges.
    lengths = lists.groupBy(F.size("others").alias("n")).agg(F.count("*").alias("lists")).orderBy(F.desc("n")).collect()
    longest, total = 0, 0
    for n, count in lengths:
        total += n * count
        if total > listed:
            longest = n
            break
    pledges, pairs = sum(n * count for n, count in lengths), sum(n * n * count for n, count in lengths)
    least = max(popular, pledges // POPULAR) + 1 << 32  # the smallest number of a popular project

    long = F.broadcast(lists.filter(F.size("others") > longest).withColumnRenamed("others", "long"))
    is_long = F.size("others") > longest
    sent = lists.select(F.explode("others").alias("a"), "others", F.when(is_long, F.col("backer")).alias("backer"))
    own = F.expr(f"if(backer is not null, null, if(a < {least}, others, filter(others, b -> b > a)))")
    sent = sent.select("a", own.alias("others"), "backer").filter("backer is not null or size(others) > 0")
    met = sent.repartition(pairs // COUNTED + 1, "a").join(long, "backer", "left")
    met = met.select("a", F.explode(F.coalesce("others", "long")).alias("b")).filter(f"a != b and (a < {least} or b > a)")
    counted = met.groupBy("a", "b").agg(F.count("*").alias("shared"))
    similarity = F.expr("double(shared) / (shiftright(a, 32) + shiftright(b, 32) - shared)")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("a").orderBy(F.desc("similarity"), F.expr("b & 4294967295"))
        return found.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    turned = counted.filter(f"b >= {least} and b > a").select(F.col("b").alias("a"), F.col("a").alias("b"), "shared")
    found = best(counted.filter(f"a < {least}")).unionByName(
        best(counted.filter(f"a >= {least}").unionByName(turned))
    )
    mine = everywhere(projects.select("id", F.col("project").alias("a")))
    other = everywhere(projects.select(F.col("id").alias("other_id"), F.col("project").alias("b")))
    return found.join(mine, "a").join(other, "b").select("id", "rank", "other_id", "shared", "similarity")


def related_projects(
    p: Platform, k: int = 10, active: int = ACTIVE, popular: int = POPULAR, listed: int = LISTED
) -> DataFrame:
    """For each project, the ``k`` others whose backers are most like its own: ``id``, ``rank``, ``other_id``, ``shared``, ``similarity``.

    Similarity is the number of shared backers divided by that of all backers of the two.  All pledges count.
    Ties rank by ``other_id``.

    A backer of n projects makes n * n / 2 pairs, so counting them all would grow with the square of the most active
    ones.  The first step leaves these out; a project's k-th best similarity so far is a bound that its final
    list can't fall below.  A pair that shares only active backers must share enough of them to reach this bound.
    So all but a few of a project's active backers, the least active ones, can be passed over when
    further pairs are looked for.  Only pairs that can still reach the bound are then counted in full.
    """
    backs = p.backs.select("id", "email")
    degrees = backs.groupBy("email").agg(F.count("*").alias("projects")).filter(F.col("projects") > active)
    busy_backers = written(degrees, "busy-backers")
    if busy_backers.isEmpty():
        return _nearest(backs, k, popular, listed)
    busy = written(backs.join(busy_backers, "email"), "busy")
    calm = backs.join(busy_backers, "email", "left_anti")
    sizes = backs.groupBy("id").agg(F.count("*").alias("size"))
    sizes = sizes.join(busy.groupBy("id").agg(F.count("*").alias("busy")), "id", "left")
    sizes = written(sizes.select("id", "size", F.coalesce("busy", F.lit(0)).alias("busy")), "sizes")

    def sized(pairs: DataFrame) -> DataFrame:
        other = sizes.select(F.col("id").alias("other_id"), F.col("size").alias("other_size"), F.col("busy").alias("other_busy"))
        return pairs.join(sizes, "id").join(other, "other_id")

    again = calm.select("email", F.col("id").alias("other_id"))
    counted = calm.join(again, "email").filter("id < other_id").groupBy("id", "other_id").agg(F.count("*").alias("shared"))
    counted = written(counted, "counted")
    known = _both_ways(sized(counted)).withColumn("similarity", _similarity("shared"))
    bound = _ranked(known, k).filter(F.col("rank") == k).select("id", F.col("similarity").alias("bound"))
    bound = written(sizes.join(bound, "id", "left").select("id", F.coalesce("bound", F.lit(0.0)).alias("bound"), "size"), "bounds")
    # Of all backers, the calm ones first: two projects that share m share one of all but the last m - 1.
    least = F.ceil(F.col("bound") * F.col("size") - 1e-9)
    order = Window.partitionBy("id").orderBy(F.desc("projects"), "email")
    telling = busy.withColumn("last", F.row_number().over(order)).join(bound, "id").filter(F.col("last") >= least)
    possible = _pairs(telling, busy).distinct().join(counted, ["id", "other_id"], "left_anti").withColumn("shared", F.lit(0))
    most = "shared + least(busy, other_busy)"
    reachable = (
        _both_ways(sized(counted.unionByName(possible)))
        .join(bound.select("id", "bound"), "id")
        .filter(_similarity(most) >= F.col("bound"))
        .select(F.least("id", "other_id").alias("id"), F.greatest("id", "other_id").alias("other_id"), "shared")
        .distinct()
    )
    reachable = written(reachable, "reachable")
    few, many = sized(reachable).select(
        F.expr("if(busy <= other_busy, id, other_id)").alias("few"),
        F.expr("if(busy <= other_busy, other_id, id)").alias("many"),
    ), busy.select(F.col("id").alias("many"), "email")
    more = few.join(busy.select(F.col("id").alias("few"), "email"), "few").join(many, ["many", "email"])
    more = more.groupBy(F.least("few", "many").alias("id"), F.greatest("few", "many").alias("other_id")).agg(F.count("*").alias("more"))
    counted = reachable.join(more, ["id", "other_id"], "left").select(
        "id", "other_id", (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared")
    ).filter("shared > 0")
    pairs = _both_ways(sized(counted)).withColumn("similarity", _similarity("shared"))
    return _ranked(pairs, k).select("id", "rank", "other_id", "shared", "similarity")
