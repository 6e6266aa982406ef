"""Networks of names and hashtags: influence by mentions, and groups by common use.

Both are computed in rounds of joins and partial aggregates over tables of links.
Each round is checkpointed, so plans stay small and an executor's loss costs one
round; the driver only sees the few numbers that a stop rule needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import checkpoint, stored


def mention_influence(pairs: DataFrame, share: float = 0.85, precision: float = 1e-6) -> DataFrame:
    """``name`` and ``influence`` from ``pairs`` (author, mentioned, n_posts); influences sum to 1.

    A name hands ``share`` of its influence on to the names it mentions, in proportion
    to ``n_posts``, or to all names alike where it mentions none but itself; the rest of all
    influence is spread evenly. Every name's result is within ``precision`` times its
    exact value. That follows from the stop rule: let b be the even part that each
    name gets. A round changes a name by at most ``precision`` * b; all later changes
    are what the network makes of this one, as the exact influences are what it makes of
    b, so they stay below ``precision`` times the exact influence.
    """
    links = pairs.where("author != mentioned").select(F.col("author").alias("from"), F.col("mentioned").alias("to"), "n_posts")
    total = links.groupBy("from").agg(F.sum("n_posts").alias("total"))
    links = checkpoint(links.join(total.hint("merge"), "from").select("from", "to", (F.col("n_posts") / F.col("total")).alias("part")))
    names = pairs.select(F.explode(F.array("author", "mentioned")).alias("name")).distinct()
    names = names.join(total.select(F.col("from").alias("name"), F.lit(False).alias("silent")).hint("merge"), "name", "left")
    names = checkpoint(names.select("name", F.coalesce("silent", F.lit(True)).alias("silent")))
    n = names.count()
    if n == 0:
        return names.select("name", F.lit(0.0).alias("influence"))
    now = names.withColumns({"influence": F.lit(1.0 / n), "change": F.lit(1.0)})
    while True:
        seen = now.agg(F.sum(F.when(F.col("silent"), F.col("influence"))).alias("silent"), F.max("change").alias("change")).first()
        if seen["change"] <= precision * (1 - share) / n:
            return now.select("name", "influence")
        # a broadcast would pass the names through the driver, again in every round
        given = links.join(now.select(F.col("name").alias("from"), "influence").hint("merge"), "from")
        given = given.groupBy(F.col("to").alias("name")).agg(F.sum(F.col("influence") * F.col("part")).alias("given"))
        even = (1 - share + share * (seen["silent"] or 0.0)) / n
        moved = now.join(given.hint("merge"), "name", "left").withColumn("new", F.lit(even) + share * F.coalesce("given", F.lit(0.0)))
        now = checkpoint(moved.select("name", "silent", F.col("new").alias("influence"), F.abs(F.col("new") - F.col("influence")).alias("change")))


def hashtag_links(tags: DataFrame, times_chance: int = 2) -> DataFrame:
    """``a``, ``b`` and ``weight``, both ways, for hashtags used together ``times_chance`` times as often as chance has it.

    ``tags`` has an array of distinct hashtags for each status (``tags``). Pairs are taken within
    a status only, whose length bounds them.
    """
    both = F.transform("tags", lambda a: F.transform(F.filter("tags", lambda b: b != a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = checkpoint(tags.where(F.size("tags") > 1).select(F.inline(F.flatten(both))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight")))
    degree = pairs.groupBy("a").agg(F.sum("weight").alias("degree"))
    whole = pairs.agg(F.sum("weight").alias("n")).first()["n"] or 0
    found = pairs.join(degree.withColumnRenamed("degree", "d_a"), "a").join(degree.select(F.col("a").alias("b"), F.col("degree").alias("d_b")), "b")
    exact = [F.col(c).cast("decimal(19,0)") for c in ("weight", "d_a", "d_b")]  # products of counts outgrow 64 bits
    return found.where(F.lit(whole).cast("decimal(19,0)") * exact[0] >= times_chance * exact[1] * exact[2]).select("a", "b", "weight")


def communities(names: DataFrame, links: DataFrame, rounds: int = 50) -> DataFrame:
    """``name``, ``community`` and ``size`` by label propagation over ``links`` (a, b, weight; both ways).

    Every name starts in a group of its own. In each round all linked names choose at once
    the group with the greatest sum of link weights to its members; their present group gets the
    weight of their heaviest link on top, which keeps two names from swapping groups forever.
    Ties go to the group that comes first in code-point order, so the result doesn't
    depend on partitioning. Rounds end when one changes nothing.
    """
    links = checkpoint(links)
    heaviest = links.groupBy("a").agg(F.max("weight").alias("bonus"))
    now = checkpoint(heaviest.select(F.col("a").alias("name"), F.col("a").alias("community"), "bonus", F.lit(True).alias("moved")))
    for _ in range(rounds):
        groups = now.select(F.col("name").alias("b"), "community")
        votes = links.join(groups, "b").select(F.col("a").alias("name"), "community", "weight")
        votes = votes.union(now.select("name", "community", F.col("bonus").alias("weight")))
        sums = votes.groupBy("name", "community").agg(F.sum("weight").alias("weight"))
        best = sums.groupBy("name").agg(F.min_by("community", F.struct(-F.col("weight"), "community")).alias("best"))
        now = checkpoint(now.join(best, "name").select("name", F.col("best").alias("community"), "bonus", (F.col("best") != F.col("community")).alias("moved")))
        if not now.where("moved").limit(1).count():
            break
    found = names.join(now.select("name", "community"), "name", "left").withColumn("community", F.coalesce("community", "name"))
    return found.join(found.groupBy("community").agg(F.count(F.lit(1)).alias("size")), "community").select("name", "community", "size")


def coordinated_authors(uses: DataFrame, seconds: int = 600, share: int = 1000) -> DataFrame:
    """author_a, author_b, n_hashtags: on how many hashtags two authors post within ``seconds`` of each other.

    ``uses`` has author, hashtag and created_at. Time is cut into slots of that length. Two authors who
    use a hashtag in the same slot meet, whenever in it they do; those in neighbouring slots meet when
    the last use in the earlier slot and the first in the later one are near enough. So each author needs one row
    per hashtag and slot, however often they post. Where a hashtag has more than ``share`` authors
    in a slot, they are split into parts of about that size, each compared with all the others in a task of its own.
    """
    width = seconds * 1_000_000
    at = F.unix_micros("created_at")
    slots = uses.select("hashtag", "author", (at - F.pmod(at, F.lit(width))).alias("slot"), at.alias("at"))
    slots = stored(slots.groupBy("hashtag", "slot", "author").agg(F.min("at").alias("first"), F.max("at").alias("last")), "hashtag-slots")
    crowded = slots.groupBy("hashtag", "slot").agg(F.ceil(F.count(F.lit(1)) / share).cast("int").alias("parts")).where("parts > 1")
    crowded = stored(crowded, "crowded-slots")
    parts = F.coalesce("parts", F.lit(1))
    earlier = slots.join(crowded, ["hashtag", "slot"], "left").select(
        "hashtag", "slot", F.pmod(F.xxhash64("author"), parts).cast("int").alias("part"), F.col("author").alias("a"), "last"
    )
    later = slots.select("hashtag", F.explode(F.array("slot", F.col("slot") - width)).alias("meets"), "slot", F.col("author").alias("b"), "first")
    later = later.select("hashtag", F.col("meets").alias("slot"), (F.col("slot") == F.col("meets")).alias("same"), "b", "first")
    later = later.join(crowded, ["hashtag", "slot"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    meet = F.when(F.col("same"), F.col("a") < F.col("b")).otherwise((F.col("a") != F.col("b")) & (F.col("first") - F.col("last") <= width))
    pairs = earlier.join(later, ["hashtag", "slot", "part"]).where(meet)
    pairs = pairs.select("hashtag", F.least("a", "b").alias("author_a"), F.greatest("a", "b").alias("author_b"))
    return pairs.groupBy("author_a", "author_b").agg(F.count_distinct("hashtag").alias("n_hashtags"))
