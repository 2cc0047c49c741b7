"""How the audiences of a nation's hosts add up and overlap.

Both jobs start from the distinct (nation, host, uid) visits, kept as a table in
the shared folder. All nations are worked on at once, and no step groups by
nation alone before rows are counted, so a nation or a user id with a large share
of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webreach.operators.counting import GROUP
from webreach.sources.tables import keep_table

PLAN = "nation string, step int, host string, new_users bigint"
#: Hosts of one user that a task pairs up with the user's later ones.
BLOCK = 256


def distinct_audience(visits: DataFrame) -> DataFrame:
    """The distinct ``nation, host, uid`` of visits, without host ''."""
    return visits.where("host != '' AND uid IS NOT NULL").select(*GROUP, "uid").distinct()


def reach_plan(visits: DataFrame, max_hosts: int) -> DataFrame:
    """Per nation, up to ``max_hosts`` hosts, each the one that adds the most users to those before it.

    Greedy maximum coverage in one pass per step: count each host's users that no
    earlier host has, take the largest count of every nation (ties go to the lower
    host name), and drop the users that these hosts reach. What is left is written
    after each step and shrinks from step to step. It stops early when no users are left.
    """
    spark = visits.sparkSession
    left = keep_table(distinct_audience(visits), "reach_plan")
    steps = [spark.createDataFrame([], PLAN)]
    for step in range(1, max_hosts + 1):
        counts = left.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("new_users"))
        best = counts.groupBy("nation").agg(F.min(F.struct(-F.col("new_users"), "host")).alias("best"))
        chosen = best.select("nation", F.lit(step).alias("step"), "best.host", (-F.col("best.col1")).alias("new_users"))
        chosen = keep_table(chosen, "reach_plan")
        if chosen.isEmpty():
            break
        steps.append(chosen)
        if step < max_hosts:
            reached = left.join(chosen.select(*GROUP), GROUP).select("nation", "uid")
            left = keep_table(left.join(reached, ["nation", "uid"], "left_anti"), "reach_plan")
    plan = steps[0]
    for chosen in steps[1:]:
        plan = plan.unionByName(chosen)
    upto = Window.partitionBy("nation").orderBy("step")  # at most max_hosts rows
    return plan.select("nation", "step", "host", "new_users", F.sum("new_users").over(upto).alias("reached"))


def audience_overlap(visits: DataFrame, threshold: int) -> DataFrame:
    """Pairs of a nation's hosts with more than ``threshold`` common users, with their number and the Jaccard similarity.

    Pairs are found by prefix filtering. Users are ordered by the number of hosts
    they visit in the nation, and each host sets its last ``threshold`` users in
    this order aside. Two hosts with more common users than that still share one
    of the others, so only those are joined. An id that visits every host is set
    aside by all of them and never pairs them up. The users set aside are looked up
    afterwards for the pairs found, which makes the count exact.

    Hosts and users are numbered, and a user's hosts and a host's partners travel as
    one array each. A lookup sends a host's partners to each user that it set aside,
    not a row for each pair and user.
    """
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    audience = keep_table(distinct_audience(visits), "audience_overlap")
    sizes = audience.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("users")).where(F.col("users") > threshold)
    hosts = keep_table(sizes.withColumn("no", F.monotonically_increasing_id()), "audience_overlap")
    lists = audience.join(hosts.select(*GROUP, "no"), GROUP).groupBy("nation", "uid").agg(F.collect_list("no").alias("hosts"))
    # Users of one host cannot be common to two.
    lists = lists.where(F.size("hosts") > 1).select(F.monotonically_increasing_id().alias("user"), "hosts")
    lists = keep_table(lists, "audience_overlap")

    last = Window.partitionBy("host").orderBy(F.desc("n"), F.desc("user"))
    ranked = lists.select("user", F.size("hosts").alias("n"), F.explode("hosts").alias("host")).withColumn("_at", F.row_number().over(last))
    aside = ranked.where(F.col("_at") <= threshold).groupBy("user").agg(F.collect_list("host").alias("aside"))
    none = F.array().cast("array<bigint>")
    users = lists.join(aside, "user", "left").withColumn("aside", F.coalesce("aside", none))
    users = keep_table(users.select("user", "aside", F.array_sort(F.array_except("hosts", "aside")).alias("others")), "audience_overlap")

    pairs = keep_table(_pairs(users).groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")), "audience_overlap")

    both = pairs.select("a", "b").unionAll(pairs.select("b", "a")).toDF("host", "partner")
    partners = both.groupBy("host").agg(F.collect_list("partner").alias("partners"))
    asked = users.select("user", F.explode("aside").alias("host")).join(partners, "host")
    # Where both hosts set the user aside, only the lower one counts it.
    met = F.concat(F.array_intersect("partners", "others"), F.filter(F.array_intersect("partners", "aside"), lambda other: other > F.col("host")))
    more = asked.join(users.where(F.size("aside") > 0), "user").select("host", F.explode(met).alias("other"))
    more = more.groupBy(F.least("host", "other").alias("a"), F.greatest("host", "other").alias("b")).agg(F.count(F.lit(1)).alias("common"))
    common = pairs.unionByName(more).groupBy("a", "b").agg(F.sum("common").alias("shared")).where(F.col("shared") > threshold)

    for side in ("a", "b"):
        common = common.join(hosts.select(F.col("no").alias(side), F.struct("nation", "host", "users").alias(f"_{side}")), side)
    either = F.col("_a.users") + F.col("_b.users") - F.col("shared")
    return common.select(
        "_a.nation",
        F.least("_a.host", "_b.host").alias("host_a"),
        F.greatest("_a.host", "_b.host").alias("host_b"),
        "shared",
        (F.col("shared") / either).alias("similarity"),
    )


def _pairs(users: DataFrame) -> DataFrame:
    """Every two of a user's sorted ``others`` as ``a < b``. Long lists are cut into blocks, which many tasks pair up."""
    tasks = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = users.where(F.size("others") > 1).select("user", "others", F.explode(F.sequence(F.lit(1), F.size("others"), F.lit(BLOCK))).alias("start"))
    blocks = blocks.repartition(tasks, "user", "start").select(F.expr("slice(others, start, size(others))").alias("rest"))
    firsts = blocks.select("rest", F.posexplode(F.slice("rest", 1, BLOCK)).alias("at", "a"))
    return firsts.select("a", F.explode(F.expr("slice(rest, at + 2, size(rest))")).alias("b"))
