"""Group unmatched food names into variant families for catalog curation.

Two name keys are linked when one contains the other; families are the connected components.
Links come from an equi-join on short pieces of the keys (no pairwise scan), and
components from iterative minimum-label propagation, each round a join plus a grouped ``min``
written under the shared checkpoint folder so the lineage never grows with the rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.keys import name_key
from platewise.operators.matching import MATCH_NONE
from platewise.storage import fresh_dir

PIECE_LENGTH = 8


def unmatched_keys(history: DataFrame) -> DataFrame:
    """(key, analyses) for non-empty keys of unmatched history rows."""
    return (
        history.filter((F.col("match_type") == MATCH_NONE) & F.col("name").isNotNull())
        .withColumn("key", name_key(F.col("name")))
        .filter(F.col("key") != "")
        .groupBy("key")
        .agg(F.count("*").alias("analyses"))
    )


def _pieces(key: Column, length: Column) -> Column:
    """All substrings of ``key`` that have this length."""
    return F.transform(F.sequence(F.lit(1), F.length(key) - length + 1), lambda i: F.substring(key, i, length))


def containment_links(keys: DataFrame) -> DataFrame:
    """(a, b) with b a proper substring of a, both keys.

    A key is looked up by its rarest piece of PIECE_LENGTH characters (a shorter key by itself)
    among the pieces of all keys, so the work grows with the length of a name, not its square.
    Spark takes the pieces for as small as the keys they are from and would send all of them through
    its driver to every executor, so these joins are hinted to shuffle."""
    key = F.col("key")
    longest = F.least(F.length(key), F.lit(PIECE_LENGTH))
    held = F.flatten(F.transform(F.sequence(F.lit(1), longest), lambda length: _pieces(key, length)))
    holders = keys.select(key.alias("a"), F.explode(F.array_distinct(held)).alias("piece"))
    counts = holders.groupBy("piece").agg(F.count("*").alias("holders"))
    own = keys.select(key.alias("b"), F.explode(_pieces(key, longest)).alias("piece")).join(counts.hint("merge"), "piece")
    rarest = own.groupBy("b").agg(F.min(F.struct("holders", "piece"))["piece"].alias("piece"))
    found = holders.hint("merge").join(rarest, "piece")
    return found.filter((F.col("a") != F.col("b")) & F.col("a").contains(F.col("b"))).select("a", "b")


def connected_components(nodes: DataFrame, links: DataFrame, work_dir: str) -> DataFrame:
    """(key, group_key) where group_key is the smallest key of the node's component.

    Each round every node takes the smallest label among itself and its neighbours, then the
    label of that label; rounds repeat until no label changes. Labels are written to
    ``work_dir`` each round."""
    spark = nodes.sparkSession
    both_ways = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels_path = f"{work_dir}/labels-0"
    nodes.select("key", F.col("key").alias("label")).write.parquet(labels_path)
    labels = spark.read.parquet(labels_path)
    round_no = 0
    while True:
        round_no += 1
        offered = both_ways.join(labels.withColumnRenamed("key", "b"), "b").select(F.col("a").alias("key"), "label")
        best = labels.unionByName(offered).groupBy("key").agg(F.min("label").alias("label"))
        # Pointer jumping: a node also takes its label's label, which halves the distance to
        # the component minimum every round.
        jumped = best.join(
            best.select(F.col("key").alias("label"), F.col("label").alias("_via")), "label"
        ).select("key", F.least("label", "_via").alias("label"))
        path = f"{work_dir}/labels-{round_no}"
        jumped.write.parquet(path)
        new_labels = spark.read.parquet(path)
        changed = new_labels.join(labels.withColumnRenamed("label", "_old"), "key").filter(
            F.col("label") != F.col("_old")
        )
        labels = new_labels
        if changed.limit(1).count() == 0:
            return labels.withColumnRenamed("label", "group_key")


def name_variant_groups(history: DataFrame) -> DataFrame:
    """Unmatched name keys with their family (smallest key), family size and analyses."""
    keys = unmatched_keys(history)
    work = fresh_dir(history.sparkSession, "variant-groups")
    keys.write.parquet(f"{work}/keys")
    keys = history.sparkSession.read.parquet(f"{work}/keys")
    containment_links(keys).write.parquet(f"{work}/links")  # every round of the components reads them
    groups = connected_components(keys.select("key"), history.sparkSession.read.parquet(f"{work}/links"), work)
    sizes = groups.groupBy("group_key").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_key").join(keys, "key").select("key", "group_key", "group_size", "analyses")
