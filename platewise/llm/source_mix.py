"""Mixing document sources along a curriculum whose source weights change during training.

Each source has a schedule: its weight at some points of training time (0 to 1), linear between
them. The area under the schedule is the source's weight in the mix. Words are shared out by these
weights, but no source gives more than `max_passes` times its own words; what it can't give goes
to the others by weight. The documents of a source are lined up in a fixed random order, pass
after pass, until its target is reached, so that easy and hard ones are taken alike.

The copies taken are then used from easy to hard. Each reading level of a source gets the stretch of
the source's demand that its share of words asks for, behind the easier levels, and a copy stands
where that demand is reached in training time. Within a level, copies keep their random order.
Sorting by that position gives the training order.

A null source is a source of its own. Documents without words (null or empty text) are never
taken. An empty table gives an empty mix. Rows that repeat count as documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK_ROWS = 10_000
"""Running totals are kept per block of about this many documents, however large a source is."""


NO_SOURCE = "~"
"""Stands for a null source; it sorts behind all others, which begin with an equals sign."""


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def reading_level(text: Column | str, size: Column) -> Column:
    """How hard a text of `size` words is to read, from 1 to 14; 1 for texts without words.

    These are the grades of the automated readability index, which grows with the characters a word
    and the words a sentence. A text without a full stop is one sentence.
    """
    characters = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
    sentences = F.greatest(F.lit(1), F.regexp_count(text, F.lit(r"[.!?][\x20\x09-\x0D]|[.!?]$|[\u3002\uFF01\uFF1F]")))
    index = 4.71 * characters / size + 0.5 * size / sentences - 21.43
    return F.when(size > 0, F.greatest(F.lit(1), F.least(F.lit(14), F.ceil(index)))).otherwise(1).cast("int")


def ranked_schedules(sources: DataFrame, weights: tuple[float, ...], drift: float) -> DataFrame:
    """Schedules (source, time, weight) for sources by code point, null last, weights repeating.

    The first of the weights fades during training by the share `drift` to either side of its
    mean, the last one grows likewise, and those between stay as they are.
    """
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    place = F.pmod(rank, F.lit(len(weights)))
    mean = F.element_at(F.array(*map(F.lit, weights)), place + 1)
    lean = F.when(place == 0, drift).when(place == len(weights) - 1, -drift).otherwise(0.0)
    knots = F.array(
        F.struct(F.lit(0.0).alias("time"), (mean * (1 + lean)).alias("weight")),
        F.struct(F.lit(1.0).alias("time"), (mean * (1 - lean)).alias("weight")),
    )
    return sources.select("source", knots.alias("knots")).select("source", F.inline("knots"))


def integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Per source, its total weight and the linear pieces of its schedule with the area before each."""
    order = W.partitionBy("source").orderBy("time")
    after = F.lead(F.struct("time", "weight")).over(order)
    span = after["time"] - F.col("time")
    pieces = schedules.select(
        "source",
        F.col("time").alias("start"),
        F.col("weight").alias("height"),
        ((after["weight"] - F.col("weight")) / span).alias("slope"),
        (span * (after["weight"] + F.col("weight")) / 2).alias("own"),
    ).filter("own > 0")
    before = F.sum("own").over(W.partitionBy("source").orderBy("start")) - F.col("own")
    return (
        pieces.withColumn("area", before)
        .groupBy("source")
        .agg(
            F.sum("own").alias("weight"),
            F.array_sort(F.collect_list(F.struct("area", "start", "height", "slope"))).alias("pieces"),
        )
    )


def reach_time(area: Column, pieces: Column) -> Column:
    """Training time at which the area under a schedule reaches `area`."""
    piece = F.element_at(F.filter(pieces, lambda p: (p["area"] <= area) | (p["area"] == 0)), -1)
    rest = area - piece["area"]
    root = F.sqrt(F.greatest(F.lit(0.0), piece["height"] ** 2 + 2 * piece["slope"] * rest))
    return F.when(rest <= 0, piece["start"]).otherwise(piece["start"] + 2 * rest / (piece["height"] + root))


def source_targets(sources: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Add `target`, the words to take from each source (with source_size and weight).

    All sources below their limit get words in proportion to their weight, at one common rate.
    """
    most = F.col("source_size") * max_passes
    by_limit = W.orderBy((most / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    earlier, later = by_limit.rowsBetween(W.unboundedPreceding, -1), by_limit.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    rate = left / F.sum("weight").over(later)  # if all sources up to here give what they can
    rated = sources.withColumn("rate", F.when(rate <= most / F.col("weight"), rate))
    common = F.max("rate").over(everything)  # it falls from the first that holds
    target = F.least(most.cast("double"), F.coalesce(common * F.col("weight"), most.cast("double")))
    return rated.withColumn("target", target).drop("rate")


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
    max_passes: int = 2, drift: float = 0.4, seed: int = 1,
) -> DataFrame:
    """Decide how often and where in training each document is used.

    `documents` has doc_id, source, size (in words) and level (how hard it is, a small number; if
    there is no such column, all are alike). All its columns are returned in the struct `row`, beside
    source_size, target, taken (words, repeats counted) and positions (training time of each copy,
    empty if the document isn't used).
    """
    blocks = documents.count() // BLOCK_ROWS + 1
    place = F.xxhash64("doc_id", F.lit(seed))
    # A key without nulls lets the join below use the documents as the window has dealt them out.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(NO_SOURCE))
    level = F.coalesce("level", F.lit(0)) if "level" in documents.columns else F.lit(0)
    rows = documents.select(
        F.struct(*documents.columns).alias("row"), source.alias("source"), "size", level.alias("level"), place.alias("place"),
        F.pmod(F.shiftrightunsigned(place, 16), F.lit(blocks)).alias("block"),
    )
    sizes = rows.groupBy("source", "block", "level").agg(F.sum("size").alias("words"))
    totals = sizes.groupBy("source", "block").agg(F.sum("words").alias("block_size"))
    levels = sizes.groupBy("source", "level").agg(F.sum("words").alias("words"))
    easier = F.sum("words").over(W.partitionBy("source").orderBy("level")) - F.col("words")
    sources = levels.withColumn("easier", easier).groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.map_from_entries(F.collect_list(F.struct("level", F.struct("easier", "words")))).alias("levels"),
    )
    schedules = integrate_schedules(ranked_schedules(sources, weights, drift))
    sources = source_targets(sources.join(schedules, "source"), share, max_passes)
    offset = F.sum("block_size").over(W.partitionBy("source").orderBy("block")) - F.col("block_size")
    totals = totals.withColumn("offset", offset).join(sources, "source").drop("block_size")

    in_block = W.partitionBy("source", "block").orderBy("place", "row.doc_id", "size")
    before = F.sum("size").over(in_block.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    joined = rows.withColumn("before", before).join(totals, ["source", "block"])
    first_word = F.col("offset") + F.col("before")
    copies = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda n: n * F.col("source_size") + first_word),
        lambda word: (F.col("size") > 0) & (word + F.col("size") / 2 <= F.col("target")),
    )
    own = F.col("levels")[F.col("level")]

    def to_time(word: Column) -> Column:
        share = (own["easier"] + word / F.col("target") * own["words"]) / F.col("source_size")
        return reach_time(share * F.col("weight"), F.col("pieces"))

    return joined.select(
        "row", "source_size", "target", (F.size(copies) * F.col("size")).cast("long").alias("taken"),
        F.transform(copies, to_time).alias("positions"),
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents that the mix uses, one row per copy, sorted by training position over all files."""
    copies = mixed.select("row", F.explode("positions").alias("position"))
    return copies.repartitionByRange("position", F.col("row.doc_id")).sortWithinPartitions("position", "row.doc_id")
