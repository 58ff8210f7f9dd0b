"""Mix sources to target weights by copying documents, with pivotal rounding.

Each source gets a target number of words.  Target by size gives the copies
that every document of the source should have, a fraction as a rule.  The whole
part is taken for all; the rest is a probability that has to become 0 or 1
without moving the source's total.

Pivotal rounding does that in pairs.  Two documents put their probabilities
together: one of them comes out with 0 or 1 and the other carries what remains
to the next pair.  Documents meet others of about their size first, so words
move as little as copies do.  Blocks of documents are worked off in parallel;
each leaves at most one document undecided, and these form the blocks of the
next level, up to the last one of a source.

All of this is DataFrame operations and SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.rows import KEY, RECORD, columns_of, keyed
from tastemap.storage import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2

#: Documents in a block, on average, as a power of two.
BLOCK_BITS = 5
#: Size classes per doubling of the size.
CLASSES = 4
_SEED = 7


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit("[^\\x20\\x09-\\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, size), one row for each source.

    Sources in code-point order, null last, have the weights in turn and share
    ``share`` of all sizes by weight.  No target is above ``most`` times its
    source's size; what is above is shared again among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth + 1).cast("int")))
    # Sources reach their limit in the order of size by weight.  Once the first k have, the others get
    # what is left by weight; the right k is the first that leaves the next source under its limit.
    weighted = weighted.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    waiting = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rates = weighted.withColumn("rate", left / waiting)
    under = F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))
    rate = F.coalesce(F.min_by(under, F.when(under.isNotNull(), F.col("cap") / F.col("weight"))).over(every), F.lit(float("inf")))
    return rates.select("source", "source_size", F.least(rate * F.col("weight"), F.col("cap")).alias("target"))


def _chance(*columns: Column) -> Column:
    """A number from 0 up to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(F.lit(_SEED), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _meet(held: Column, other: Column) -> Column:
    """Two documents put their probabilities together; the decided one joins the list, the other is held."""
    total = held["chance"] + other["chance"]
    luck = _chance(held["row"], other["row"])
    over = total >= 1
    # Below 1 one document loses all it has; from 1 on one gets a whole copy.
    first_stays = F.when(over, luck * (2 - total) >= 1 - other["chance"]).otherwise(luck * total < held["chance"])
    rest = F.when(over, total - 1).otherwise(total)

    def of(document: Column, chance: Column) -> Column:
        return F.struct(document["size"].alias("size"), document["row"].alias("row"), chance.alias("chance"))

    stays = F.when(first_stays, of(held, rest)).otherwise(of(other, rest))
    decided = F.when(first_stays, other["row"]).otherwise(held["row"])
    return F.struct(stays.alias("held"), F.struct(decided.alias("row"), over.cast("int").alias("extra")).alias("decided"))


def _level(units: DataFrame, block: list[Column]) -> DataFrame:
    """Work off blocks: for each, the documents decided and the one that is still held."""
    names = [f"block{nth}" for nth in range(len(block))]
    unit = F.struct("size", "row", "chance")
    grouped = units.groupBy("source", *[column.alias(name) for column, name in zip(block, names)])
    blocks = grouped.agg(F.sort_array(F.collect_list(unit)).alias("units"), F.min("class").alias("class"), F.min("spot").alias("spot"))
    none = F.array().cast("array<struct<row: bigint, extra: int>>")

    def step(state: Column, other: Column) -> Column:
        met = _meet(state["held"], other)
        return F.struct(met["held"].alias("held"), F.concat(state["decided"], F.array(met["decided"])).alias("decided"))

    first = F.struct(F.element_at("units", 1).alias("held"), none.alias("decided"))
    others = F.slice("units", F.lit(2), F.size("units"))
    return blocks.select("source", "class", "spot", F.aggregate(others, first, step).alias("state"))


def _extra_copies(units: DataFrame) -> DataFrame:
    """0 or 1 extra copies for each unit (source, size, row, chance): (row, extra)."""
    units = units.withColumns(
        {"class": F.floor(F.log2(F.col("size")) * CLASSES), "spot": F.pmod(F.xxhash64("row"), F.lit(1 << 40))}
    )
    count = units.count()
    bits = max(0, (count >> BLOCK_BITS).bit_length())
    levels = [[F.col("class"), F.shiftright("spot", 40 - at)] for at in range(bits, 0, -BLOCK_BITS)]
    levels += [[F.col("class")], [F.floor(F.col("class") / CLASSES)], []]
    decided = []
    for block in levels:
        done = materialize(_level(units, block), "rounding")
        decided.append(done.select(F.explode("state.decided").alias("one")).select("one.*"))
        units = done.select("source", "class", "spot", "state.held.*")
    last = units.select("row", (_chance(F.col("row")) < F.col("chance")).cast("int").alias("extra"))
    for part in decided:
        last = last.unionByName(part)
    return last


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_COPIES,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Each input row with its part in the mix: the input columns and a struct ``mix``.

    ``mix`` has size (words), source_size, target (the source's words in the
    mix), copies (0 to ``most``) and taken (copies times size).  Copies of a
    source's documents differ by one at most, and their words add up to about
    the target.  The same rows give the same mix.

    Null and empty texts have no words and no part in the rounding: they get
    the whole copies of their source.  A null source is a source of its own,
    last in order.  Rows with null or repeated ids are documents of their own.
    An input column named ``mix`` is replaced.
    """
    texts = keyed(docs, id_column, text_column)
    source = F.col(RECORD).getField(source_column).cast("string").alias("source")
    sizes = materialize(texts.select(KEY, source, word_count(F.col("text")).alias("size")), "sizes")
    targets = materialize(source_targets(sizes, weights, share, most), "targets")
    same = sizes["source"].eqNullSafe(targets["source"])
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # One row for each source; Spark broadcasts it if its size allows.
    shares = sizes.join(targets, same).select(KEY, sizes["source"], "size", "source_size", "target", copies.alias("copies"))
    whole = F.floor(F.col("copies") + 1e-9)
    chance = F.col("copies") - whole
    units = shares.where((F.col("size") > 0) & (chance > 1e-9)).select("source", "size", F.col(KEY).alias("row"), chance.alias("chance"))
    extra = _extra_copies(units).withColumnRenamed("row", KEY)
    taken = shares.join(extra, KEY, "left").withColumn("copies", (whole + F.coalesce("extra", F.lit(0))).cast("int"))
    mix = F.struct("size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")).alias("mix")
    return texts.join(taken.select(KEY, mix), KEY).select(*columns_of(docs, without="mix"), "mix")
