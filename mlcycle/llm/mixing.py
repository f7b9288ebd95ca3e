"""Mix sources to target weights with a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlcycle.llm.shared import WORD, stored, totals_before
from mlcycle.operators.ranking import null_safe_join
from mlcycle.sources.tables import read_table

#: The fractional part of the golden ratio: its multiples modulo 1 spread
#: evenly over [0, 1) however many are taken.
GOLDEN = 0.6180339887498949
#: Rows or slots that one task orders at a time.
SLICE = 65_536
#: Blocks that a source has at least, if it has as many words.
BLOCKS = 64
#: Equal cells of [0, 1) that slots and sources are joined by.
CELLS = 4_096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size): the words each source gives.

    Sources in code-point order, null last, take the weights in turn and split
    ``share`` times all words by them.  None gives more than ``most`` times its
    size; what is over is split again among the others.  With sources ordered
    by the level at which they reach their limit, one pass of running sums
    finds the common level.  One row per source, so one task is enough.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = Window.orderBy("limit", "turn")
    level = F.try_divide(F.col("all") * share - F.coalesce(F.sum("cap").over(
        by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)), F.sum("weight").over(by_limit.rowsBetween(
            Window.currentRow, Window.unboundedFollowing)))
    return (sizes.withColumn("turn", turn)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("turn") % len(weights) + 1).cast("int")))
            .withColumn("all", F.sum("source_size").over(Window.partitionBy()).cast("double"))
            .withColumn("cap", F.col("source_size") * float(most))
            .withColumn("limit", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("limit") > F.col("level"), F.struct("limit", "turn", "level")))
                        .over(Window.partitionBy())["level"])
            .withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "turn", "source_size", "target"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
                block_words: int = 64) -> tuple[DataFrame, DataFrame]:
    """Choose which words of which documents a mix of sources takes, and when.

    The documents of a source, shuffled by a hash of their ids, form one
    stream of words that is cut into equal blocks of at most ``block_words``; a
    small source has smaller blocks.  A source's target fixes how many blocks it
    gives, to the nearest one.  Slot i of the mix falls on the fractional part of
    i times the golden ratio; the source whose share of [0, 1) holds that point
    fills the slot.  The r-th slot of a source takes its r-th block, starting
    over after the last one, and no block is taken more than ``most`` times.  The
    points miss a source's number by a few slots: those too many stay empty,
    and those too few follow at the end.  Everything follows from hashes and
    counts, so reruns agree.

    Returns two tables.  The documents: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target``, ``taken`` (words, repeats counted).
    The schedule: ``slot``, ``turn`` (the source's rank), ``block``, ``pass``.
    Null and blank texts have size 0 and are taken 0 times; a null source is a
    source.  Rows that repeat an id count as further documents.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                  "mix-sizes")
    size = F.col("source_size")
    blocks = F.greatest(F.ceil(size / block_words), F.least(size, F.lit(BLOCKS)))
    sources = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
                     .withColumn("blocks", blocks)
                     .withColumn("needed", F.coalesce(F.round(F.try_divide(F.col("target") * F.col("blocks"), size)), F.lit(0))
                                 .cast("long")), "mix-sources")
    n_rows, = rows.agg(F.count("*")).first()
    total, = sources.agg(F.coalesce(F.sum("needed"), F.lit(0))).first()

    hash_ = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    streams = totals_before(
        null_safe_join(rows, sources, ["source"])
        .withColumn("order", hash_).withColumn("slice", F.pmod("order", F.lit(n_rows // SLICE + 1))),
        ["turn"], "slice", ["order", "doc_id", "size"], F.col("size"), "start")

    by_turn = Window.orderBy("turn")
    givers = sources.where("needed > 0").select("turn", "blocks", "needed")
    high = F.when(F.lead("turn").over(by_turn).isNull(), F.lit(1.0)).otherwise(
        F.sum("needed").over(by_turn) / F.lit(max(total, 1)))
    spans = (givers.withColumn("high", high)
             .withColumn("low", F.coalesce(F.lag("high").over(by_turn), F.lit(0.0)))
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))
    slots = (docs.sparkSession.range(total).withColumnRenamed("id", "slot")
             .withColumn("point", (F.col("slot") + 0.5) * GOLDEN % 1.0)
             .withColumn("cell", F.floor(F.col("point") * CELLS))
             .join(spans, "cell").where("point >= low and point < high")
             .withColumn("slice", F.floor(F.col("slot") / SLICE))
             .select("slot", "turn", "slice", "blocks", "needed"))
    ranked = stored(totals_before(slots, ["turn"], "slice", ["slot"], F.lit(1), "rank")
                    .where("rank < needed").select("slot", "turn", "rank", "blocks"), "mix-slots")
    short = (givers.join(ranked.groupBy("turn").agg(F.count("*").alias("have")), "turn", "left")
             .withColumn("have", F.coalesce("have", F.lit(0))).where("have < needed")
             .withColumn("rank", F.explode(F.sequence("have", F.col("needed") - 1)))
             .withColumn("slot", total - 1 + F.row_number().over(Window.orderBy("rank", "turn"))))
    schedule = stored(ranked.unionByName(short.select(F.col("slot").cast("long"), "turn", "rank", "blocks"))
                      .select("slot", "turn", (F.col("rank") % F.col("blocks")).alias("block"),
                              F.floor(F.col("rank") / F.col("blocks")).alias("pass"))
                      .where(F.col("pass") < most), "mix-schedule")

    # The first blocks of a source have one word more than the others, where its words don't divide evenly.
    small, longer = F.floor(F.col("source_size") / F.col("blocks")), F.col("source_size") % F.col("blocks")
    edge = longer * (small + 1)

    def block_of(word: Column) -> Column:
        return F.when(word < edge, F.floor(word / (small + 1))).otherwise(longer + F.floor((word - edge) / small))

    def first_word(block: Column) -> Column:
        return block * small + F.least(block, longer)

    end, block = F.col("start") + F.col("size"), F.col("block")
    pieces = (streams.where("size > 0").withColumn("block", F.explode(F.sequence(block_of(F.col("start")), block_of(end - 1))))
              .withColumn("words", F.least(end, first_word(block + 1)) - F.greatest(F.col("start"), first_word(block))))
    times = schedule.groupBy("turn", "block").agg(F.count("*").alias("times"))
    taken = (pieces.join(times, ["turn", "block"]).groupBy("turn", "start")
             .agg(F.sum(F.col("words") * F.col("times")).alias("taken")))
    mixed = (streams.where("size > 0").join(taken, ["turn", "start"], "left")
             .unionByName(streams.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
             .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
    return mixed, schedule


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words a weighted mix of all sources takes."""
    return mix_sources(read_table(spark, base_dir, "documents"))[0].select(
        "doc_id", "size", "source_size", "target", "taken")
