"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

The documents of each source are dealt to shards, few enough for a cell to hold many blocks,
and put in a seeded order there, so that a (source, shard) cell is one stream of words,
repeated for further epochs. Blocks
of ``block_words`` words are the seats: the mix's blocks go to sources by highest
quotients, those of a source to its shards likewise, and a cell gives as many blocks from
the start of its stream as its quota says. What a cell is too small to give, other cells of
its source give. Only one document of a cell can be cut.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import count_words, first_words, stored

WEIGHTS = (5, 2, 1)
#: A source has no more shards than leave this many blocks and documents to each on average.
CELL_BLOCKS, CELL_DOCS = 64, 32


def apportion(parties: DataFrame, group: list[str], party: list[str]) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group dealt to its parties by the quotients votes / (2k - 1).

    A divisor a little too large and one a little too small bound every party's seats from
    below and above. Only the seats between the bounds, fewer than three for each party on
    average, are ranked. Ties go to the first party. Without any votes no seat is dealt.
    """
    whole = Window.partitionBy(*group)
    half = F.count(F.lit(1)).over(whole) / 2
    fair = lambda seats: F.floor(
        F.coalesce(F.try_divide(F.col("votes") * F.greatest(seats, F.lit(0.0)), F.sum("votes").over(whole)), F.lit(0.0))
        + 0.5 * F.signum("votes")).cast("long")
    bounded = (
        parties.withColumn("_sure", F.when(F.col("seats") > half, fair(F.col("seats") - half)).otherwise(F.lit(0)))
        .withColumn("_most", F.greatest(fair(F.col("seats") + half), F.col("_sure")) + 1)
        .withColumn("_open", F.col("seats") - F.sum("_sure").over(whole))
    )
    ranked = bounded.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, "_most"))).withColumn(
        "_rank", F.row_number().over(whole.orderBy((F.col("votes") / (2 * F.col("_seat") - 1)).desc(), *party)))
    won = F.count_if((F.col("_rank") <= F.col("_open")) & (F.col("votes") > 0))
    kept = [c for c in parties.columns if c not in party]
    return ranked.groupBy(*party).agg(*[F.first(c).alias(c) for c in kept],
                                      (F.first("_sure") + won).alias("quota"))


def source_targets(sources: DataFrame, share: float, most: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add each source's ``target`` words to a table of one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and divide ``share`` times
    all words. No target exceeds ``most`` times its source; what is cut there goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    full = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    after = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.partitionBy(F.lit(0))
    level = (
        (share * F.sum("source_size").over(all_rows) - (F.sum("_most").over(full) - F.col("_most")))
        / F.sum("_weight").over(after)
    )
    return (
        sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
        .withColumn("_most", most * F.col("source_size"))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(all_rows))
        .withColumn("target", F.coalesce(F.least("_most", F.col("_level") * F.col("_weight")), F.col("_most")))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0, block_words: int = 32, seed: int = 17,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: doc_id, size, source_size, target and ``taken``, the words that the mix takes.

    ``taken`` counts whole copies and then words from the start of the text, so a value of 1.25 times the size
    means the text once and its first quarter again. A null text has no words; a null source is a source of its
    own; rows that repeat a doc_id are documents of their own. The result depends on the rows and the seed only.
    """
    # A name for joins, under which null is a source too.
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                               count_words(F.col(text)).alias("size")), "mix-sizes")
    most_shards = math.ceil(math.sqrt(sized.count()) / 4)
    shards = F.greatest(F.lit(1), F.least(F.lit(most_shards), F.floor(F.sum("size") / (CELL_BLOCKS * block_words)),
                                          F.floor(F.count(F.lit(1)) / CELL_DOCS)))
    spread = sized.groupBy(name.alias("_name")).agg(shards.alias("_shards"))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    # One row per source: a small broadcast.
    dealt = sized.withColumn("_name", name).join(F.broadcast(spread), "_name").select(
        "doc_id", "size", "source", "_name", F.pmod(order, F.col("_shards")).alias("_shard"),
        F.xxhash64(F.lit(seed), order).alias("_order"))

    cells = stored(dealt.groupBy("source", "_name", "_shard").agg(F.sum("size").alias("_words")), "mix-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("_words").alias("source_size")), share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    by_source = apportion(
        targets.select(name.alias("_name"), "source_size", "target", F.lit(0).alias("_all"),
                       F.col("target").alias("votes"), blocks.alias("seats")), ["_all"], ["_name"])
    quotas = apportion(
        cells.select("_name", "_shard", "_words").join(
            by_source.select("_name", "source_size", "target", F.col("quota").alias("seats")), "_name")
        .withColumn("votes", F.col("_words").cast("double")), ["_name"], ["_name", "_shard"])
    wanted, limit = F.col("quota") * block_words, F.floor(most * F.col("_words")).cast("long")
    source_cells = Window.partitionBy("_name")
    room = F.greatest(F.lit(0), limit - wanted)
    spare = F.sum(F.greatest(F.lit(0), wanted - limit)).over(source_cells)
    room_before = F.sum(room).over(source_cells.orderBy("_shard")) - room
    run = F.least(wanted, limit) + F.greatest(F.lit(0), F.least(room, spare - room_before))
    stream = Window.partitionBy("_name", "_shard").orderBy("_order", "doc_id", "size")
    before = F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    epochs = F.coalesce(F.floor(F.try_divide(F.col("_run"), F.col("_words"))), F.lit(0)).cast("long")
    return (
        dealt.select("_name", "_shard", "_order", "doc_id", "size")
        .join(quotas.select("_name", "_shard", "_words", "source_size", "target", run.alias("_run")),
              ["_name", "_shard"])
        .withColumn("_before", before).withColumn("_epochs", epochs)
        .withColumn("_rest", F.col("_run") - F.col("_epochs") * F.col("_words") - F.col("_before"))
        .select("doc_id", "size", "source_size", "target",
                (F.col("_epochs") * F.col("size") + F.greatest(F.lit(0), F.least("_rest", "size"))).alias("taken"))
    )


def taken_text(text: Column, size: Column, taken: Column) -> Column:
    """The words that a mix takes from a text: whole copies, then the first words, on lines of their own."""
    copies = F.array_repeat(text, F.floor(taken / size).cast("int"))
    rest = taken % size
    return F.concat_ws("\n", copies, F.when(rest > 0, first_words(text, rest)))
