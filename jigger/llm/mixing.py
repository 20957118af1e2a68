"""Mix sources to target weights by pivotal dependent rounding of copy counts.

Every document of a source should be taken the same number of times, target divided by
size, which is rarely whole. The whole part is taken outright. The fractions are rounded
in pairs: words move at random from one document to the other until one of them is taken
a whole number of times, and the other goes on to the next pair. Each pair keeps its
number of words, and each document its expected number of copies.

Pairs are formed inside groups of documents dealt by hash. Each group leaves at most one
open document per source; these meet in groups ``FAN`` times fewer, and so on up a tree
until one open document per source is left. Of that one, the words still missing are
taken as an excerpt, so every source meets its target to the word.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jigger.llm.texts import WORD_PATTERN, text_key
from jigger.session import save_table

WEIGHTS = (5, 2, 1)
CEILING = 3.0
#: Documents in a group, on average, and open documents' groups joined per level.
GROUP, FAN = 20_000, 32
_ROW = "doc_id long, text_key binary, source string, size long, copies long, excerpt long, share double, part long"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, ceiling: float = CEILING) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in order of their names' code points, NULL last, get the ``weights`` in turn
    and share the total size by them. A target stops at ``ceiling`` times its source's
    size; the excess is shared again by weight among the others until none is above.
    """
    sources = save_table(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                         .repartitionByRange(F.col("source").asc_nulls_last())
                         .sortWithinPartitions(F.col("source").asc_nulls_last())
                         .select("*", F.spark_partition_id().alias("p"), F.monotonically_increasing_id().alias("m")),
                         "mixing")
    before = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: where its numbering starts.
    starts = sources.groupBy("p").agg(F.count(F.lit(1)).alias("n")).select(
        "p", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("m") - F.shiftleft(F.col("p").cast("long"), 33)
    turn = F.array(*[F.lit(float(w)) for w in weights])[(place % len(weights)).cast("int")]
    sources = save_table(sources.join(F.broadcast(starts), "p")
                         .select("source", "source_size", turn.alias("weight")), "mixing")
    most = F.lit(ceiling) * F.col("source_size")
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= most if capped >= 0 else F.lit(False)
        row = sources.agg(F.count_if(full).alias("n"), F.sum("source_size").alias("all"),
                          F.sum(F.when(full, most).otherwise(0.0)).alias("held"),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if row.n == capped or not row.open:
            break
        capped, level = row.n, ((row["all"] or 0) - (row.held or 0.0)) / row.open
    return sources.select("source", "source_size", F.least(F.col("weight") * level, most).alias("target"))


def _draw(*values: int) -> float:
    """A number in [0, 1) that depends only on ``values``."""
    x = 0x243F6A8885A308D3
    for v in values:
        x = ((x ^ (v & 0xFFFFFFFFFFFFFFFF)) * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
        x ^= x >> 32
    x = (x * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF
    return (x ^ (x >> 32)) / 2.0**64


def _pivot(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the shares of one group; at most one row per source keeps a fractional share."""
    rows = rows.sort_values(["source", "size", "doc_id", "text_key", "copies", "share"], na_position="last",
                            ignore_index=True)
    copies, share, size = rows["copies"].tolist(), rows["share"].tolist(), rows["size"].tolist()
    source = rows["source"].where(rows["source"].notna(), None).tolist()
    held = None
    for i in range(len(rows)):
        if share[i] <= 0.0:
            continue
        if held is None or source[held] != source[i]:
            held = i
            continue
        a, b = held, i
        up = min((1.0 - share[a]) * size[a], share[b] * size[b])
        down = min(share[a] * size[a], (1.0 - share[b]) * size[b])
        words = up if _draw(size[a], size[b], i, int(share[a] * 2**53)) * (up + down) < down else -down
        share[a] += words / size[a]
        share[b] -= words / size[b]
        held = None
        for k in (a, b):
            if share[k] * size[k] < 1e-6:
                share[k] = 0.0
            elif (1.0 - share[k]) * size[k] < 1e-6:
                copies[k], share[k] = copies[k] + 1, 0.0
            else:
                held = k
    return rows.assign(copies=copies, share=share)


def copy_counts(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, ceiling: float = CEILING) -> DataFrame:
    """(doc_id, text_key, source, size, source_size, target, copies, excerpt, taken), one row per document.

    ``size`` counts words; a document is taken ``copies`` times whole and, for at most one
    document per source, ``excerpt`` words more; ``taken`` is their sum in words, at most
    ``ceiling`` times the size. NULL, empty and blank texts have size 0 and are taken 0
    times. NULL sources form one source. Repeated rows are separate documents. The result
    depends only on the rows, not on how they are stored; an empty table gives an empty
    result.
    """
    sized = save_table(documents.select("doc_id", text_key().alias("text_key"), F.col("source").cast("string"),
                                        word_count().alias("size")), "mixing")
    targets = save_table(source_targets(sized, weights, ceiling), "mixing")
    groups = max(1, sized.count() // GROUP)
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = targets.withColumnRenamed("source", "s")
    rows = (sized.join(known, F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumn("copies", F.floor(ratio)).withColumn("share", ratio - F.col("copies"))
            .select("doc_id", "text_key", "source", "size", "copies", F.lit(0).cast("long").alias("excerpt"), "share",
                    F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(groups)).alias("part")))
    level = save_table(rows.groupBy("part").applyInPandas(_pivot, _ROW), "mixing")
    done = [level.where("share = 0")]
    while groups > 1:
        groups = -(-groups // FAN)
        level = save_table(level.where("share > 0").withColumn("part", F.floor(F.col("part") / FAN))
                           .groupBy("source", "part").applyInPandas(_pivot, _ROW), "mixing")
        done.append(level.where("share = 0"))
    last = level.where("share > 0").withColumn("excerpt", F.round(F.col("share") * F.col("size")).cast("long"))
    for part in done:
        last = last.unionByName(part)
    return (last.join(known, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "text_key", "source", "size", "source_size", "target", "copies", "excerpt",
                    (F.col("copies") * F.col("size") + F.col("excerpt")).alias("taken")))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, ceiling: float = CEILING) -> DataFrame:
    """The mixture itself: the rows of ``documents``, each as often as it is taken.

    All columns are kept. An excerpt holds the first words of its text, up to the number
    missing, with single spaces between them. Documents that are not taken are left out, and so are texts without words.
    """
    counts = (copy_counts(documents, weights, ceiling).where("taken > 0").groupBy("doc_id", "text_key")
              .agg(F.sum("copies").alias("copies"), F.max("excerpt").alias("excerpt")))
    counts = save_table(counts, "mixing").select(F.struct("doc_id", "text_key").alias("_key"),
                                                 F.struct("copies", "excerpt").alias("_taken"))
    one = documents.withColumn("_key", F.struct("doc_id", text_key().alias("text_key"))).dropDuplicates(["_key"])
    copies = F.transform(F.sequence(F.lit(1), F.col("_taken.copies")), lambda _: F.lit(0).cast("long"))
    copies = F.when(F.col("_taken.copies") > 0, copies).otherwise(F.array().cast("array<long>"))
    parts = F.when(F.col("_taken.excerpt") > 0, F.array_append(copies, F.col("_taken.excerpt"))).otherwise(copies)
    words = F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    taken = one.join(counts, one["_key"].eqNullSafe(counts["_key"])).withColumn("_part", F.explode(parts))
    text = F.when(F.col("_part") > 0, F.array_join(F.slice(words, 1, F.col("_part").cast("int")), " ")).otherwise(F.col("text"))
    return taken.withColumn("text", text).select(documents.columns)
