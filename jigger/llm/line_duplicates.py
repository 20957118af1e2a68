"""Remove lines that repeat an earlier line of the corpus, up to one edited word.

Exact copies go whatever their length. Two longer lines are near copies when one word
changed, came in or fell out. Such lines agree before and after that word, so every line
emits the hash of the words before and of those after

- each of its words, where a changed or added word may stand;
- each gap between two words, where a longer line may have one more.

All lines under such a key are near copies of each other, so a line goes if it is not the
earliest one under each of its keys. That is a minimum, which Spark combines on the map
side; no pairs are formed, however common a line is.

Exact copies are merged first. A line can only have a near copy if it shares its first or
second half with another line, which four keys per line tell, so most lines never emit
their other keys. The rest are narrowed down once more: only stretches of a line around
which another line agrees emit a key for each of their places. Everything here is DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jigger.session import save_table

#: In shorter lines one word is too much of the meaning for near copies to count as copies.
MIN_WORDS = 5
#: White space inside a line.
_SPACE = " \t\x0b\f\r"
#: A character of a script written without spaces (Thai, Lao, Burmese, Khmer, Chinese, Japanese); each is read as a word.
_UNSPACED = (r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}"
             r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]")
#: Findings on up to so many documents (with ten lines each on average) are broadcast; more are joined.
BROADCAST_TEXTS = 500_000
_PURPOSE = "lines"


def _unspaced(line: Column) -> Column:
    """Whether a line has characters of such scripts. They take three bytes or more, so most lines needn't be
    searched, and in the others a single comparison passes over each Latin letter."""
    return (F.octet_length(line) - F.char_length(line) >= 2) & line.rlike(r"(?=[\x{E00}-\x{3FFFF}])" + _UNSPACED)


def _words(line: Column) -> Column:
    spaced = F.when(_unspaced(line), F.regexp_replace(line, _UNSPACED, " $0 ")).otherwise(line)
    return F.split(F.btrim(spaced, F.lit(_SPACE)), r"[\x20\x09-\x0D]+")


def _length(line: Column, n: Column) -> Column:
    """Length of a line of ``n`` words, where a word of an unspaced script takes two characters."""
    return n - F.when(_unspaced(line), F.regexp_count(line, F.lit(_UNSPACED))).otherwise(0) / 2


def _halves(words: Column, n: Column) -> Column:
    """Keys that any two lines one edit apart share at least one of: halves as of the shorter line's length."""
    keys = []
    for size in (n, n - 1):
        head = F.floor(size / 2).cast("int")
        keys += [F.xxhash64(F.lit(0), size, F.slice(words, 1, head)),
                 F.xxhash64(F.lit(1), size, F.slice(words, n - (size - head) + 1, size - head))]
    return F.array(*keys)


def _codes(words: Column) -> Column:
    """Eight bytes per word; the top bit is set so that every hash has all its digits."""
    return F.unhex(F.array_join(F.transform(words, lambda w: F.hex(F.xxhash64(w).bitwiseOR(F.lit(-2**63)))), ""))


def _before(codes: Column, place: Column) -> Column:
    return F.xxhash64(F.substring(codes, F.lit(1), 8 * place))


def _after(codes: Column, place: Column) -> Column:
    return F.xxhash64(F.substring(codes, 8 * place + 1, F.octet_length(codes)))


def _width(size: Column) -> Column:
    """Places per stretch of a line, such that stretches and places in one are about as many."""
    return F.ceil(F.sqrt(size + 1)).cast("int")


def _stretches(words: Column, n: Column) -> Column:
    """(left_out, start, key) for each stretch of places; ``key`` hashes the words around the stretch.

    ``left_out`` is 0 for the gaps between words and 1 for words left out. Lines that agree
    around a place also agree around the stretch that holds it."""
    def cut(codes: Column, left_out: int) -> Column:
        size = n - left_out
        return F.transform(F.sequence(F.lit(0), size, _width(size)), lambda start: F.struct(
            F.lit(left_out).alias("left_out"), start.alias("start"),
            F.xxhash64(size, start, _before(codes, start),
                       _after(codes, F.least(start + _width(size) - 1, size) + left_out)).alias("key")))

    return F.flatten(F.transform(F.array(_codes(words)), lambda codes: F.concat(cut(codes, 0), cut(codes, 1))))


def _place_keys(words: Column, n: Column, stretches: Column) -> Column:
    """(before, after) for each place in the given stretches of a line."""
    def places(codes: Column, s: Column) -> Column:
        size = n - s["left_out"]
        return F.transform(F.sequence(s["start"], F.least(s["start"] + _width(size) - 1, size)), lambda i: F.struct(
            _before(codes, i).alias("before"), _after(codes, i + s["left_out"]).alias("after")))

    return F.flatten(F.flatten(F.transform(F.array(_codes(words)), lambda codes: F.transform(
        stretches, lambda s: places(codes, s)))))


def _earlier_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, at): the different lines that have an earlier near copy."""
    lines = lines.where("halves is not null")
    halves = lines.select(F.col("line.a").alias("a"), F.explode("halves").alias("half"))
    shared = save_table(halves.groupBy("half").agg(F.min("a").alias("low"), F.max("a").alias("high"))
                        .where("low < high").select("half"), _PURPOSE)
    near = save_table(halves.join(shared, "half").select("a").distinct(), _PURPOSE)
    wanted = save_table(lines.withColumn("a", F.col("line.a")).join(near, "a").groupBy("line")
                        .agg(F.min("at").alias("at")).orderBy("at")
                        .withColumn("rank", F.monotonically_increasing_id()), _PURPOSE)
    by_text = save_table(wanted.groupBy("at.doc_id", "at.text")
                         .agg(F.collect_list(F.struct("at.number", "line", "rank")).alias("wanted")), _PURPOSE)
    names = by_text.toDF("d", "t", "wanted")
    if by_text.count() <= BROADCAST_TEXTS:
        keys = F.broadcast(names.select("d", "t"))
        documents = documents.join(keys, F.col("doc_id").eqNullSafe(F.col("d")) & (F.xxhash64("text") == F.col("t")),
                                   "left_semi")
    split = (documents.join(names, F.col("doc_id").eqNullSafe(F.col("d")) & (F.xxhash64("text") == F.col("t")))
             .select(F.split("text", "\n").alias("all"), "wanted"))
    split = split.select(F.explode(F.transform("wanted", lambda w: F.struct(
        w["rank"].alias("rank"), _words(F.get(F.col("all"), w["number"])).alias("words"))))
        .alias("w")).select("w.rank", "w.words")
    split = save_table(split, _PURPOSE)  # repeated rows give a line several times, always with its one rank
    n = F.size("words")
    stretches = split.select("rank", F.inline(_stretches(F.col("words"), n)))
    shared = save_table(stretches.groupBy("key").agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
                        .where("low < high").select("key"), _PURPOSE)
    open_lines = save_table(stretches.join(shared, "key").groupBy("rank").agg(
        F.collect_set(F.struct("left_out", "start")).alias("stretches")), _PURPOSE)
    keys = save_table(split.join(open_lines, "rank").select(
        "rank", F.inline(_place_keys(F.col("words"), n, F.col("stretches")))), _PURPOSE)
    first = save_table(keys.groupBy("before", "after").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
                       .where("first < last").drop("last"), _PURPOSE)
    found = keys.join(first, ["before", "after"]).where("first < rank").select("rank").distinct()
    return wanted.select("rank", "line").join(found, "rank").select("line")


def remove_duplicate_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with ``text`` rid of repeated lines, and ``n_lines`` and ``n_removed`` added.

    A line goes if the corpus holds an earlier one with the same words or, where both have
    at least ``min_words`` words, with one word changed, added or missing. In scripts written
    without spaces, such as Chinese or Thai, each character is read as a word, and two count
    as one towards ``min_words``. Blank lines stay. Lines are ordered by ``doc_id`` (NULL
    last), then by place, so a document that is a copy of an earlier one keeps only blank
    lines. Repeated rows count as one document. NULL texts stay NULL with 0 lines. Existing columns called
    ``n_lines`` or ``n_removed`` are replaced, all others kept; an empty table stays empty.
    """
    columns = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    given = documents.where("text is not null").select("doc_id", "text")
    split = (given.select("doc_id", F.xxhash64("text").alias("text"), F.posexplode(F.split("text", "\n"))
                          .alias("number", "raw"))
             .where(F.btrim("raw", F.lit(_SPACE)) != "")  # on the words, it would have them split twice
             .withColumn("words", _words(F.col("raw"))).withColumn("n", F.size("words")))
    at = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text", "number").alias("at")
    line = F.struct(F.xxhash64("words").alias("a"), F.xxhash64("n", "words").alias("b")).alias("line")
    halves = F.when(_length(F.col("raw"), F.col("n")) >= min_words, _halves(F.col("words"), F.col("n")))
    lines = save_table(split.select(line, at, halves.alias("halves")), _PURPOSE)
    near = save_table(_earlier_lines(given, lines).withColumn("near", F.lit(True)), _PURPOSE)
    first = save_table(lines.groupBy("line").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
                       .join(near, "line", "left").where("n > 1 or near").select("line", "first", "near"), _PURPOSE)
    gone = (lines.select("line", "at").join(first, "line").where(F.coalesce("near", F.lit(False)) | (F.col("first") < F.col("at")))
            .groupBy("at.doc_id", "at.text").agg(F.array_sort(F.collect_set("at.number")).alias("gone")))
    gone = save_table(gone, _PURPOSE).select(F.struct("doc_id", "text").alias("_place"), F.col("gone").alias("_gone"))

    keyed = documents.select(*columns, F.struct("doc_id", F.xxhash64("text").alias("text")).alias("_own"))
    size = gone.agg(F.count(F.lit(1)).alias("texts"), F.sum(F.size("_gone")).alias("lines")).first()
    if size.texts <= BROADCAST_TEXTS and (size.lines or 0) <= 10 * BROADCAST_TEXTS:
        gone = F.broadcast(gone)
    keyed = keyed.join(gone, F.col("_own").eqNullSafe(F.col("_place")) & F.col("text").isNotNull(), "left")
    keyed = keyed.withColumn("_all", F.split("text", "\n"))
    drop, all_lines = F.col("_gone"), F.col("_all")
    # The lines between two removed ones stay together; pieces are joined again in order.
    edges = F.concat(F.array(F.lit(-1)), drop, F.array(F.size(all_lines)))
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size(edges) - 1), lambda i: F.slice(
        all_lines, F.get(edges, i - 1) + 2, F.get(edges, i) - F.get(edges, i - 1) - 1)))
    return keyed.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).cast("long"),
        "n_removed": F.when(drop.isNull(), 0).otherwise(F.size(drop)).cast("long"),
        "text": F.when(drop.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))}).select(
            *columns, "n_lines", "n_removed")
