"""Removal of multi-line passages that repeat across documents.

Every two neighbouring lines are looked up in all documents. Where an earlier place holds the same
two, both are cut. So a repeated passage goes from its first line to its last, wherever it stands
and whatever surrounds it, and stays in its first place only. A line that repeats alone, between
other neighbours, is no passage and stays, and so do runs of a few words, which meet by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from streamtally.llm.common import Scratch, let

#: Words from which on a run of repeated lines is a passage.
LEAST_WORDS = 10


def _lines(text: Column) -> Column:
    """The lines of ``text`` that have more than white space, each with the blank lines below it.

    Blank lines at the top are an item of their own. Joined by newlines, the items are ``text`` again.
    """
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def _body(line: Column) -> Column:
    """What counts when lines are compared: all but the white space at the end."""
    return F.rtrim(line, F.lit(" \t\n\x0b\f\r"))


def _pair_hashes(lines: Column) -> Column:
    """For each line: a hash of it and the next one, null if there is no next one or this one is blank."""
    return let(F.transform(lines, lambda x: let(_body(x), lambda body: F.when(body != "", F.xxhash64(body)))), lambda hashes: F.transform(
        hashes, lambda own, k: let(F.get(hashes, k + 1), lambda after: F.when(own.isNotNull() & after.isNotNull(), F.xxhash64(own, after)))))


def _with_next(places: Column) -> Column:
    """The places of pairs as those of their lines, each once."""
    return F.array_union(places, F.transform(places, lambda at: at + 1))


def remove_repeated_chunks(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           copy_share: float | None = None, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages of two or more lines cut from the text, and a count ``removed_lines`` of the lines cut.

    A passage has ``least_words`` words or more. With a ``copy_share``, a document of which one earlier document holds that
    share of all neighbouring lines is a copy, and holds no first places. So if copies are dropped later on, what only
    they share with other documents is still there.

    The first place of two lines is the one in the smallest id, and there the topmost. Lines are
    matched by hash and then compared byte by byte, so different ones never count as repeats; only
    blank lines and white space at line ends make no difference. The first place of a line always
    stays. No row is dropped: a document whose every line is cut keeps an empty text. Null, empty and
    blank texts stay as they are. Rows with equal id and text are one document to this operator and
    get equal results; rows without an id come last. An empty table gives an empty table. Other
    columns pass through, and one named ``removed_lines`` is replaced.
    """
    scratch = Scratch(spark, "line-dedup")
    own = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                      F.col(text_col).alias("text"))
    lean = own.where(F.instr("text", "\n") > 0).select("id", "version", "text")
    places = scratch.keep(lean.select("id", "version", F.posexplode(_pair_hashes(_lines(F.col("text")))).alias("at", "hash"))
                          .where("hash is not null"))
    repeated = scratch.keep(places.groupBy("hash").count().where("count > 1").select("hash"))
    suspects = places.join(repeated, "hash", "left_semi").groupBy("id", "version").agg(F.collect_set("at").alias("places"))
    lines = scratch.keep(_of_same_document(lean, suspects, "inner").select("id", "version", F.explode(let(
        _lines(F.col("text")), lambda all_: F.transform(_with_next(F.col("places")), lambda at: F.struct(
            at.alias("at"), _body(F.get(all_, at)).alias("body"))))).alias("line")).select("id", "version", "line.*"))
    sizes = None if copy_share is None else scratch.keep(places.groupBy("id", "version").agg(F.count("*").alias("size")))
    scratch.drop(places, repeated)

    # The join compares the bytes: equal lines share a number, other lines of the same hash don't.
    numbers = scratch.keep(lines.groupBy("body").count().where("count > 1").select(
        "body", F.monotonically_increasing_id().alias("number"), F.size(F.split("body", r"\s+")).alias("words")))
    numbered = lines.join(numbers, "body").groupBy("id", "version").agg(F.sort_array(F.collect_set(F.struct("at", "number", "words"))).alias("own"))
    pairs = numbered.select("id", "version", F.explode(F.transform("own", lambda x, k: let(F.get("own", k + 1), lambda after: F.when(
        after["at"] == x["at"] + 1, F.struct(x["at"].alias("at"), x["number"].alias("one"), after["number"].alias("two"), x["words"].alias("words"),
                                             after["words"].alias("last_words")))))).alias("pair")).where("pair is not null").select("id", "version", "pair.*")
    own_first = F.min("at").over(Window.partitionBy("id", "version", "one", "two"))
    pairs = scratch.keep(pairs.withColumn("here", own_first))
    scratch.drop(lines, numbers)

    # Stored on their own, so that a pair with very many places can be spread over tasks when it is joined.
    firsts = scratch.keep(_first_places(pairs))
    if sizes is not None:
        held = pairs.join(firsts, ["one", "two"]).where(F.col("id") > F.col("first.id")).groupBy("id", "version", "first.id").agg(F.count("*").alias("held"))
        held = held.toDF("copy_id", "copy_version", "of", "held").join(sizes, (F.col("copy_id") == F.col("id")) & (F.col("copy_version") == F.col("version")))
        copies = scratch.keep(held.where(F.col("held") >= copy_share * F.col("size")).select("id", "version").distinct())
        firsts = scratch.keep(_first_places(pairs.join(copies, ["id", "version"], "left_anti")))
    # A document keeps the first place of what is its own. In a run of equal lines, a pair can overlap that place.
    kept = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    cuts = pairs.join(firsts, ["one", "two"]).where(~(kept & (F.col("at") <= F.col("here") + 1)))
    # Places without a gap are one run: they grow as fast as their number does.
    run = F.col("at") - F.row_number().over(Window.partitionBy("id", "version").orderBy("at"))
    runs = cuts.withColumn("run", run).groupBy("id", "version", "run").agg(
        (F.sum("words") + F.max_by("last_words", "at")).alias("words"), F.collect_set("at").alias("places"))
    cuts = runs.where(F.col("words") >= least_words).groupBy("id", "version").agg(F.flatten(F.collect_list("places")).alias("places"))

    def cut(lines: Column) -> Column:
        left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), _with_next(F.col("places"))), lambda at: F.get(lines, at))
        return F.when(F.exists(left, lambda line: _body(line) != ""), F.array_join(left, "\n")).otherwise("")

    def n_lines(text: Column) -> Column:
        return F.when(text == "", 0).otherwise(F.size(F.split(text, "\n")))

    done = _of_same_document(own, cuts, "left").select("row", "text", F.when(F.col("places").isNotNull(), let(
        let(_lines(F.col("text")), cut), lambda left: F.struct(left.alias("text"), (n_lines(F.col("text")) - n_lines(left)).cast("long").alias("removed")))).alias("cut"))
    text = F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(F.col("text"))
    columns = [text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "removed_lines"]
    return done.select(*columns, F.coalesce("cut.removed", F.lit(0)).cast("long").alias("removed_lines"))


def _first_places(pairs: DataFrame) -> DataFrame:
    """Where each pair of lines comes first: in the smallest id, and there the topmost."""
    return pairs.groupBy("one", "two").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "version", "at")).alias("first"))


def _of_same_document(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with the short lists that ``found`` has of them; the lists are the side held in memory."""
    found = found.withColumnsRenamed({"id": "found_id", "version": "found_version"})
    return docs.join(found.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("found_id"))
                     & (F.col("version") == F.col("found_version")), how)
