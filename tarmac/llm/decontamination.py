"""Benchmark questions in training documents, also with other numbers, names or units.

Texts become templates: numbers, units after numbers and names inside sentences turn into typed
placeholders.  Windows of template words are joined on their hash, matches are counted by
their offset, and the values in the placeholders must replace each other consistently.
Items that are placeholders for the most part are looked for word for word instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm import slots
from tarmac.session import stage

#: Words in a window, of which LITERALS at least must be no placeholders.
WINDOW = 5
LITERALS = 3
NUMBER, UNIT, NAME = "0", "1", "2"
PLACEHOLDERS = [NUMBER, UNIT, NAME]
UNITS = (
    "mm|cm|m|km|inch|inches|feet|foot|yards?|miles?|mg|g|kg|ounces?|pounds?|tons?|ml|l|liters?|litres?|gallons?"
    "|seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|cents?|dollars?|euros?|degrees?|mph|watts?|volts?"
)
#: All characters of ASCII that are neither digits nor letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Offsets that far apart count as one passage, so a few added or dropped words do no harm.
DRIFT = 8


def words_of(text: Column | str) -> Column:
    # Words are empty only where a text starts or ends between words.
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def template_of(text: Column | str) -> Column:
    """Template words of a text, in the same places as its :func:`words_of`."""
    text = F.coalesce(text, F.lit(""))
    # Numbers come first, as the other placeholders are digits too.
    numbered = F.regexp_replace(text, "[0-9]+", NUMBER)
    named = F.regexp_replace(numbered, r"\p{Lu}(?<=[\p{L}\p{N},;:] .)\p{Ll}+", NAME)
    measured = F.when(
        named.contains(f"{NUMBER} "), F.regexp_replace(named, rf"(?<={NUMBER} )(?:{UNITS})\b", UNIT)
    ).otherwise(named)
    return words_of(F.lower(measured))


def _windows(rows: DataFrame, keep: list[str], length: int = WINDOW) -> DataFrame:
    """A row for each window of ``length`` of the ``words``: its position and hash."""
    last = F.size("words") - length
    positions = F.when(last >= 0, F.sequence(F.lit(0), last))
    in_window = [F.get("words", F.col("position") + i) for i in range(length)]
    return rows.select(*keep, "words", F.explode(positions).alias("position")).select(
        *keep, "position", F.xxhash64(*in_window).alias("window"), F.array(*in_window).alias("content")
    )


def _item_windows(items: DataFrame) -> DataFrame:
    """item_id, window and position of windows with enough literal words.

    What stands before an item decides whether its first word reads as a name or unit, so the first window has both forms.
    """
    literal = F.size(F.array_remove(F.array_remove(F.array_remove("content", NUMBER), UNIT), NAME)) >= LITERALS
    other_form = F.xxhash64("first_after_number", *[F.get("content", F.lit(i)) for i in range(1, WINDOW)])
    forms = F.when(F.col("position") == 0, F.array("window", other_form)).otherwise(F.array("window"))
    windows = _windows(items, ["item_id", "first_after_number"]).where(literal)
    # A window that an item repeats counts once, so repetitive texts match in linear time.
    return windows.select("item_id", "position", F.explode(forms).alias("window")).groupBy("item_id", "window").agg(F.min("position").alias("position"))


def _matches(docs: DataFrame, item_windows: DataFrame, length: int = WINDOW) -> DataFrame:
    """``item_windows`` that stand in the ``words`` of documents, with doc_id and the place ``at`` which they do."""
    wanted = slots.bit_array(item_windows.select(slots.slot_of("window").alias("slot"))).scalar()
    doc_windows = _windows(docs, ["doc_id"], length).drop("content").where(slots.has_bit(wanted, slots.slot_of("window")))
    return doc_windows.withColumnRenamed("position", "at").join(item_windows, "window")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, share, first_word, same_values.

    ``share`` is the part of the item's windows found in one passage of the document, at least
    ``min_share``.  ``same_values`` tells an exact copy from one with other values.  A match in which
    the items' values are replaced at random, more than two for each on average, is dropped.  Values are compared
    inside matching windows, so words added elsewhere do no harm; if none can be, they don't count as the same.
    Items of fewer than WINDOW words or without a window of LITERALS literal words match only whole and word for word.
    Null and empty texts on either side match nothing.
    """
    after_number = F.concat(F.lit(f"{NUMBER} "), F.regexp_replace("text", f"^{BETWEEN_WORDS}", ""))
    items = benchmark.select(
        "item_id",
        template_of("text").alias("words"),
        words_of("text").alias("values"),
        F.get(template_of(after_number), F.lit(1)).alias("first_after_number"),
    )
    items = stage(items.dropDuplicates(["item_id", "words"]), "benchmark-templates")
    item_windows = _item_windows(items)
    matches = _matches(docs.select("doc_id", template_of("text").alias("words")), item_windows)
    offset = F.col("at") - F.col("position")
    # Each offset lies in two overlapping bands, so offsets up to DRIFT apart share one of them.
    bands = F.array(F.floor(offset / DRIFT), F.floor(offset / DRIFT) + 1)
    passages = (
        matches.select("doc_id", "item_id", "position", offset.alias("offset"), F.explode(bands).alias("band"))
        .groupBy("doc_id", "item_id", "band", "position")
        .agg(F.min("offset").alias("offset"))
        .groupBy("doc_id", "item_id", "band")
        .agg(
            F.count(F.lit(1)).alias("found"),
            F.min("offset").alias("offset"),
            F.collect_list(F.struct("position", "offset")).alias("matched"),
        )
    )
    sizes = item_windows.groupBy("item_id").agg(F.count_distinct("position").alias("windows"))
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("found"), "band")
    likely = (
        passages.join(sizes, "item_id")
        .where(F.col("found") >= min_share * F.col("windows"))
        .withColumn("rank", F.row_number().over(best))
        .where("rank = 1")
        .select("doc_id", "item_id", (F.col("found") / F.col("windows")).alias("share"), "offset", "matched")
    )
    leaks = _with_consistent_values(stage(likely, "likely-leaks"), docs, items)
    unmatched = items.where("size(words) > 0").join(item_windows, "item_id", "left_anti")
    unmatched = stage(unmatched.select("item_id", "values", F.least(F.size("values"), F.lit(WINDOW)).alias("length")), "items-without-windows")
    # At most WINDOW lengths.
    for row in unmatched.select("length").distinct().collect():
        leaks = leaks.unionByName(_find_verbatim(docs, unmatched.where(F.col("length") == row.length), row.length))
    return leaks


def _find_verbatim(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Documents that hold all ``values`` of an item, ``length`` or more, in a row, in upper or lower case."""
    in_lower_case = F.transform("values", F.lower).alias("words")
    # Windows side by side, and the last one, cover every word.
    covering = (F.col("position") % length == 0) | (F.col("position") == F.col("n_words") - length)
    windows = _windows(items.select("item_id", in_lower_case, F.size("values").alias("n_words")), ["item_id", "n_words"], length).where(covering)
    doc_words = docs.select("doc_id", words_of("text").alias("values")).select("doc_id", in_lower_case)
    return (
        _matches(doc_words, windows.drop("content"), length)
        .groupBy("doc_id", "item_id", "n_words", (F.col("at") - F.col("position")).alias("offset"))
        .agg(F.count_distinct("position").alias("found"))
        .where(F.col("found") == F.ceil(F.col("n_words") / length))
        .groupBy("doc_id", "item_id")
        .agg(F.min("offset").cast("long").alias("first_word"))
        .select("doc_id", "item_id", F.lit(1.0).alias("share"), "first_word", F.lit(True).alias("same_values"))
    )


def _with_consistent_values(likely: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    texts = slots.rows_with(docs.select("doc_id", "text"), likely).dropDuplicates(["doc_id"])
    doc_words = texts.select("doc_id", template_of("text").alias("doc_words"), words_of("text").alias("doc_values"))
    in_window = F.sequence(F.lit(0), F.lit(WINDOW - 1))

    def compared(match: Column) -> Column:
        def pair(i: Column) -> Column:
            here, there = match["position"] + i, match["position"] + match["offset"] + i
            sides = {"words": here, "values": here, "doc_words": there, "doc_values": there}
            # A window that begins before the text does, after other words were dropped, has no words there.
            return F.struct(*[F.when(at >= 0, F.get(name, at)).alias(name) for name, at in sides.items()])

        return F.transform(in_window, pair)

    pairs = F.flatten(F.transform("matched", compared)).alias("pairs")
    holds_values = F.exists("words", lambda word: word.rlike(f"[{''.join(PLACEHOLDERS)}]")).alias("holds_values")
    aligned = likely.join(doc_words, "doc_id").join(items, "item_id").select("doc_id", "item_id", "share", "offset", pairs, holds_values)
    # Words such as "Route66" hold placeholders too.
    filled = F.filter("pairs", lambda p: p["words"].rlike(f"[{''.join(PLACEHOLDERS)}]") & (p["words"] == p["doc_words"]))
    replaced = F.array_distinct(F.transform(filled, lambda p: F.struct(p["values"].alias("old"), p["doc_values"].alias("new"))))
    judged = aligned.withColumn("replaced", replaced)
    return judged.where(F.size("replaced") <= 2 * F.size(F.array_distinct("replaced.old"))).select(
        "doc_id",
        "item_id",
        "share",
        F.greatest("offset", F.lit(0)).cast("long").alias("first_word"),
        (F.forall("replaced", lambda p: p["old"] == p["new"]) & (~F.col("holds_values") | (F.size("replaced") > 0))).alias("same_values"),
    )
