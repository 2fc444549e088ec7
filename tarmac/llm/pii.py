"""Personal data: patterns propose spans, checksums confirm them, words before them adjust a score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A proposal is reported from this score on.
MIN_SCORE = 0.5
#: Characters before a proposal in which context words count.
CONTEXT = 40


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is proposed, confirmed and scored.

    ``hint`` is text without which the pattern can't match, or a cheap pattern for the same;
    it spares most documents the full search.  Patterns use possessive repeats, so long
    runs of digits or letters take linear time and no deep recursion.
    """

    name: str
    hint: str
    pattern: str
    score: float
    context: str


KINDS = [
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|contact|write to",
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.7, r"\bip\b|address|host|server"),
    Kind("card", "[0-9][ -]?[0-9]", r"[0-9](?:[ -]?+[0-9])++", 0.8, "card|visa|credit|payment"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", 0.8, "phone|tel|call|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", 0.8, "iban|account|bank"),
    Kind("local_phone", "[0-9]{3}[ .-][0-9]{4}", r"(?<![0-9+(] ?)\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", 0.3, "phone|tel|call|mobile|fax"),
]
#: Added to the score when a context word stands before the proposal.
CONTEXT_BONUS = 0.3


def passes_luhn(digits: Column) -> Column:
    """Luhn checksum of a string of digits."""
    places = F.split(F.reverse(digits), "")
    weighted = F.transform(
        places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.cast("int")))
    )
    return F.aggregate(weighted, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def passes_mod97(code: Column) -> Column:
    """ISO 7064 mod-97 checksum of an account number, letters counting from A = 10."""
    plain = F.replace(code, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    rest = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda r, c: F.when(c == "", r)
        .when(c.between("0", "9"), (r * 10 + c.cast("int")) % 97)
        .otherwise((r * 100 + F.ascii(c) - 55) % 97),
    )
    return rest == 1


def account_number(found: Column) -> Column:
    """The longest part of a proposal, from its start to a space or its end, that is an account number; null if none is.

    Words in upper case after an account number look like further digits of it.
    """
    parts = F.split(found, " ")
    endings = F.transform(F.sequence(F.size(parts), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(parts, 1, n), " "))
    return F.get(F.filter(endings, lambda code: (F.char_length(F.replace(code, F.lit(" "), F.lit(""))) >= 15) & passes_mod97(code)), F.lit(0))


def confirmed(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.char_length(digits)
    parts_fit = ~found.rlike(r"(?:^|\.)0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    return (
        F.when(kind == "ip", parts_fit)
        .when(kind == "card", F.when(n.between(13, 19), passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .when(kind == "iban", found.isNotNull())
        .otherwise(True)
    )


def _proposals(kind: Kind) -> Column:
    """All matches in a text with the length and the end of the text between them."""
    pattern = F.lit(kind.pattern)
    hinted = F.col("text").contains(kind.hint) if len(kind.hint) == 1 else F.col("text").rlike(kind.hint)
    matches = F.when(hinted, F.regexp_extract_all("text", pattern, F.lit(0)))
    gaps = F.when(F.size(matches) > 0, F.split("text", kind.pattern, -1))
    pairs = F.arrays_zip(gaps, matches).cast("array<struct<gap:string,found:string>>")
    cut = F.transform(
        F.filter(pairs, lambda p: p.found.isNotNull()),
        lambda p: F.struct(F.char_length(p.gap).alias("gap"), F.right(p.gap, F.lit(CONTEXT)).alias("before"), p.found.alias("found")),
    )
    return F.struct(F.lit(kind.name).alias("kind"), cut.alias("spans"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in whole texts: doc_id, kind, start, end, found, score.

    Positions are code points from 0, the end exclusive.  Matches are the leftmost ones and do not
    overlap within a kind; one that fails its check is dropped.  Null and empty texts have none.
    Rows that repeat a doc_id with the same text count once.
    """
    proposed = (
        docs.where("text IS NOT NULL")
        .select("doc_id", F.explode(F.array(*[_proposals(kind) for kind in KINDS])).alias("of"))
        .select("doc_id", "of.kind", F.posexplode("of.spans").alias("number", "span"))
        .select("doc_id", "kind", "number", "span.*")
        .dropDuplicates(["doc_id", "kind", "number"])
    )
    so_far = Window.partitionBy("doc_id", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.char_length("found")).over(so_far)
    context = F.create_map(*[F.lit(x) for kind in KINDS for x in (kind.name, "(?i)" + kind.context)])
    base = F.create_map(*[F.lit(x) for kind in KINDS for x in (kind.name, kind.score)])
    near = F.regexp_like("before", context[F.col("kind")])
    score = F.least(F.lit(1.0), base[F.col("kind")] + F.when(near, CONTEXT_BONUS).otherwise(0.0))
    return (
        proposed.withColumn("start", end - F.char_length("found"))
        .withColumn("found", F.when(F.col("kind") == "iban", account_number(F.col("found"))).otherwise(F.col("found")))
        .where(confirmed(F.col("kind"), F.col("found")))
        .select("doc_id", "kind", "start", (F.col("start") + F.char_length("found")).alias("end"), "found", score.alias("score"))
        .where(F.col("score") >= MIN_SCORE)
    )
