"""URL rules by a cascade of Bloom filters: exact for every key of the corpus, without a join.

Level 1 encodes the listed keys.  Level 2 encodes the other keys of the corpus that level 1
takes for listed, level 3 the listed keys that level 2 takes for false, and so on until a level
makes no error.  A key is listed if the number of levels that accept it in a row is odd.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import slots
from tarmac.session import stage

#: Bits per encoded key and hash functions per level.
BITS_PER_KEY = 8
HASHES = 3


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class Cascade:
    levels: list[tuple[DataFrame, int]]

    def holds(self, key: Column) -> Column:
        listed = F.lit(False)
        for number in range(len(self.levels), 0, -1):
            words, bits = self.levels[number - 1]
            listed = _accepts(words.scalar(), bits, number, key) & ~listed
        return listed


def _key_slots(key: Column, level: int, bits: int) -> list[Column]:
    return [slots.slot_of(key, F.lit(level), F.lit(i), bits=bits) for i in range(HASHES)]


def _accepts(words: Column, bits: int, level: int, key: Column) -> Column:
    accepted = F.lit(True)
    for slot in _key_slots(key, level, bits):
        accepted = accepted & slots.has_bit(words, slot)
    return accepted


def build_cascade(keys: DataFrame) -> Cascade:
    """The cascade for ``keys`` (key, listed), which holds every key that will be asked for, once.

    The sets to encode shrink with each level, so the loop ends when one is empty.
    """
    encode, test = keys.where("listed"), keys.where("NOT listed")
    levels: list[tuple[DataFrame, int]] = []
    while (n := encode.count()) > 0:
        level = len(levels) + 1
        bits = 64 * max(1, -(-n * BITS_PER_KEY // 64))
        at = encode.select(F.explode(F.array(*_key_slots(F.col("key"), level, bits))).alias("slot"))
        words = stage(slots.bit_array(at, bits), "url-filter-level")
        levels.append((words, bits))
        wrong = stage(test.where(_accepts(words.scalar(), bits, level, F.col("key"))), "url-filter-errors")
        encode, test = wrong, encode
    return Cascade(levels)


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty where the url is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: list[Rule], blocked_words: list[str]) -> DataFrame:
    """Add host, path, rule and verdict to ``pages``; the longest rule that fits a url decides.

    Where no rule fits, a url is blocked if a part of its host name, cut at dots and hyphens, is among
    ``blocked_words``, else allowed.  Pages without a host are allowed.  Columns of
    ``pages`` named like the added ones are replaced.
    """
    host, path = split_url("url")
    rows = pages.withColumns({"host": host, "path": path})
    labels = F.size(F.split("host", r"\."))
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    fitting = [
        F.when(
            (labels >= n) & (F.char_length("path") >= length) & (F.col("host") != ""),
            F.concat(F.substring_index("host", ".", -n), F.left("path", F.lit(length))),
        )
        for n, length in shapes
    ]
    named_host = F.when(F.col("host") != "", F.concat(F.lit("host "), "host"))
    rule_keys = [F.concat(F.lit(f"{verdict} "), key) for key in fitting for verdict in ("allow", "block")]
    asked = F.array_compact(F.array(*rule_keys, named_host))
    listed_rule = F.col("key").isin([f"{r.verdict} {r.host}{r.path}" for r in rules])
    listed_host = F.col("key").startswith("host ") & F.arrays_overlap(
        F.split(F.substr("key", F.lit(6)), "[.-]"), F.array(*map(F.lit, blocked_words)).cast("array<string>")
    )
    universe = rows.select(F.explode(asked).alias("key")).distinct().withColumn("listed", listed_rule | listed_host)
    cascade = build_cascade(stage(universe, "url-filter-keys"))
    lengths_and_keys = [F.when(cascade.holds(key), F.struct(F.char_length(key), key.alias("key"))) for key in rule_keys]
    best = F.array_max(F.array(*lengths_and_keys))["key"]
    otherwise = F.when(cascade.holds(named_host), "block").otherwise("allow")
    judged = rows.withColumn("rule", best)
    return judged.withColumn("verdict", F.coalesce(F.left("rule", F.lit(5)), otherwise)).withColumn(
        "rule", F.substr("rule", F.lit(7))
    )
