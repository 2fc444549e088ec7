"""Airport codes that people may have meant when their search found nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.search import _HITS_SQL, batch_search_hits
from tarmac.sources.flights import over_clean_flights


def _with_one_left_out(text: Column) -> Column:
    """The text, and the text without each of its characters."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), shorter))


def _one_error_apart(typed: Column, code: Column) -> Column:
    """Whether one character was added, left out or replaced, or two neighbours were swapped."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(code) - 1, F.lit(1)))
    swapped = F.transform(
        places, lambda i: F.concat(F.substr(code, F.lit(1), i - 1), F.substr(code, i + 1, F.lit(1)), F.substr(code, i, F.lit(1)), F.substr(code, i + 2))
    )
    return (F.levenshtein(typed, code) == 1) | F.array_contains(swapped, typed)


def suggest_airport_codes(searches: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Listed codes at most one typing error from what was typed in searches without a hit.

    Returns search_id, field (origin or dest), suggestion, typed (upper-cased, without spaces around it) and errors, which
    is 0 where only such spaces were wrong.  Fields that are empty or name a listed airport are left alone.

    Texts one error apart are equal once a character is left out of one or both, so they are joined on those shorter
    texts, and no search meets all airports.
    """
    codes = airports.select(F.col("iata_code").alias("suggestion")).distinct()
    missed = batch_search_hits(searches, flights).where("hits = 0").select("search_id")
    fields = F.create_map(F.lit("origin"), F.upper("origin_input"), F.lit("dest"), F.upper("dest_input"))
    asked = searches.join(missed, "search_id", "left_semi").select("search_id", F.explode(fields).alias("field", "input"))
    asked = asked.where("input <> ''").join(codes, F.col("input") == F.col("suggestion"), "left_anti")
    # Many searches hold the same typing error, and pasted sentences are like no code.
    longest = codes.agg(F.max(F.char_length("suggestion"))).scalar()
    asked = asked.select("search_id", "field", F.trim("input").alias("typed")).where(F.char_length("typed") <= longest + 1)
    typed = asked.select("typed").distinct().select("typed", F.explode(_with_one_left_out(F.col("typed"))).alias("part"))
    near = typed.join(codes.select("suggestion", F.explode(_with_one_left_out(F.col("suggestion"))).alias("part")), "part")
    same = F.col("typed") == F.col("suggestion")
    near = near.select("typed", "suggestion").distinct().where(same | _one_error_apart(F.col("typed"), F.col("suggestion")))
    return asked.join(near, "typed").select("search_id", "field", "suggestion", "typed", F.when(same, 0).otherwise(1).alias("errors"))


# A code with one error as LIKE patterns, in which _ is any one character.
SUGGEST_AIRPORT_CODES_SQL = over_clean_flights(f"""
WITH codes AS (SELECT DISTINCT IATA_CODE AS suggestion FROM airport_points),
patterns AS (
  SELECT suggestion, unnest([left(suggestion, i) || '_' || substr(suggestion, i + 1), left(suggestion, i) || '_' || substr(suggestion, i + 2),
                             left(suggestion, i) || substr(suggestion, i + 2),
                             left(suggestion, i) || substr(suggestion, i + 2, 1) || substr(suggestion, i + 1, 1) || substr(suggestion, i + 3)]) AS pattern
  FROM codes, range(0, 4) AS places(i) WHERE i <= length(suggestion)),
asked AS (
  SELECT search_id, field, input, trim(input, ' ') AS typed FROM (
    SELECT search_id, unnest(['origin', 'dest']) AS field, unnest([upper(origin_input), upper(dest_input)]) AS input
    FROM flight_searches WHERE search_id IN (SELECT search_id FROM ({_HITS_SQL}) WHERE hits = 0))
  WHERE input <> '' AND input NOT IN (SELECT suggestion FROM codes))
SELECT DISTINCT search_id, field, suggestion, typed, (typed <> suggestion)::INT AS errors
FROM asked JOIN patterns ON typed LIKE pattern
""")
