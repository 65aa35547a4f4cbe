"""Finding many patterns in many texts without comparing each pattern with each text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import units

# Patterns are looked up by so many of their first characters.
OPENING = 8


def occurrences(texts: DataFrame, text: str, patterns: DataFrame, pattern: str) -> DataFrame:
    """Rows of both tables, joined wherever ``pattern`` occurs in ``text``, and ``at``, the place (from 0).

    Each place of a text is looked up once by the characters that follow, so a text costs
    time in proportion to its length, and both sides are shuffled by what they look for.
    A pattern that occurs several times gives several rows; an empty or null one gives none.
    """
    longest = patterns.select(F.greatest(F.max(F.length(pattern)), F.lit(1))).scalar()
    following = F.concat(F.lit("(?s)(?=(.{1,"), longest.cast("string"), F.lit("}))"))
    places = texts.select("*", F.posexplode(F.regexp_extract_all(F.col(text), following, F.lit(1))).alias("at", "_following"))
    upto = F.sequence(F.lit(1), F.least(F.length("_following"), F.lit(OPENING)))
    places = places.withColumn("_opening", F.explode(F.transform(upto, lambda n: F.substring(F.col("_following"), F.lit(1), n))))
    keyed = patterns.withColumn("_opening", F.substring(pattern, 1, OPENING))
    found = units.join(places, keyed, "_opening").where(F.col("_following").startswith(F.col(pattern)))
    return found.drop("_opening", "_following")
