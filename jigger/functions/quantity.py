"""Parsing free-text quantities ("1 1/2 oz", "¾ oz", "2-3 dashes", "a pinch")
into an amount and a standard unit, as Spark column expressions.

The unit vocabulary is a small fixed table, joined as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jigger.functions import text

# Standard units with their size in millilitres (NULL for counted units).
UNITS = [
    ("oz", 29.5735), ("ml", 1.0), ("cl", 10.0), ("l", 1000.0), ("tsp", 4.92892), ("tbsp", 14.7868),
    ("cup", 236.588), ("shot", 44.3603), ("jigger", 44.3603), ("dash", 0.92), ("drop", 0.05),
    ("splash", 5.9), ("bottle", 750.0), ("can", 355.0), ("part", None), ("pinch", None), ("twist", None),
    ("wedge", None), ("slice", None), ("sprig", None), ("whole", None), ("piece", None), ("leaf", None),
]

# Spellings of each standard unit.
UNIT_SPELLINGS = {
    "oz": ["oz", "ounce", "ounces", "fl oz"], "ml": ["ml", "milliliter", "milliliters", "millilitre", "millilitres"],
    "cl": ["cl", "centiliter", "centiliters", "centilitre", "centilitres"], "l": ["l", "liter", "litre"],
    "tsp": ["tsp", "teaspoon", "teaspoons"], "tbsp": ["tbsp", "tblsp", "tablespoon", "tablespoons"],
    "cup": ["cup", "cups"], "shot": ["shot", "shots"], "jigger": ["jigger", "jiggers"],
    "dash": ["dash", "dashes"], "drop": ["drop", "drops"], "splash": ["splash", "splashes"],
    "bottle": ["bottle", "bottles"], "can": ["can", "cans"], "part": ["part", "parts"],
    "pinch": ["pinch", "pinches"], "twist": ["twist", "twists"], "wedge": ["wedge", "wedges"],
    "slice": ["slice", "slices"], "sprig": ["sprig", "sprigs"], "whole": ["whole"],
    "piece": ["piece", "pieces"], "leaf": ["leaf", "leaves"],
}

# Number words at the start of a quantity.
NUMBER_WORDS = {"a": 1.0, "an": 1.0, "one": 1.0, "two": 2.0, "three": 3.0, "four": 4.0, "half": 0.5}

# Single-character fractions.
VULGAR_FRACTIONS = {"¼": 0.25, "½": 0.5, "¾": 0.75, "⅓": 1 / 3, "⅔": 2 / 3, "⅛": 0.125}

_VULGAR = "[" + "".join(VULGAR_FRACTIONS) + "]"
# A unit may follow a figure directly (50ml), but not a number word.
_NUMBER = (r"^((?:\d+\s+\d+/\d+|\d+/\d+|\d+\s*" + _VULGAR + r"|\d+(?:\.\d+)?\s*[-–]\s*\d+(?:\.\d+)?|\d+(?:\.\d+)?|"
           + _VULGAR + r")(?![\d/])|(?:" + "|".join(sorted(NUMBER_WORDS, key=len, reverse=True)) + r")(?!\w))")

# What may stand before the number, and between the number and its unit.
_LEAD = r"^(?:about|approx\.?|ca\.?|juice of|zest of|peel of)\s+"
_SIZES = r"^(?:(?:large|medium|small|big|long|thin|thick|fresh|heaping|level|scant|generous)\s+)+"


def unit_table(spark: SparkSession) -> DataFrame:
    """(spelling, unit, ml_per_unit) for every known spelling."""
    ml = dict(UNITS)
    rows = [(spelling, unit, ml[unit]) for unit, spellings in UNIT_SPELLINGS.items() for spelling in spellings]
    return spark.createDataFrame(rows, "spelling string, unit string, ml_per_unit double")


def _to_number(token: Column) -> Column:
    """Value of a number token: mixed fraction (1 1/2, 1½), fraction, range midpoint, decimal,
    single-character fraction or number word."""
    mixed = F.regexp_extract(token, r"^(\d+)\s+(\d+)/(\d+)$", 0) != ""
    frac = F.regexp_extract(token, r"^(\d+)/(\d+)$", 0) != ""
    rng = F.regexp_extract(token, r"^(\d+(?:\.\d+)?)\s*[-–]\s*(\d+(?:\.\d+)?)$", 0) != ""
    joined = r"^(\d+)\s*(" + _VULGAR + ")$"

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(token, pattern, i).cast("double")

    vulgar = F.create_map(*[x for k, v in VULGAR_FRACTIONS.items() for x in (F.lit(k), F.lit(v))])
    words = F.create_map(*[x for k, v in NUMBER_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return (F.when(mixed, grp(r"^(\d+)\s", 1) + grp(r"\s(\d+)/", 1) / F.nullif(grp(r"/(\d+)$", 1), F.lit(0.0)))
            .when(frac, grp(r"^(\d+)/", 1) / F.nullif(grp(r"/(\d+)$", 1), F.lit(0.0)))
            .when(rng, (grp(r"^(\d+(?:\.\d+)?)", 1) + grp(r"[-–]\s*(\d+(?:\.\d+)?)$", 1)) / 2)
            .when(F.regexp_extract(token, joined, 0) != "", grp(joined, 1) + vulgar[F.regexp_extract(token, joined, 2)])
            .otherwise(F.coalesce(token.try_cast("double"), vulgar[token], words[token])))


def split_quantity(df: DataFrame, raw_col: str) -> DataFrame:
    """Add amount, unit (standard), ml (amount in millilitres when the unit is a
    volume) to ``df`` from the free-text column ``raw_col``."""
    spark = df.sparkSession
    s = F.lower(text.strip(F.regexp_replace(F.col(raw_col), r"\([^)]*\)", " ")))
    parsed = df.withColumn("_s", F.regexp_replace(s, _LEAD, "")).withColumn("_tok", F.regexp_extract("_s", _NUMBER, 1))
    rest = text.strip(F.expr("substring(_s, length(_tok) + 1)"))
    parsed = parsed.withColumn("_rest", F.regexp_replace(rest, _SIZES, ""))
    parsed = parsed.withColumn("amount", F.when(F.col("_tok") != "", _to_number(F.col("_tok"))))
    parsed = parsed.withColumn("_word", F.regexp_extract("_rest", r"^(fl oz|[^\s.,;]+)", 1))
    units = unit_table(spark)
    # The unit table has a fixed, small number of rows.
    out = parsed.join(F.broadcast(units), parsed["_word"] == units["spelling"], "left")
    return (out.withColumn("ml", F.col("amount") * F.col("ml_per_unit"))
            .drop("_s", "_tok", "_rest", "_word", "spelling", "ml_per_unit"))
