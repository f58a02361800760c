"""Find names that are a few typing errors apart without comparing all pairs.

An edit changes at most three of a name's three-letter parts.  So two names that are
``EDITS`` edits apart share one of their rarest parts, if each lists one more than all
edits can change.  Common words of the catalogue are never looked up that way.  Names too
short for this are found by deleting up to ``EDITS`` letters from both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import normalise_name

EDITS = 2
PART = 3
#: Rarest parts that a name is looked up by.
LISTED = PART * EDITS + 1
#: Names from this length have enough parts.
LONG = LISTED + PART - 1


def name_parts(key: Column) -> Column:
    """All parts of a name, each with its number among equal ones, so that they all differ."""
    parts = F.transform(F.sequence(F.lit(1), F.length(key) - PART + 1), lambda at: F.substring(key, at, F.lit(PART)))
    return F.transform(parts, lambda part, at: F.concat(
        part, F.size(F.filter(F.slice(parts, F.lit(1), at + 1), lambda other: other == part)).cast("string")))


def shortened(texts: Column) -> Column:
    """``texts`` and what is left of each when any one letter is deleted."""
    fewer = F.flatten(F.transform(texts, lambda text: F.when(F.length(text) > 0, F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))))
        .otherwise(F.array().cast("array<string>"))))
    return F.array_distinct(F.concat(texts, fewer))


def pairs_sharing(listed: DataFrame) -> DataFrame:
    """Pairs of different names (key) that share an entry (at) and differ little in length."""
    a, b = (listed.select("at", F.col("key").alias(f"name_{side}")) for side in ("a", "b"))
    near = F.abs(F.length("name_a") - F.length("name_b")) <= EDITS
    return a.join(b, "at").where((F.col("name_a") < F.col("name_b")) & near).drop("at")


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of names (product_name) one or two edits apart: name_a, name_b and n_edits.

    Names are compared by their normalised keys, by code points; null names are ignored.
    """
    keys = names.select(normalise_name("product_name").alias("key")).dropna().distinct()
    parts = keys.where(F.length("key") >= LONG).select("key", F.explode(name_parts(F.col("key"))).alias("at"))
    uses = parts.groupBy("at").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy("uses", "at"))
    rarest = parts.join(uses, "at").withColumn("rank", rank).where(F.col("rank") <= LISTED)
    # A short name may be close to one that is just long enough.
    variants = F.array(F.col("key"))
    for _ in range(EDITS):
        variants = shortened(variants)
    short = keys.where(F.length("key") < LONG + EDITS).select("key", F.explode(variants).alias("at"))
    edits = F.levenshtein("name_a", "name_b", EDITS)
    return (pairs_sharing(rarest).unionByName(pairs_sharing(short)).withColumn("n_edits", edits)
            .where(F.col("n_edits") > 0).distinct())

