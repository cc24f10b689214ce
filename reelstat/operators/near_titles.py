"""Links between records whose texts are equal or one character apart.

Texts are never compared in pairs. Each record enters groups for its text, for its text with
one character left out, and for its text with one character blanked:

* texts that agree once the same place is blanked differ in that character only, so all
  records of such a group match each other;
* a text with a character left out matches records that have exactly the rest as their text,
  so the group links to one of those, if there is any.

Groups are links to one member, and a group of thousands gives thousands of links, not pairs.
Digits number sequels: a digit is never the character that may differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _variants(text: Column) -> Column:
    """``struct(place, rest, exact)`` of every group that a text belongs to; place 0 is for whole texts."""
    whole = F.array(F.struct(F.lit(0).alias("place"), text.alias("rest"), F.lit(True).alias("exact")))
    places = F.filter(F.sequence(F.lit(1), F.length(text)), lambda i: ~F.substring(text, i, F.lit(1)).rlike("[0-9]"))
    rest = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    left_out = F.transform(places, lambda i: F.struct(F.lit(0).alias("place"), rest(i).alias("rest"), F.lit(False).alias("exact")))
    blanked = F.transform(places, lambda i: F.struct(i.alias("place"), rest(i).alias("rest"), F.lit(True).alias("exact")))
    return F.concat(whole, left_out, blanked)


def near_text_links(records: DataFrame, key: str, text: str, within: Sequence[str]) -> DataFrame:
    """``left, right`` links between the keys of records with equal ``within`` columns whose ``text`` is
    equal or one character apart, transitively complete. Null and blank texts link nothing."""
    own = F.trim(F.col(text))
    filled = records.select(F.col(key).alias("left"), *within, own.alias("_text")).filter("_text != ''")
    groups = filled.select("left", *within, F.inline(_variants(F.col("_text"))))
    # A digest of fixed size stands for the group, as long texts have many long variants.
    members = groups.select("left", "exact", F.unhex(F.md5(F.to_json(F.struct(*within, "place", "rest")))).alias("_group"))
    anchors = members.groupBy("_group").agg(F.min(F.when(F.col("exact"), F.col("left"))).alias("right"), F.min("left").alias("_low"), F.max("left").alias("_high"))
    anchors = anchors.filter(F.col("right").isNotNull() & (F.col("_low") != F.col("_high"))).select("_group", "right")
    return members.join(anchors, "_group").filter(F.col("left") != F.col("right")).select("left", "right").distinct()
