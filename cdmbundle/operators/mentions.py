"""Finding given values inside free text.

An inverted index leads from words to the values that hold them. A value found in a
text brings all its words along, so each value is indexed under its rarest word only,
and a text is compared with just the values whose word it has. Texts are not
multiplied by their words: the words go to the join with a digest of the text.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words, and single signs for values without a word.
WORDS = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd} ]"


def plain(text: Column) -> Column:
    """Lower case, with every run of white space (no-break spaces and line breaks too) as one blank and none outside."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)))


def value_index(values: DataFrame) -> DataFrame:
    """``word`` and ``value`` for each distinct ``value``: the word that the fewest values share, the longest among equals."""
    words = values.select("value").distinct().select("value", F.explode(_words(F.col("value"))).alias("word"))
    shared = words.join(words.groupBy("word").agg(F.count("*").alias("holders")), "word")
    # a sign is a last resort, as texts are full of them
    best = Window.partitionBy("value").orderBy(~F.col("word").rlike(r"[\p{L}\p{Nd}]"), "holders", F.desc(F.length("word")), "word")
    return shared.withColumn("nth", F.row_number().over(best)).where("nth = 1").select("word", "value")


def find_values(texts: DataFrame, values: DataFrame) -> DataFrame:
    """Which values stand in which texts, with no letter or digit directly before or after.

    ``texts`` has ``text`` and any other columns, ``values`` has ``value`` and any others. Case
    and the kind and length of white space do not matter. NULL and blank values are never found.
    Returns the other columns of ``texts``, and ``found``: the distinct other
    columns of the values in that text. Texts without any are left out.
    """
    named = [c for c in values.columns if c != "value"]
    known = values.select(plain(F.col("value")).alias("value"), F.struct(*named).alias("about")).where("value <> ''").distinct()
    kept = texts.select(F.struct(*[c for c in texts.columns if c != "text"]).alias("row"), plain(F.col("text")).alias("text"))
    kept = kept.where("text <> ''").withColumn("print", F.md5("text"))
    words = kept.select("print", F.explode(_words(F.col("text"))).alias("word"))
    held = words.join(value_index(known), "word").select("print", "value").distinct().join(known, "value")
    # \E inside a value would end the quotation
    literal = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])\Q"), F.replace("value", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit(r"\E(?![\p{L}\p{Nd}])"))
    candidates = held.groupBy("print").agg(F.collect_list(F.struct(literal.alias("pattern"), "about")).alias("values"))
    found = F.filter("values", lambda v: F.regexp_like("text", v["pattern"]))
    matched = kept.join(candidates, "print").select("row.*", F.array_distinct(F.transform(found, lambda v: v["about"])).alias("found"))
    return matched.where(F.size("found") > 0)


def blanked_values_in_texts(providers: DataFrame, texts: Mapping[str, tuple[DataFrame, str, str]], columns: tuple[str, ...] = ("provider_name", "npi", "dea", "provider_source_value")) -> DataFrame:
    """Provider details that the export blanks, but that its texts still tell.

    ``texts`` maps a table's name to its rows, id column and text column. Returns
    ``table_name``, ``row_id``, ``column_name``, ``provider_id`` and ``matching_rows``,
    the rows with that id whose text holds the provider's value.
    """
    values = reduce(DataFrame.union, [providers.select(F.lit(c).alias("column_name"), "provider_id", F.col(c).cast("string").alias("value")) for c in columns])
    rows = [df.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.col(text).alias("text")) for name, (df, key, text) in texts.items()]
    found = find_values(reduce(DataFrame.union, rows), values)
    each = found.select("table_name", "row_id", F.inline("found"))
    return each.groupBy("table_name", "row_id", "column_name", "provider_id").agg(F.count("*").alias("matching_rows"))
