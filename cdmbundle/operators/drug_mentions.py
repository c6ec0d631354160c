"""Finding the drugs that clinical notes name, with their places in the text."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmbundle.operators.lookups import lookup

#: An unbroken run of letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"
BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"


@F.pandas_udf(T.ArrayType(T.LongType()))
def _starts(lengths: pd.Series) -> pd.Series:
    """Where each piece of a text begins, from the pieces' lengths."""
    return lengths.map(lambda each: np.cumsum(each, dtype=np.int64) - each)


def drug_names(drugs: DataFrame) -> DataFrame:
    """``name``, the first word of each drug's source value in lower case, and its smallest ``concept_id``, if any."""
    name = F.lower(F.regexp_extract("drug_source_value", WORD, 0)).alias("name")
    return drugs.select(name, "drug_concept_id").where("name <> ''").groupBy("name").agg(F.min("drug_concept_id").alias("concept_id"))


def drug_mentions(notes: DataFrame, drugs: DataFrame) -> DataFrame:
    """A row per place in ``note_text`` where a whole word is a drug's name, in any case.

    Returns ``note_id``, ``offset`` (characters before the word), ``lexical_variant`` (the
    word as written) and ``note_nlp_concept_id``. Notes are read in one pass; the
    names are broadcast if they are few.
    """
    pieces = F.regexp_extract_all("note_text", F.lit(f"{WORD}|{BETWEEN_WORDS}"), F.lit(0))
    cut = notes.where("note_text <> ''").select("note_id", pieces.alias("pieces"))
    placed = cut.withColumn("starts", _starts(F.transform("pieces", F.char_length)))
    words = placed.select("note_id", F.inline(F.arrays_zip("pieces", "starts"))).withColumn("name", F.lower("pieces"))
    found = words.join(lookup(drug_names(drugs), "drug-names"), "name")
    return found.select("note_id", F.col("starts").alias("offset"), F.col("pieces").alias("lexical_variant"), F.col("concept_id").alias("note_nlp_concept_id"))
