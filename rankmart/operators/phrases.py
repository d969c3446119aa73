"""Finding many phrases in many texts at once.

Each phrase is indexed by the one of its words that the fewest phrases contain. A text fetches its
candidates through its own words, and only those are compared. A text is thus never paired with every
phrase, and words that many phrases share bring up hardly any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """The words of a text in lower case, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def phrase_index(phrases: DataFrame, phrase_col: str = "phrase") -> DataFrame:
    """Add ``words`` and ``rarest``, the word by which a phrase is found; phrases without a word are left out."""
    split = phrases.withColumn("words", words(phrase_col))
    counts = split.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    each = split.select(phrase_col, "words", F.explode("words").alias("word")).distinct().join(counts, "word")
    rarest = each.groupBy(phrase_col, "words").agg(F.min(F.struct("n", "word"))["word"].alias("rarest"))
    return phrases.join(rarest, phrase_col)


def longest_phrase(texts: DataFrame, phrases: DataFrame, text_col: str = "text", phrase_col: str = "phrase", id_col: str = "id") -> DataFrame:
    """The phrase with most words that each distinct text contains, as ``(text_col, id_col)``.

    A text contains a phrase if the phrase's words stand in it next to each other and in order, whatever
    their case and what separates them. Of phrases equally long, the one with the smallest id counts.
    Texts without any phrase, and NULL texts, give no row.
    """

    def spaced(of: Column | str) -> Column:
        return F.concat(F.lit(" "), F.array_join(of, " "), F.lit(" "))

    index = phrase_index(phrases.select(F.col(id_col).alias("id"), F.col(phrase_col).alias("phrase")).distinct())
    index = index.select("rarest", "id", F.size("words").alias("n"), spaced("words").alias("needle"))
    each = texts.select(F.col(text_col).alias("text")).distinct().withColumn("words", words("text"))
    each = each.select("text", spaced("words").alias("spaced"), F.explode(F.array_distinct("words")).alias("rarest"))
    found = each.join(index, "rarest").where(F.contains("spaced", "needle"))
    return found.groupBy("text").agg(F.min(F.struct((-F.col("n")).alias("n"), "id"))["id"].alias(id_col)).withColumnRenamed("text", text_col)
