"""Rearrange documents so that a model learns to fill in a missing middle.

A text consists of units: runs of the letters A to Z, and single other
characters. Two cuts between units give a prefix, a middle and a suffix, which
are written with markers in the order prefix, suffix, middle ("psm") or suffix,
prefix, middle ("spm"). Some texts stay as they are ("plain"). One match of a
pattern made for each row captures all three parts: it counts units up to each
cut, and possessive quantifiers keep it from ever going back, so texts of any
length match in one pass without deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "[A-Za-z]++|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """For each row of `docs`: doc (all its columns), n (units of its text), form,
    output, and prefix_chars and middle_chars, which are null for plain texts.

    The cuts and the form depend on `seed` and doc_id only, so a repeated id is cut
    the same way wherever its texts are equal. A null text counts as empty and a null
    doc_id as an empty one. Texts that are empty or contain a marker stay plain.
    `spm_percent` is the share of spm among the rearranged texts."""
    digits = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc.doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digits, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    text, units = F.col("text"), F.col("n") + 1
    first, second = F.least(draw[0] % units, draw[1] % units), F.greatest(draw[0] % units, draw[1] % units)
    stays = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draw[2] % 100 >= 100 - plain_percent)
    pattern = F.concat(
        F.lit(f"(?s)\\A((?:{UNIT}){{"), "first", F.lit(f"}}+)((?:{UNIT}){{"), F.col("second") - F.col("first"), F.lit("}+)(.*+)")
    )
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    at = {marker: F.instr("output", marker) for marker in (PREFIX, SUFFIX, MIDDLE)}
    prefix = F.when(F.col("form") == "psm", at[SUFFIX] - 4).when(F.col("form") == "spm", at[MIDDLE] - at[PREFIX] - 3)
    middle = F.when(F.col("form") != "plain", F.char_length("output") - at[MIDDLE] - 2)
    return (
        docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
        .withColumns({
            "first": first,
            "second": second,
            "form": F.when(stays, "plain").when(draw[3] % 100 < spm_percent, "spm").otherwise("psm"),
        })
        .withColumn("output", F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, order)))
        .select(
            "doc",
            "n",
            "form",
            "output",
            prefix.cast("long").alias("prefix_chars"),
            middle.cast("long").alias("middle_chars"),
        )
    )


def restore(output: Column, form: Column) -> Column:
    """The text that `rearrange` turned into `output`. A rearranged text has each
    marker once, as texts that contain one are never rearranged."""
    psm = F.regexp_replace(output, f"(?s)\\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)\\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
