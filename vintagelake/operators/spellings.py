"""One spelling for each type, country and region of the catalogue.

Deliveries write the same value in several ways (case, spaces, accents in decomposed
form), which splits filters and cards. Values are compared in a common form, and of the
clean texts of a value the one that most wines have is chosen. Only distinct texts are
cleaned and compared, and counts are summed before they are shuffled, so a country that
holds a third of all wines costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text, name_key


def chosen_spellings(rows: DataFrame, columns: list[str], text: str, value: Column) -> DataFrame:
    """``columns`` and ``spelling``: how ``text`` is to be written, per distinct ``columns``.

    Texts with the same ``value`` share a spelling: the clean text that most rows have, or the
    smallest by code point of several. ``value`` may use ``clean``, the clean text.
    """
    texts = (rows.where(F.col(text).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("clean", clean_text(F.col(text))).withColumn("value", value))
    chosen = (texts.groupBy("value", "clean").agg(F.sum("rows").alias("rows"))
              .groupBy("value").agg(F.min(F.struct(-F.col("rows"), "clean")).alias("best"))
              .select("value", F.col("best.clean").alias("spelling")))
    return texts.join(chosen, "value").select(*columns, "spelling")


def conform_catalogue(wines: DataFrame) -> DataFrame:
    """Current ``wines`` with one spelling per type, country and regionid.

    Types and countries are the same when they differ in case, white space or Unicode form
    only; region names when their wines share a regionid. A region name without regionid is
    only cleaned; nulls stay null. Returns wineid, type, country, regionid, regionname and
    ``changed_columns``, ascending. ``wines`` is read several times. Conforming the result
    again changes nothing.
    """
    region = F.when(F.col("regionid").isNull(), F.concat(F.lit("name "), "clean")).otherwise(
        F.concat(F.lit("id "), "regionid"))
    out = wines.select("wineid", "type", "country", "regionid", "regionname")
    for text, columns, value in (("type", ["type"], name_key(F.col("type"))),
                                 ("country", ["country"], name_key(F.col("country"))),
                                 ("regionname", ["regionid", "regionname"], region)):
        spelling = chosen_spellings(wines, columns, text, value).select(
            *[F.col(c).alias(f"_{c}") for c in columns], F.col("spelling").alias(f"{text}_spelling"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
        out = out.join(spelling, same, "left").drop(*[f"_{c}" for c in columns])
    changed = [F.when(F.col(c) != F.col(f"{c}_spelling"), F.lit(c)) for c in ("country", "regionname", "type")]
    return out.select("wineid", F.col("type_spelling").alias("type"), F.col("country_spelling").alias("country"),
                      "regionid", F.col("regionname_spelling").alias("regionname"),
                      F.array_compact(F.array(*changed)).alias("changed_columns"))
