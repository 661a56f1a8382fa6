"""Directory companies whose names are nearly those that found no company.

Two names at most two edits apart become equal when each loses at most two characters, and so do
their beginnings. So each name is listed under its beginning with up to two characters removed, and only names
that meet there are compared in full. The work grows with the names, not with their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.operators.companies import SHORT_NAME

MOST_EDITS = 2
#: Characters of a name that its keys are made of; more make fewer names meet, but give more keys.
KEY_CHARS = 10


def deletion_keys(name: Column, most_edits: int = MOST_EDITS) -> Column:
    """Hashes of the name's beginning with up to ``most_edits`` of its characters removed."""

    def shortened(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(KEY_CHARS))))

    variants = F.array(F.substring(name, 1, KEY_CHARS))
    for _ in range(most_edits):
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants, shortened))))
    return F.transform(variants, lambda v: F.xxhash64(v))


def misspelled_company_names(names: DataFrame, ids: DataFrame, companies: DataFrame, country_id: int = C.HOME_COUNTRY_ID) -> DataFrame:
    """(name, company_id, matched_name, distance) of active companies in the country whose proper or
    local name is at most two edits from an unresolved name.

    ``names`` are normalized names, ``ids`` the ids they resolved to (-1 for none). ``name`` is the
    phrase the directory is searched for; one of at most 2 characters is never searched. An edit
    inserts, removes or replaces a character; case is ignored. ``matched_name`` is the nearer of a
    company's two names, the proper one if both are equally near.
    """
    unresolved = ids.where("company_id = -1").join(names, ["kind", "name"]).select(C.without_company_sign("clean_name").alias("name"))
    phrases = unresolved.where(F.length("name") > SHORT_NAME).distinct().withColumn("_phrase", F.lower("name"))
    written = F.explode(F.array(*[F.struct(F.lit(i).alias("order"), F.col(c).alias("matched_name")) for i, c in enumerate(("proper_name", "local_name"))]))
    entries = companies.where(F.col("is_active") & (F.col("country_id") == country_id)).select("company_id", written.alias("w"))
    entries = entries.select("company_id", "w.*").where("matched_name IS NOT NULL").withColumn("_entry", F.lower("matched_name"))
    met = phrases.withColumn("_key", F.explode(deletion_keys(F.col("_phrase")))).join(
        entries.withColumn("_key", F.explode(deletion_keys(F.col("_entry")))), "_key"
    )
    near = met.withColumn("distance", F.levenshtein("_phrase", "_entry", MOST_EDITS)).where("distance >= 0")
    best = F.min(F.struct("distance", "order", "matched_name")).alias("best")
    return near.groupBy("name", "company_id").agg(best).select("name", "company_id", "best.matched_name", "best.distance")
