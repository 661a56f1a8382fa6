"""Dimension tables from their JSON forms: code lists, company records and name aliases.

Code lists and company records arrive as JSON arrays of objects (as a lookup service
returns them); aliases as one JSON object mapping a name to its alias. Each becomes the
table the jobs read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


BYTE_ORDER_MARK = "^\ufeff"  # some files start with it


def read_dimensions(spark: SparkSession, code_lists: dict[str, str], companies_path: str, aliases: dict[str, str]) -> DataFrame:
    """All dimension files as flat rows: (dimension, list, position, id, name, alias, country_id).

    ``code_lists`` and ``aliases`` map each list and alias kind to its file. Columns that don't
    apply to a dimension are null.
    """
    codes = [read_code_list(spark, path, name).select(
        F.lit("code").alias("dimension"), "list", F.col("pos").alias("position"), F.col("id").cast("bigint"), "name"
    ) for name, path in code_lists.items()]
    companies = read_companies(spark, companies_path).select(
        F.lit("company").alias("dimension"), F.col("company_id").alias("id"), F.col("proper_name").alias("name"), "country_id"
    )
    named = [read_aliases(spark, path, kind).select(F.lit("alias").alias("dimension"), F.col("kind").alias("list"), "name", "alias") for kind, path in aliases.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*codes, companies, *named])
    return rows.select("dimension", "list", "position", "id", "name", "alias", "country_id")


def read_code_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """A code list file ([{"Id": .., "Name": ..}, ...]) as (list, pos, name, id); ``pos`` is the
    position in the file, so the first of two equal names can win."""
    text = spark.read.text(path, wholetext=True)
    items = F.from_json(F.regexp_replace("value", BYTE_ORDER_MARK, ""), "array<struct<Id:int,Name:string>>")
    return text.select(F.posexplode(items).alias("pos", "c")).select(
        F.lit(list_name).alias("list"), F.col("pos").cast("int"), F.col("c.Name").alias("name"), F.col("c.Id").alias("id")
    )


def read_companies(spark: SparkSession, path: str) -> DataFrame:
    """Company records ([{"Id", "ProperName", "LocalName", "NationalityOfBusinessId", "IsActive"}])."""
    schema = "Id bigint, ProperName string, LocalName string, NationalityOfBusinessId int, IsActive boolean"
    rows = spark.read.schema(schema).option("multiLine", "true").json(path)
    return rows.select(
        F.col("Id").alias("company_id"), F.col("ProperName").alias("proper_name"), F.col("LocalName").alias("local_name"),
        F.col("NationalityOfBusinessId").alias("country_id"), F.coalesce("IsActive", F.lit(True)).alias("is_active"),
    )


def read_aliases(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A name-to-alias JSON object as (kind, name, alias); a leading byte-order mark is ignored."""
    text = spark.read.text(path, wholetext=True)
    body = F.regexp_replace("value", BYTE_ORDER_MARK, "")
    return text.select(F.explode(F.from_json(body, "map<string,string>")).alias("name", "alias")).select(
        F.lit(kind).alias("kind"), "name", "alias"
    )
