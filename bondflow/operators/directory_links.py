"""Directory entries that are one company, found with weights learned from the entries themselves.

Which agreement speaks for one company, and how strongly, is not known beforehand and nobody has labelled
pairs. So the weights are estimated by expectation maximisation: given weights, each pair is one company
with some probability; given these probabilities, each kind of agreement is counted among pairs that are
one company and among the rest, which gives new weights. Pairs that agree in the same way are counted
together, so only a few dozen numbers leave Spark, however many pairs there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.operators.common import smallest_linked
from bondflow.operators.misspellings import deletion_keys
from bondflow.session import cut_lineage

#: Legal forms, which say nothing about which company it is.
LEGAL_FORMS = r"(?i)[\s,]*\b(co\.?,?\s*ltd|ltd|inc|llc|plc)\b\.?$|㈜|\(주\)|주식회사"
HANGUL = "[가-힣]"
#: What pairs are compared by; each gives 0 for disagreement, more for closer agreement, null where unknown.
COMPARED = ["korean", "latin", "country", "status"]


@dataclass(frozen=True)
class LinkModel:
    """Share of compared pairs that are one company, and how often each agreement occurs among these
    (``same``) and among other pairs (``other``): {field: {level: probability}}."""

    share: float
    same: dict[str, dict[int, float]]
    other: dict[str, dict[int, float]]

    def probability(self, levels: dict[str, int | None]) -> float:
        """Probability that two entries which agree like this are one company."""
        known = [(name, level) for name, level in levels.items() if level is not None]
        yes = self.share * prod(self.same[name][level] for name, level in known)
        no = (1 - self.share) * prod(self.other[name][level] for name, level in known)
        return yes / (yes + no)


def learn_links(patterns: list[tuple[dict[str, int | None], int]], tolerance: float = 1e-9) -> LinkModel:
    """Estimates a model from counted patterns of agreement, until the share of one-company pairs stands still.

    The start assumes that pairs which agree are more often one company. A level that never occurs in a
    class keeps a small probability, so that no single field decides alone.
    """
    levels = {name: sorted({p[name] for p, _ in patterns} - {None}) for name in COMPARED}
    rising = {name: {x: (i + 1) for i, x in enumerate(found)} for name, found in levels.items()}
    same = {name: {x: w**3 / sum(v**3 for v in of.values()) for x, w in of.items()} for name, of in rising.items()}
    other = {name: {x: 1 / len(of) for x in of} for name, of in rising.items()}
    model, before = LinkModel(0.1, same, other), None
    while before is None or abs(model.share - before) > tolerance:
        before = model.share
        weighted = [(pattern, n, model.probability(pattern)) for pattern, n in patterns]

        def counted(of_same: bool) -> dict[str, dict[int, float]]:
            found = {}
            for name, values in levels.items():
                sums = {x: 0.5 + sum(n * (p if of_same else 1 - p) for pattern, n, p in weighted if pattern[name] == x) for x in values}
                found[name] = {x: s / sum(sums.values()) for x, s in sums.items()}
            return found

        total = sum(n for _, n in patterns)
        model = LinkModel((0.5 + sum(n * p for _, n, p in weighted)) / (total + 1), counted(True), counted(False))
    return model


def _agreement(a: Column, b: Column) -> Column:
    """2 for equal texts, 1 for one edit apart, 0 for others, null if one is missing."""
    return F.when(a == b, 2).when(F.levenshtein(a, b, 1) >= 0, 1).when(a.isNotNull() & b.isNotNull(), 0)


def compared_pairs(companies: DataFrame) -> DataFrame:
    """Pairs of entries with a name at most one edit apart: (a, b) and a level for each of ``COMPARED``.

    Entries that agree in everything compared are represented by the one with the smallest id, so a
    name entered very often gives no pairs with itself.
    """
    def bare(name: str) -> Column:
        return F.nullif(F.lower(F.trim(F.regexp_replace(name, LEGAL_FORMS, ""))), F.lit(""))

    proper, local = bare("proper_name"), bare("local_name")
    entries = companies.select(
        "company_id", F.coalesce(F.when(local.rlike(HANGUL), local), F.when(proper.rlike(HANGUL), proper)).alias("korean"),
        F.when(~proper.rlike(HANGUL), proper).alias("latin"), F.col("country_id").alias("country"), F.col("is_active").alias("status"),
    ).groupBy(*COMPARED).agg(F.min("company_id").alias("id"))
    entries = cut_lineage(entries)
    keys = entries.select("*", F.explode(F.array_distinct(F.array("korean", "latin"))).alias("name")).where("name IS NOT NULL")
    keys = keys.withColumn("key", F.explode(deletion_keys(F.col("name"), most_edits=1)))
    a, b = keys.alias("a"), keys.alias("b")
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))).where(F.levenshtein("a.name", "b.name", 1) >= 0)
    return met.select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"),
        *[_agreement(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in ("korean", "latin")],
        (F.col("a.country") == F.col("b.country")).cast("int").alias("country"),
        (F.col("a.status") == F.col("b.status")).cast("int").alias("status"),
    ).distinct()


def linked_directory_entries(companies: DataFrame, least: float = 0.9) -> DataFrame:
    """(company_id, group_id, proper_name, local_name, country_id, is_active, probability) of entries that
    share a company with others.

    ``group_id`` is the smallest id of the company's entries. ``probability`` is that of the entry's
    strongest link, 1 for entries that are equal in name, country and status. Pairs below ``least``
    are not linked. Entries with null names are linked to none.
    """
    pairs = cut_lineage(compared_pairs(companies))
    patterns = [(r.asDict(), r["count"]) for r in pairs.groupBy(*COMPARED).count().collect()]
    patterns = [({c: p[c] for c in COMPARED}, n) for p, n in patterns]
    links = pairs.select("a", "b").limit(0).withColumn("probability", F.lit(1.0))
    if patterns:
        model = learn_links(patterns)
        scored = companies.sparkSession.createDataFrame(
            [(*p.values(), model.probability(p)) for p, _ in patterns], ", ".join(f"_{c} int" for c in COMPARED) + ", probability double"
        )
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COMPARED]
        links = pairs.join(F.broadcast(scored), same).where(F.col("probability") >= least).select("a", "b", "probability")
    names = [F.lower(F.trim(F.regexp_replace(c, LEGAL_FORMS, ""))) for c in ("proper_name", "local_name")]
    equal = companies.where(F.coalesce(*names).isNotNull()).groupBy(*[n.alias(f"n{i}") for i, n in enumerate(names)], "country_id", "is_active")
    copies = equal.agg(F.min("company_id").alias("a"), F.collect_set("company_id").alias("ids")).where("size(ids) > 1")
    copies = copies.select("a", F.explode("ids").alias("b"), F.lit(1.0).alias("probability")).where("a <> b")
    links = cut_lineage(links.unionByName(copies))
    strongest = links.select(F.explode(F.array("a", "b")).alias("company_id"), "probability").groupBy("company_id").agg(F.max("probability").alias("probability"))
    return companies.join(smallest_linked(links), "company_id").join(strongest, "company_id").select(
        "company_id", "group_id", "proper_name", "local_name", "country_id", "is_active", "probability"
    )
