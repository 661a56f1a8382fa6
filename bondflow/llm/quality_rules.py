"""Quality rules learned as a decision list over text statistics.

Sequential covering learns from labelled rows which texts to drop: a rule grows one threshold
condition at a time, choosing by information gain, is pruned on rows held back for that, and
then the rows it covers are set aside for the next rule. The list becomes one ordered
conditional expression. Everything here is Spark columns and aggregates; only counts per
threshold reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.llm.sampling import sample_by_hash
from bondflow.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: Words in a window that counts as repeated text.
WINDOW = 8
#: Statistics that rules may test, from the columns of ``text_statistics``.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "words": "double(n_words)",
}


def _covered_words(starts: Column) -> Column:
    """How many words the windows at these ascending start positions cover together."""
    steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1), at + WINDOW) - at))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text; all zero for a null text.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals,
    n_lines, n_distinct_words), one row per input row. Words are runs of characters other than
    ASCII white space; ``n_repeat_words`` counts the words inside windows of eight words that
    occur twice or more in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(
        F.col(id_col).alias("doc_id"),
        F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
    )
    hashed = read.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # Each of these steps reads the array before it more than once. That keeps Catalyst from merging
    # the steps, which would compute a whole array again for each element of the next.
    windows = hashed.withColumn(
        "windows",
        F.when(
            F.size("hashes") >= WINDOW,
            F.transform(F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Sorting brings equal windows together; most texts repeat none and skip it.
    placed = windows.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )

    def repeated(x: Column, i: Column) -> Column:
        near = [F.coalesce(F.get("placed", j)["hash"] == x["hash"], F.lit(False)) for j in (i - 1, i + 1)]
        return near[0] | near[1]

    starts = placed.withColumn("starts", F.array_sort(F.transform(F.filter("placed", repeated), lambda x: x["at"])))
    return starts.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("starts").isNotNull(), _covered_words(F.col("starts"))).otherwise(0).cast("bigint").alias("n_repeat_words"),
        "n_capitals",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(F.array_distinct("hashes")).cast("bigint").alias("n_distinct_words"),
    )


@dataclass(frozen=True)
class Condition:
    """``feature`` above a threshold, or not above it."""

    feature: str
    above: bool
    threshold: float
    level: int  # number of the threshold among the feature's cuts

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def on_statistics(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def on_levels(self) -> Column:
        level = F.col(f"level_{self.feature}")
        return level > self.level if self.above else level <= self.level


Rule = tuple[Condition, ...]


def _all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _thresholds_below(feature: str, cuts: list[float]) -> Column:
    return F.size(F.filter(F.lit(cuts), lambda cut: F.col(feature) > cut))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, float, float] | None:
    """The condition with the highest information gain on ``rows``, with the bad and good rows it keeps."""
    levels = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"level_{f}").alias("level")) for f in cuts]))
    counted = (
        rows.select(levels.alias("x"), "bad").groupBy("x.feature", "x.level").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
    ).collect()  # at most one row per threshold
    table = {f: [[0, 0] for _ in range(len(cuts[f]) + 1)] for f in cuts}
    for r in counted:
        table[r.feature][r.level] = [r.bad, r.good]
    any_feature = next(iter(table.values()))
    bad, good = sum(x[0] for x in any_feature), sum(x[1] for x in any_feature)
    if not bad or not good:
        return None
    best, top = None, 0.0
    for feature, counts in sorted(table.items()):
        low_bad = low_good = 0
        for level, threshold in enumerate(cuts[feature]):
            low_bad, low_good = low_bad + counts[level][0], low_good + counts[level][1]
            for above, b, g in ((True, bad - low_bad, good - low_good), (False, low_bad, low_good)):
                gain = b * (log2(b / (b + g)) - log2(bad / (bad + good))) if b else 0.0
                if gain > top:
                    best, top = (Condition(feature, above, threshold, level), b, g), gain
    return best


def learn_rules(
    labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, least_precision: float = 0.9, thresholds: int = 40, least_rows: int = 5
) -> list[Rule]:
    """Learn which texts to drop from ``text_statistics`` columns plus ``label`` (1 good, 0 bad).

    Two thirds of the rows grow the rules, the others prune them; a rule is kept if at least
    ``least_precision`` of the held-back rows it covers are bad, and it covers ``least_rows`` of
    them. An empty table or one label alone gives no rules.
    """
    values = labelled.where(F.col("label").isin(0, 1)).select(
        (1 - F.col("label").cast("int")).alias("bad"),
        (F.pmod(F.xxhash64(*[c for c in labelled.columns if c != "label"]), F.lit(3)) == 0).alias("prunes"),
        *[F.expr(e).alias(f) for f, e in FEATURES.items()],
    )
    values = cut_lineage(values)
    shares = [k / thresholds for k in range(thresholds)]
    quantiles = values.groupBy("bad").agg(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in FEATURES]).collect()
    if len(quantiles) < 2:
        return []
    cuts = {f: sorted({float(v) for r in quantiles for v in r[f]}) for f in FEATURES}
    levels = [_thresholds_below(f, c).alias(f"level_{f}") for f, c in cuts.items()]
    left = cut_lineage(values.select("bad", "prunes", *levels))
    rules: list[Rule] = []
    while len(rules) < most_rules:
        grown: list[Condition] = []
        rows = left.where(~F.col("prunes"))
        while len(grown) < most_conditions and (found := _best_condition(rows, cuts)):
            grown.append(found[0])
            rows = rows.where(found[0].on_levels())
            if found[2] == 0:
                break
        if not grown:
            break
        # Prune: of the rule's first conditions, keep as many as do best on the held-back rows.
        holds = [_all_of([c.on_levels() for c in grown[: n + 1]]) for n in range(len(grown))]
        sums = [F.sum(F.when(h, x).otherwise(0)).alias(f"{k}{n}") for n, h in enumerate(holds) for k, x in (("bad", F.col("bad")), ("good", 1 - F.col("bad")))]
        seen = left.where("prunes").agg(*sums).first()
        worth = [((seen[f"bad{n}"] or 0) - (seen[f"good{n}"] or 0)) / max(1, (seen[f"bad{n}"] or 0) + (seen[f"good{n}"] or 0)) for n in range(len(grown))]
        n = max(range(len(grown)), key=lambda k: (worth[k], -k))
        if (worth[n] + 1) / 2 < least_precision or (seen[f"bad{n}"] or 0) < least_rows:
            break
        rules.append(tuple(grown[: n + 1]))
        left = left.where(~holds[n])
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The first rule that a row of ``text_statistics`` meets, as text; null if none does."""
    chosen = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        chosen = chosen.when(_all_of([c.on_statistics() for c in rule]), F.lit(" and ".join(map(str, rule))))
    return chosen


def labelled_statistics(docs: DataFrame, labels: DataFrame, rows_per_label: int = 8_000) -> DataFrame:
    """``text_statistics`` and ``label`` of about ``rows_per_label`` documents of each label.

    They are chosen by hashes of their ids, so only a list of bounded size is broadcast and no
    text moves.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = sample_by_hash(known.withColumn("order", F.xxhash64("doc_id")), "label", rows_per_label).drop("order")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    return text_statistics(texts).join(F.broadcast(chosen), "doc_id").drop("doc_id")


def judge_quality(docs: DataFrame, rules: list[Rule], least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """``text_statistics`` of every row with the verdict on it.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with over
    ``most_repeated`` percent of them in repeated windows; ``dropped_by`` names the learned rule
    that drops the text, and ``kept`` is true if neither speaks against it. Null and empty texts
    fail for want of words. Repeated rows come back repeated.
    """
    found = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    )
    return found.withColumn("dropped_by", first_rule(rules)).withColumn("kept", ~F.col("base_failed") & F.col("dropped_by").isNull())
