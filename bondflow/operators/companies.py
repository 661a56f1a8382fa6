"""Company resolution: lookup names, directory candidates, the best match and ids.

The directory search is a case-insensitive prefix match on a company's proper or local
name. Rather than a ``LIKE`` (a nested-loop join), each active company's names are
expanded into their prefixes once and the lookup phrases are equi-joined to them. The
prefix table grows with the directory, not with the issue data, and each lookup name is
resolved once however many issue rows carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.session import cut_lineage
from bondflow.sources.issue_table import decode_lists

SHORT_NAME = 2  # a clean name this short is looked up by its alias first


def _row_names() -> Column:
    """The (kind, name) of every company in a decoded issue row: issuer, paying agent and banks."""
    def named(kind: str, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), name.alias("name"))

    banks = F.array_union(F.coalesce("bookrunners", F.array()), F.coalesce("comanagers", F.array()))
    return F.concat(
        F.array(named("issuer", F.col("issuer_name")), named("agent", F.col("principal_paying_agency"))),
        F.transform(banks, lambda bank: named("bank", bank)),
    )


def normalize_names(issues: DataFrame) -> DataFrame:
    """Distinct (kind, name, clean_name) for issuers, paying agents and banks, in one pass over the rows."""
    names = decode_lists(issues).select(F.inline(_row_names())).where(F.col("name").isNotNull()).distinct()
    clean = F.when(F.col("kind") == "issuer", C.strip_brackets("name")).otherwise(C.lookup_name("name"))
    return names.withColumn("clean_name", clean)


def directory_prefixes(companies: DataFrame) -> DataFrame:
    """(prefix, company_id, proper_name, country_id) for every prefix of an active company's
    lower-cased proper or local name. A company's prefixes are de-duplicated within its own
    row, so building the table needs no shuffle."""
    def prefixes(name):
        n = F.lower(name)
        return F.when(
            n.isNotNull() & (F.length(n) >= 1),
            F.transform(F.sequence(F.lit(1), F.length(n)), lambda k: F.substring(n, 1, k)),
        ).otherwise(F.array().cast("array<string>"))

    active = companies.where(F.col("is_active"))
    both = F.array_distinct(F.concat(prefixes(F.col("proper_name")), prefixes(F.col("local_name"))))
    return active.select("company_id", "proper_name", "country_id", F.explode(both).alias("prefix"))


def _directory_aliases(aliases: DataFrame) -> DataFrame:
    """(name, alias) for the directory; of several aliases of one name the smallest."""
    return aliases.where(F.col("kind") == "directory").groupBy("name").agg(F.min("alias").alias("alias"))


def lookup_phrases(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct clean name, as ``name``, with the ``phrase`` to search it by, the phrase's own
    ``alias`` and the ``retry`` phrase.

    The phrase is the name without the company sign and newlines, which issuer names still hold.
    One of at most 2 characters is replaced by its directory alias and is null without a longer
    one, as so short a phrase would match everything. The retry is the phrase's alias.
    """
    dir_alias = _directory_aliases(aliases)
    bare = names.where("clean_name IS NOT NULL").select(
        F.col("clean_name").alias("name"), C.without_company_sign("clean_name").alias("bare")
    ).distinct()
    found = bare.join(dir_alias.withColumnRenamed("name", "bare"), "bare", "left")
    phrase = F.when(F.length("bare") <= SHORT_NAME, F.col("alias")).otherwise(F.col("bare"))
    found = found.withColumn("phrase", F.when(F.length(phrase) > SHORT_NAME, phrase))
    retry = dir_alias.select(F.col("name").alias("phrase"), F.col("alias").alias("retry"))
    return found.join(retry, "phrase", "left").select("name", "bare", "alias", "phrase", "retry")


def company_candidates(names: DataFrame, companies: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per distinct clean name and candidate company: (name, company_id, proper_name,
    country_id, via_alias); ``via_alias`` tells that only the alias retry found the company.

    The first search and the alias retry are one join against the prefix table; retry hits
    are kept only for names whose first search found nothing.
    """
    phrases = lookup_phrases(names, aliases).where("phrase IS NOT NULL")
    searches = phrases.select("name", F.explode(F.array(
        F.struct(F.lower("phrase").alias("prefix"), F.lit(False).alias("via_alias")),
        F.struct(F.lower("retry").alias("prefix"), F.lit(True).alias("via_alias")),
    )).alias("search")).select("name", "search.*")
    hits = searches.join(directory_prefixes(companies), "prefix").select("name", "company_id", "proper_name", "country_id", "via_alias")
    found_first = hits.where(~F.col("via_alias"))
    retried = hits.where("via_alias").join(found_first.select("name").distinct(), "name", "left_anti")
    return found_first.unionByName(retried)


def best_company(names: DataFrame, candidates: DataFrame, country_id: int = C.HOME_COUNTRY_ID) -> DataFrame:
    """One company per (kind, name) with a candidate in the country: the only one whose proper name
    is the compared name, else the smallest id.

    Issuers and banks are compared by their clean name, paying agents by the name as written, so
    that one name can get different companies in different kinds. A ``country_id`` of 0 or less
    admits every country.
    """
    kept = candidates if country_id <= 0 else candidates.where(F.col("country_id") == country_id)
    kept = names.join(kept.select(F.col("name").alias("clean_name"), "company_id", "proper_name"), "clean_name")
    exact = F.col("proper_name") == F.when(F.col("kind") == "agent", F.col("name")).otherwise(F.col("clean_name"))
    exact_id = F.when(F.count_if(exact) == 1, F.min(F.when(exact, F.col("company_id"))))
    return kept.groupBy("kind", "name").agg(F.coalesce(exact_id, F.min("company_id")).alias("company_id"))


def attach_company_ids(names: DataFrame, best: DataFrame) -> DataFrame:
    """Every (kind, name) with its company id, -1 when unresolved."""
    return names.join(best, ["kind", "name"], "left").select(
        "kind", "name", F.coalesce("company_id", F.lit(-1).cast("bigint")).alias("company_id")
    )


def resolve_names(issues: DataFrame, companies: DataFrame, aliases: DataFrame) -> DataFrame:
    """normalize_names, then candidates, best match and ids: (kind, name, company_id).

    The distinct names feed three branches, so they are materialised once.
    """
    names = cut_lineage(normalize_names(issues))
    best = best_company(names, company_candidates(names, companies, aliases))
    return attach_company_ids(names, best)


def unmapped_names(names: DataFrame, companies: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean lookup names that needed an alias and have none: 'short' or 'no_hit'."""
    without = lookup_phrases(names, aliases).where("alias IS NULL")
    short = without.where(F.length("bare") <= SHORT_NAME).select("name", F.lit("short").alias("reason"))
    searched = without.where(F.length("bare") > SHORT_NAME).withColumn("prefix", F.lower("phrase"))
    no_hit = searched.join(directory_prefixes(companies).select("prefix"), "prefix", "left_anti")
    return short.unionByName(no_hit.select("name", F.lit("no_hit").alias("reason")))


def unresolved_company_report(issues: DataFrame, ids: DataFrame) -> DataFrame:
    """Per unresolved (kind, name): issue rows carrying it and distinct issuers among them."""
    rows = decode_lists(issues)
    carried = rows.select(
        "pos",
        "issuer_name",
        F.explode(F.array_distinct(_row_names())).alias("k"),
    ).select("pos", "issuer_name", "k.kind", "k.name")
    unresolved = ids.where(F.col("company_id") == -1).select("kind", "name")
    return (
        carried.join(unresolved, ["kind", "name"])
        .groupBy("kind", "name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("issuer_name").alias("n_issuers"))
    )


# Revised Romanization of Hangul: initial consonants, vowels and final consonants, in
# Unicode syllable order (syllable = 0xAC00 + (initial * 21 + vowel) * 28 + final).
INITIALS = ["g", "kk", "n", "d", "tt", "r", "m", "b", "pp", "s", "ss", "", "j", "jj", "ch", "k", "t", "p", "h"]
VOWELS = ["a", "ae", "ya", "yae", "eo", "e", "yeo", "ye", "o", "wa", "wae", "oe", "yo", "u", "wo", "we", "wi",
          "yu", "eu", "ui", "i"]
FINALS = ["", "k", "k", "k", "n", "n", "n", "t", "l", "k", "m", "l", "l", "l", "p", "l", "m", "p", "p", "t", "t",
          "ng", "t", "t", "k", "t", "p", "t"]
# Company-type endings and their English names, longest first.
NAME_ENDINGS = [
    ("투자증권", "INVESTMENT & SECURITIES"), ("파이낸스", "FINANCE CORP"), ("에너지", "ENERGY"),
    ("중공업", "HEAVY INDUSTRIES"), ("캐피탈", "CAPITAL"), ("홀딩스", "HOLDINGS"), ("건설", "CONSTRUCTION"),
    ("제약", "PHARMA"), ("카드", "CARD"), ("리스", "LEASE"), ("화학", "CHEMICAL"), ("산업", "INDUSTRIAL"),
    ("전자", "ELECTRONICS"), ("물산", "TRADING"), ("금융", "FINANCE"), ("해운", "SHIPPING"),
    ("통신", "TELECOM"), ("증권", "SECURITIES"), ("은행", "BANK"),
]
HANGUL_FIRST, HANGUL_LAST = 0xAC00, 0xD7A3


def romanize(text) -> "F.Column":
    """Hangul syllables romanized and separated by spaces, in capitals; other characters kept."""
    ini = F.array(*[F.lit(x) for x in INITIALS])
    vow = F.array(*[F.lit(x) for x in VOWELS])
    fin = F.array(*[F.lit(x) for x in FINALS])

    def syllable(ch):
        cp = F.ascii(ch)
        idx = cp - HANGUL_FIRST
        roman = F.concat(
            F.element_at(ini, (F.floor(idx / 588) + 1).cast("int")),
            F.element_at(vow, (F.floor((idx % 588) / 28) + 1).cast("int")),
            F.element_at(fin, ((idx % 28) + 1).cast("int")),
        )
        return F.when(cp.between(HANGUL_FIRST, HANGUL_LAST), roman).otherwise(ch)

    chars = F.filter(F.split(text, ""), lambda c: c != "")
    return F.upper(F.array_join(F.transform(chars, syllable), " "))


def translate_unmapped_names(unmapped: DataFrame) -> DataFrame:
    """Proposed English directory aliases for unmapped Korean names: the stem romanized,
    a known company-type ending translated. Names without Hangul are left out."""
    name = F.trim(C.lookup_name("name"))
    ending = F.lit(None).cast("string")
    english = F.lit(None).cast("string")
    for ko, en in reversed(NAME_ENDINGS):
        hit = name.endswith(ko) & (F.length(name) > len(ko))
        ending = F.when(hit, F.lit(ko)).otherwise(ending)
        english = F.when(hit, F.lit(en)).otherwise(english)
    rows = (
        unmapped.where(F.col("name").rlike("[가-힣]"))
        .withColumn("_base", name)
        .withColumn("_ending", ending)
        .withColumn("_english", english)
    )
    stem = F.when(F.col("_ending").isNull(), F.col("_base")).otherwise(
        F.expr("substring(_base, 1, length(_base) - length(_ending))")
    )
    proposal = F.concat_ws(" ", romanize(stem), F.col("_english"))
    return rows.select("name", "reason", F.trim(proposal).alias("proposed_alias"))


def issuer_english_names(issues: DataFrame) -> DataFrame:
    """Per bracket-free issuer name, the English name its tranches' English titles use most.

    The English title ends with the series ('HAN BIT CAPITAL 116-1'); dropping that last
    token leaves the name. Ties go to the alphabetically first name. Such names are the
    romanized spellings the directory aliases need.
    """
    titled = issues.select(
        C.strip_brackets("issuer_name").alias("issuer_name"),
        F.trim(F.regexp_replace(F.trim("english_title"), r"\s+[0-9][^ ]*$", "")).alias("english_name"),
    ).where(F.col("issuer_name").isNotNull() & F.col("english_name").isNotNull() & (F.col("english_name") != ""))
    counts = titled.groupBy("issuer_name", "english_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("issuer_name").agg(
        F.min_by("english_name", F.struct(-F.col("n"), F.col("english_name"))).alias("english_name"),
        F.max("n").alias("n_titles"),
    )


def unresolved_bank_amounts(first: DataFrame, ids: DataFrame) -> DataFrame:
    """Per bank name with no directory id: tranches it underwrites, issuers, and the millions
    its member amounts add up to, to rank alias work by the money at stake.

    ``first`` are first issue rows; ``ids`` the (kind, name, company_id) of ``resolve_names``.
    """
    from bondflow.operators.amounts import with_members

    members = with_members(decode_lists(first)).select(
        "isin", "issuer_name", F.explode("members").alias("m")
    ).where(F.col("m.name").isNotNull())
    unresolved = ids.where((F.col("kind") == "bank") & (F.col("company_id") == -1)).select("name")
    return (
        members.join(unresolved, members["m.name"] == unresolved["name"])
        .groupBy("name")
        .agg(
            F.countDistinct("isin").alias("n_tranches"),
            F.countDistinct("issuer_name").alias("n_issuers"),
            F.sum("m.millions").cast("decimal(28,2)").alias("total_millions"),
        )
    )
