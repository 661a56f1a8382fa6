"""Jobs: each reads the stored tables of one folder and returns the result of one operator chain.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet file
per table (``issues.parquet``, ``filings.parquet``, ...). Jobs that must persist results
write them under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondflow.operators import (
    amount_errors, amounts, audit, companies, deals, directory_links, filings, influence, misspellings, pages, publish, reports,
    table_changes, terms, underwriters, validate,
)
from bondflow.operators import issues as iss
from bondflow.plans import build as build_plan
from bondflow.plans import enrich, ingest, late, resolve
from bondflow.plans import publish as publish_plan
from bondflow.plans import requests as request_plan
from bondflow.session import cut_lineage, run_dir
from bondflow.sources import deal_docs, issue_table
from bondflow.sources.html import spread
from bondflow.streaming import pages as page_stream
from bondflow.sources.tables import Tables


# --- issues and deals -------------------------------------------------------------------

def derive_series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series, series suffix and series stem of every issue row's Korean title."""
    return iss.derive_series_keys(Tables(spark, tables_dir).issues)


def group_tranches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals: tranches of one bracket-free issuer, listing date and series stem, with ordered ISINs and lead."""
    return iss.group_tranches(iss.deal_rows(Tables(spark, tables_dir).issues))


def number_tranches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal tranche's position in its deal (series as text, then ISIN) and its lead ISIN."""
    return iss.number_tranches(Tables(spark, tables_dir).issues).select("isin", "lead_isin", "tranche_no")


def sort_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issue row's rank by issuer, listing date and series as text, for review exports."""
    return iss.sort_issues(Tables(spark, tables_dir).issues)


def deal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deal: issuer, pricing date, tranche count, total size and how many tranches' amounts add up."""
    return reports.deal_summary(iss.deal_rows(Tables(spark, tables_dir).issues))


# --- amounts ----------------------------------------------------------------------------

def read_issue_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodes the list columns; rows that cannot be decoded go to a rejects table as well."""
    issues = Tables(spark, tables_dir).issues
    issue_table.list_rejects(issues).write.parquet(f"{run_dir(spark, 'rejects')}/issue_lists")
    return issue_table.read_issue_table(issues)


def normalize_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue sizes and underwriter amounts from text to won and millions of won."""
    return amounts.normalize_amounts(Tables(spark, tables_dir).issues)


def reconcile_participations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Underwriter members per tranche, participations nulled where amounts miss the issue size."""
    return amounts.reconcile_participations(iss.first_rows(Tables(spark, tables_dir).issues))


def reconciliation_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tranches whose underwriter amounts miss the issue size, with the difference."""
    return amounts.reconciliation_failures(iss.first_rows(Tables(spark, tables_dir).issues))


def amount_error_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tranches whose underwriter amounts miss the issue size, with the fewest members that explain it."""
    return amount_errors.amount_error_suspects(iss.first_rows(Tables(spark, tables_dir).issues))


def dedupe_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One member per tranche, role and cleaned bank name: first position, last amount."""
    rec = amounts.reconcile_participations(iss.first_rows(Tables(spark, tables_dir).issues))
    return amounts.dedupe_members(rec).drop("raw_name")


# --- terms ------------------------------------------------------------------------------

def derive_deal_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement, accrual, announcement and pricing dates of every issue row."""
    return terms.derive_deal_dates(Tables(spark, tables_dir).issues)


def derive_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged maturity of every issue row: dated, or undated for perpetual and zero-coupon bonds."""
    return terms.derive_maturity(Tables(spark, tables_dir).issues)


def derive_coupon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed or floating per issue row, with coupon, or margin, discount margin and basis."""
    return terms.derive_coupon_terms(Tables(spark, tables_dir).issues)


def derive_coupon_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon (or coupon-set) frequency code of every issue row from its calculation cycle."""
    t = Tables(spark, tables_dir)
    return terms.derive_coupon_frequency(t.issues, t.codes)


def derive_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seniority code and subordination flag of every issue row from its guarantee text."""
    t = Tables(spark, tables_dir)
    return terms.derive_seniority(t.issues, t.codes)


def attach_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code id of every (list, name): the first row by position wins."""
    return terms.attach_codes(Tables(spark, tables_dir).codes)


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constant tranche fields of the published document, per ISIN."""
    return terms.apply_defaults(Tables(spark, tables_dir).issues.select("isin").distinct())


def exclude_warrant_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal tranches, flagged excluded when the deal's lead is a bond with detachable warrants."""
    return terms.exclude_warrant_deals(iss.number_tranches(Tables(spark, tables_dir).issues))


# --- companies --------------------------------------------------------------------------

def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issuer, paying-agent and bank names with their lookup form."""
    return companies.normalize_names(Tables(spark, tables_dir).issues)


def company_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory candidates per clean name, with the alias retry for short names and misses."""
    t = Tables(spark, tables_dir)
    return companies.company_candidates(companies.normalize_names(t.issues), t.companies, t.aliases)


def best_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One home-country company per kind and name: a unique exact match, else the smallest id."""
    t = Tables(spark, tables_dir)
    names = cut_lineage(companies.normalize_names(t.issues))
    return companies.best_company(names, companies.company_candidates(names, t.companies, t.aliases))


def attach_company_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issuer, paying-agent and bank name with its directory id, -1 when unresolved."""
    t = Tables(spark, tables_dir)
    return companies.resolve_names(t.issues, t.companies, t.aliases)


def unmapped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup names that need a directory alias and have none."""
    t = Tables(spark, tables_dir)
    return companies.unmapped_names(companies.normalize_names(t.issues), t.companies, t.aliases)


def unresolved_company_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved names with the issue rows and issuers they affect."""
    t = Tables(spark, tables_dir)
    return companies.unresolved_company_report(t.issues, companies.resolve_names(t.issues, t.companies, t.aliases))


def misspelled_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory companies that names without an id may be a misspelling of."""
    t = Tables(spark, tables_dir)
    names = cut_lineage(companies.normalize_names(t.issues))
    ids = companies.attach_company_ids(names, companies.best_company(names, companies.company_candidates(names, t.companies, t.aliases)))
    return misspellings.misspelled_company_names(names, ids, t.companies)


def linked_directory_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory entries that are one company, grouped under its smallest id."""
    return directory_links.linked_directory_entries(Tables(spark, tables_dir).companies)


# --- deals ------------------------------------------------------------------------------

def _ids(t: Tables) -> DataFrame:
    return cut_lineage(companies.resolve_names(t.issues, t.companies, t.aliases))


def build_syndicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ISIN's syndicate members with ids, titles and participations."""
    t = Tables(spark, tables_dir)
    return deals.build_syndicate_rows(cut_lineage(iss.first_rows(t.issues)), _ids(t))


def build_tranches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 47-field tranche record of every issue. One without a listing date belongs to no deal,
    so it has no lead and no number."""
    t = Tables(spark, tables_dir)
    numbers = iss.number_tranches(t.issues).select("isin", "lead_isin", "tranche_no")
    issues = iss.with_deal_issuer(iss.with_series_keys(iss.first_rows(t.issues)))
    tranches = issues.join(numbers, "isin", "left")
    rows = cut_lineage(deals.tranche_rows(tranches, t.codes))
    synd = deals.syndicates(deals.member_rows(rows), _ids(t), rows.select("isin"))
    return deals.with_tranche_record(rows, synd).select("isin", "lead_isin", "tranche_no", "tranche")


def assemble_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested deal document per deal."""
    t = Tables(spark, tables_dir)
    built = deals.build_deals(iss.number_tranches(t.issues), _ids(t), t.codes)
    return built.select("lead_isin", "isins", "document")


def build_parse_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parse-log row per deal ISIN with all notes of its deal."""
    t = Tables(spark, tables_dir)
    return deals.build_parse_log(deals.deal_notes(iss.deal_rows(t.issues), _ids(t)))


def parse_single_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs for every requested ISIN of the request list."""
    t = Tables(spark, tables_dir)
    requested = t.requests.where(F.col("isin").isNotNull()).select("isin")
    return deals.parse_single_deal(t.issues, requested)


# --- register pages ---------------------------------------------------------------------

SELECT_START = "2023-01-01"
SELECT_END = "2023-12-31"


def extract_issue_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label/value pairs of every register page's field tables."""
    return pages.extract_issue_fields(Tables(spark, tables_dir).issue_pages)


def extract_call_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first two label/value pairs of each page's call-option table."""
    return pages.extract_call_terms(Tables(spark, tables_dir).issue_pages)


def rename_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register pages pivoted to English issue columns, other labels kept aside."""
    return pages.rename_fields(Tables(spark, tables_dir).issue_pages)


def latest_issue_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetch of each ISIN's register page, with the number of fetches."""
    return pages.latest_issue_pages(Tables(spark, tables_dir).issue_pages)


def select_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ISINs whose code was granted in 2023."""
    t = Tables(spark, tables_dir)
    return pages.select_issues(t.requests, t.issue_pages, SELECT_START, SELECT_END)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requested ISINs with their first position and count."""
    return pages.read_requests(Tables(spark, tables_dir).requests)


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ISINs the issue table lacks, with their first position."""
    t = Tables(spark, tables_dir)
    return pages.pending_requests(t.requests, t.issues)


def ingest_issue_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests into a fresh issue table under the shared folder and returns the new pages."""
    t = Tables(spark, tables_dir)
    return ingest.ingest(spark, t.requests, t.issue_pages, t.issues, run_dir(spark, "issue_table"))


def append_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue table after new pages are ingested: saved rows and new rows."""
    t = Tables(spark, tables_dir)
    appended = run_dir(spark, "issue_table")
    ingest.ingest(spark, t.requests, t.issue_pages, t.issues, appended)
    return ingest.issue_table(spark, t.issues, appended).select("pos", "isin", "issuer_name", "korean_title", "bookrunners")


def page_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields whose value changed between an ISIN's first and latest fetch."""
    return pages.page_refetch_changes(Tables(spark, tables_dir).issue_pages)


# --- filings and underwriters -----------------------------------------------------------

def _leads(t: Tables) -> DataFrame:
    return filings.deal_leads(iss.lead_rows(t.issues, raw_issuer=True))


def apply_issuer_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name each issuer files prospectuses under."""
    t = Tables(spark, tables_dir)
    return filings.apply_issuer_aliases(t.issues.select("issuer_name"), t.aliases)


def match_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate prospectuses of each deal, filed around its issue date."""
    t = Tables(spark, tables_dir)
    return filings.match_filings(cut_lineage(_leads(t)), t.filings, t.aliases)


def pick_prospectus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prospectus of each deal: the first candidate naming the lead series."""
    t = Tables(spark, tables_dir)
    return filings.pick_prospectus(filings.match_filings(cut_lineage(_leads(t)), t.filings, t.aliases, with_texts=True))


def extract_underwriter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the underwriter tables in every filing's terms section."""
    return underwriters.extract_underwriter_rows(underwriters.underwriter_tables(Tables(spark, tables_dir).filings))


def detect_role_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each underwriter row carries a role column."""
    return underwriters.detect_role_layout(underwriters.underwriter_tables(Tables(spark, tables_dir).filings))


def classify_underwriters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Underwriter rows as members: role, cleaned name and amount text."""
    return underwriters.classify_underwriters(underwriters.underwriter_tables(Tables(spark, tables_dir).filings))


def promote_comanagers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member roles after co-managers of tables without a bookrunner are promoted."""
    return underwriters.promote_comanagers(underwriters.underwriter_tables(Tables(spark, tables_dir).filings))


def align_tranche_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The underwriter table each deal tranche takes from its deal's prospectus."""
    t = Tables(spark, tables_dir)
    aligned, _ = enrich.aligned_tables(t.issues, t.filings, t.aliases)
    return aligned


def collect_underwriter_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal tranche's four underwriter lists from its prospectus table."""
    t = Tables(spark, tables_dir)
    aligned, tables = enrich.aligned_tables(t.issues, t.filings, t.aliases)
    return underwriters.collect_underwriter_lists(aligned, underwriters.table_lists(tables))


def prospectus_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Underwriters added, removed or changed between a company's successive prospectuses."""
    t = Tables(spark, tables_dir)
    members = cut_lineage(underwriters.classify_underwriters(underwriters.underwriter_tables(t.filings)))
    return table_changes.prospectus_table_changes(t.filings, members)


def filing_match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing month: deals, deals with candidates, a prospectus, tables, matched by suffix."""
    t = Tables(spark, tables_dir)
    leads = cut_lineage(_leads(t))
    candidates = filings.match_filings(leads, t.filings, t.aliases)
    picked = cut_lineage(filings.pick_prospectus(filings.match_filings(leads, t.filings, t.aliases, with_texts=True)))
    counts = underwriters.table_counts(underwriters.underwriter_tables(t.filings, picked))
    return reports.filing_match_coverage(leads, candidates, picked, counts)


def enrich_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, pages and filings to issue rows with underwriter lists, ready for deal building."""
    t = Tables(spark, tables_dir)
    return enrich.enrich(spark, t.requests, t.issue_pages, t.issues, t.filings, t.aliases, run_dir(spark, "issue_table"))


# --- stored documents, publishing and logs ----------------------------------------------

def read_deal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored deal documents parsed, with lead ISIN, deal number and tranche ISINs."""
    return deal_docs.read_deal_documents(Tables(spark, tables_dir).deal_docs)


def flag_rank_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank eligibility of every stored tranche from its syndicate."""
    return publish.flag_rank_eligibility(Tables(spark, tables_dir).deal_docs)


def _publish_pending(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Sends pending documents to a fresh store; numbers in posted file names count as taken."""
    taken = deal_docs.with_document(docs).where(F.col("deal_number").isNotNull())
    return publish_plan.publish(spark, docs, run_dir(spark, "deal_store"), taken=taken)


def publish_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the pending documents into a fresh deal store under the shared folder."""
    receipts = _publish_pending(spark, Tables(spark, tables_dir).deal_docs)
    return receipts.select("lead_isin", "status", "deal_number", "post_note")


def build_post_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-log rows for a publishing run over the pending documents and the warrant exclusions."""
    t = Tables(spark, tables_dir)
    receipts = _publish_pending(spark, t.deal_docs)
    flags = terms.exclude_warrant_deals(iss.number_tranches(t.issues))
    return publish.build_post_log(receipts, flags)


def pending_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tranche of deals with an ISIN the post log lacks."""
    t = Tables(spark, tables_dir)
    return publish.pending_deals(iss.number_tranches(t.issues), t.post_log)


def late_tranches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tranches saved after their deal was logged, with the logged lead ISIN."""
    t = Tables(spark, tables_dir)
    return publish.late_tranches(iss.number_tranches(t.issues), t.post_log)


def deal_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal numbers that two or more lead ISINs use."""
    t = Tables(spark, tables_dir)
    return publish.deal_number_collisions(t.post_log, t.deal_docs)


def stale_pending_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending documents never posted, with attempts, last note and posted copies."""
    t = Tables(spark, tables_dir)
    return publish.stale_pending_documents(t.deal_docs, t.post_log)


def build_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds every deal not yet in this run folder's parse log; the parse log, documents and
    rejects are written beside them, so a rerun on the same folder builds nothing again."""
    t = Tables(spark, tables_dir)
    built = build_plan.build_resumable(spark, t.issues, t.companies, t.aliases, t.codes,
                                       run_dir(spark, "build_deals"), run_id=1)
    return built.select("lead_isin", "isins", "document", "parse_notes")


def build_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the deals the post log does not cover and publishes them into a fresh store;
    deals posted among the stored documents count as already published."""
    t = Tables(spark, tables_dir)
    return build_plan.build_and_publish(
        spark, t.issues, t.companies, t.aliases, t.codes, t.post_log, run_dir(spark, "deal_store"),
        published_docs=t.deal_docs,
    )


def publish_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes every request from its page to a published deal in one run; returns what became of each."""
    t = Tables(spark, tables_dir)
    return request_plan.publish_requests(
        spark, t.requests, t.issue_pages, t.filings, t.issues, t.companies, t.aliases, t.codes, t.post_log, t.deal_docs,
        run_dir(spark, "requests"),
    )


def write_deal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one JSON document per deal under the shared folder and describes them as read back."""
    t = Tables(spark, tables_dir)
    path = f"{run_dir(spark, 'documents')}/deals"
    deal_docs.write_documents(build_plan.deal_documents(t.issues, t.companies, t.aliases, t.codes), path)
    return deal_docs.describe_documents(deal_docs.read_documents(spark, path))


# --- audits and repairs -----------------------------------------------------------------

def audit_missing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ISINs that never reached the post log."""
    t = Tables(spark, tables_dir)
    return audit.audit_missing_requests(t.requests, t.post_log)


def audit_amount_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue rows whose post failed on the currency amount, with their lists."""
    t = Tables(spark, tables_dir)
    return audit.audit_amount_rejections(t.post_log, t.issues)


def merge_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its deal's latest receipt."""
    return audit.merge_receipts(Tables(spark, tables_dir).post_log)


def recover_deal_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows with the deal numbers their posted file names carry."""
    t = Tables(spark, tables_dir)
    return audit.recover_deal_numbers(t.post_log, t.deal_docs)


def propagate_lead_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows with their deal's lead-row outcome."""
    return audit.propagate_lead_outcome(Tables(spark, tables_dir).post_log)


def repair_post_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the repaired log as a new snapshot and returns it."""
    t = Tables(spark, tables_dir)
    path = f"{run_dir(spark, 'post_log')}/repaired"
    audit.repair_post_log(t.post_log, t.deal_docs).write.parquet(path)
    return spark.read.parquet(path)


def rank_backfill_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted multi-row deals without a missing-bookrunner note."""
    return audit.rank_backfill_candidates(Tables(spark, tables_dir).post_log)


def backfill_rank_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the updated documents as a new snapshot of the store."""
    t = Tables(spark, tables_dir)
    path = f"{run_dir(spark, 'deal_docs')}/backfilled"
    updated = cut_lineage(audit.backfill_rank_flags(t.post_log, t.deal_docs))
    audit.store_snapshot(t.deal_docs, updated).write.parquet(path)
    return updated.select("deal_number", "changed", "n_tranches_set")


def replace_tranches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes a new snapshot of the store and the corrections that name no stored deal."""
    t = Tables(spark, tables_dir)
    out = run_dir(spark, "deal_docs")
    replaced = cut_lineage(audit.replace_tranches(t.deal_docs, t.corrections).drop("old_tranches", "new_tranches"))
    audit.store_snapshot(t.deal_docs, replaced).write.parquet(f"{out}/replaced")
    audit.orphan_corrections(t.deal_docs, t.corrections).write.parquet(f"{out}/orphan_corrections")
    return replaced.select("deal_number", "replaced", "n_tranches", "tranche_isins")


def _all_issues(t: Tables) -> DataFrame:
    """Saved issue rows, and new ones of ISINs not saved yet."""
    return t.issues.unionByName(t.new_issues.join(t.issues.select("isin"), "isin", "left_anti"))


def update_late_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds late tranches to the stored deals they belong to; writes a new snapshot of the store
    and the log rows of those tranches."""
    t = Tables(spark, tables_dir)
    changes = cut_lineage(late.update_late_deals(_all_issues(t), t.companies, t.aliases, t.codes, t.deal_docs))
    out = run_dir(spark, "deal_docs")
    audit.store_snapshot(t.deal_docs, changes).write.parquet(f"{out}/with_late_tranches")
    late.late_log(changes).write.parquet(f"{out}/late_log")
    return changes.select("file_name", "deal_number", "late_isins", "tranche_isins")


def resolve_stored_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills in company ids that stored documents lack; writes a new snapshot of the store and
    returns the ids found."""
    t = Tables(spark, tables_dir)
    found = cut_lineage(resolve.resolve_stored_ids(t.deal_docs, t.issues, _ids(t)))
    resolve.with_resolved_ids(t.deal_docs, found).write.parquet(f"{run_dir(spark, 'deal_docs')}/resolved")
    return found


def correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each applied correction changes in a stored deal."""
    t = Tables(spark, tables_dir)
    return audit.correction_impact(audit.replace_tranches(t.deal_docs, t.corrections))


# --- reports ----------------------------------------------------------------------------

def issuer_issuance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issuer and year: deals, tranches, issued millions, floating share."""
    return reports.issuer_issuance_by_year(iss.deal_rows(Tables(spark, tables_dir).issues))


def monthly_issuance_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue month, issue type and seniority: tranches and issued millions."""
    t = Tables(spark, tables_dir)
    rows = terms.with_seniority(terms.with_coupon_terms(iss.first_rows(t.issues)), terms.code_lookup(t.codes))
    return reports.monthly_issuance_volume(rows)


def maturity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issued millions per maturity year, undated bonds apart."""
    return reports.maturity_profile(terms.with_maturity(iss.first_rows(Tables(spark, tables_dir).issues)))


def floating_margin_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and range of floating margins per issue month."""
    return reports.floating_margin_by_month(terms.with_coupon_terms(iss.first_rows(Tables(spark, tables_dir).issues)))


def syndicate_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tranches per listing year and syndicate size."""
    return reports.syndicate_size_distribution(iss.first_rows(Tables(spark, tables_dir).issues))


def underwriter_league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly league table of banks over rank-eligible stored tranches."""
    return reports.underwriter_league_table(deal_docs.stored_deals(Tables(spark, tables_dir).deal_docs))


def league_table_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the league table, applies the corrections and brings it up to date from the corrected
    deals alone; returns the updated table with what changed."""
    t = Tables(spark, tables_dir)
    out = run_dir(spark, "league_table")
    reports.league_contributions(deal_docs.stored_deals(t.deal_docs)).write.parquet(f"{out}/before")
    replaced = cut_lineage(audit.replace_tranches(t.deal_docs, t.corrections).where("replaced").select("file_name", "body", "written_at"))
    old = t.deal_docs.join(replaced.select("file_name"), "file_name", "left_semi")
    saved = spark.read.parquet(f"{out}/before")
    reports.updated_contributions(saved, deal_docs.stored_deals(old), deal_docs.stored_deals(replaced)).write.parquet(f"{out}/updated")
    audit.store_snapshot(t.deal_docs, replaced).write.parquet(f"{out}/documents")
    return reports.with_changes(reports.ranked_league(spark.read.parquet(f"{out}/updated")), reports.ranked_league(saved))


def bank_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banks ranked by whom they underwrite with: PageRank over shared tranches of posted deals."""
    return influence.bank_influence(deal_docs.stored_deals(Tables(spark, tables_dir).deal_docs))


def outstanding_debt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each issuer's live debt after every issue and repayment."""
    return reports.outstanding_debt(terms.with_maturity(iss.first_rows(Tables(spark, tables_dir).issues)))


def issue_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves a summary of issue sizes per month and returns quantiles per month and year from them."""
    path = f"{run_dir(spark, 'issue_sizes')}/months"
    reports.monthly_size_summaries(iss.first_rows(Tables(spark, tables_dir).issues)).write.parquet(path)
    return reports.issue_size_quantiles(spark.read.parquet(path))


def validate_issue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rejects table under the shared folder and returns it."""
    path = f"{run_dir(spark, 'rejects')}/issue_rows"
    validate.rejected_rows(Tables(spark, tables_dir).issues).write.parquet(path)
    return spark.read.parquet(path)


# --- streaming --------------------------------------------------------------------------

def stream_issue_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the stored pages file into a fresh upserted table and returns the table."""
    out = run_dir(spark, "page_stream")
    query = page_stream.start(
        spark, tables_dir, f"{out}/table", f"{out}/checkpoint", file_glob="issue_pages*.parquet"
    )
    query.awaitTermination()
    return page_stream.read_table(spark, f"{out}/table")


# --- names, exports and audits ----------------------------------------------------------

def translate_unmapped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed English aliases for unmapped Korean names, by transliteration."""
    t = Tables(spark, tables_dir)
    unmapped = companies.unmapped_names(companies.normalize_names(t.issues), t.companies, t.aliases)
    return companies.translate_unmapped_names(unmapped)


def export_issue_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the review CSV under the shared folder and returns the rows read back."""
    issues = Tables(spark, tables_dir).issues
    path = f"{run_dir(spark, 'export')}/issues_csv"
    order = [F.col(c).asc_nulls_last() for c in ("issuer_name", "listing_date", "series")] + [F.col("pos")]
    sortable = iss.with_series_keys(issue_table.export_rows(spread(issues))).select(*issues.columns, "series")
    issue_table.write_csv_sorted(sortable, path, order, drop=["series"])
    back = issue_table.read_csv(spark, path, issues.columns)
    return back.select(
        F.col("pos").cast("bigint").alias("pos"), "isin", "issuer_name", "bookrunners", "bkr_parts", "comanagers", "cmgr_parts"
    )


def issuer_english_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each issuer's English name as its tranches' English titles write it."""
    return companies.issuer_english_names(Tables(spark, tables_dir).issues)


def unresolved_bank_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Millions underwritten by bank names without a directory id."""
    t = Tables(spark, tables_dir)
    return companies.unresolved_bank_amounts(iss.first_rows(t.issues), companies.resolve_names(t.issues, t.companies, t.aliases))


def requests_without_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ISINs that neither the issue table nor any register page covers."""
    t = Tables(spark, tables_dir)
    return audit.requests_without_pages(t.requests, t.issues, t.issue_pages)


def request_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each requested ISIN has come, from requested to posted."""
    t = Tables(spark, tables_dir)
    return audit.request_progress(t.requests, t.issue_pages, t.issues, t.post_log, t.deal_docs)


def refresh_saved_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the issue table with the values of each ISIN's latest page as a new snapshot and
    returns its main columns with the names of the changed ones."""
    t = Tables(spark, tables_dir)
    refreshed = cut_lineage(pages.refresh_saved_issues(t.issues, t.issue_pages))
    refreshed.drop("changed_fields").write.parquet(f"{run_dir(spark, 'issue_table')}/refreshed")
    return refreshed.select(
        "pos", "isin", "listing_status", "listing_date", "issue_size", "maturity_date", "credit_rating", "changed_fields"
    )


def reused_table_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals whose later tranches reuse their prospectus's last underwriter table, with what they inherit."""
    t = Tables(spark, tables_dir)
    aligned, tables = enrich.aligned_tables(t.issues, t.filings, t.aliases)
    return underwriters.reused_tables(aligned, tables)


def bank_issuer_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, bank and issuer: deals together, deals led and millions underwritten."""
    t = Tables(spark, tables_dir)
    return reports.bank_issuer_relationships(deal_docs.stored_deals(t.deal_docs), t.companies)


def append_post_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the pending documents into a fresh store and appends what is new to a post log
    under the shared folder; returns the new rows."""
    t = Tables(spark, tables_dir)
    receipts = _publish_pending(spark, t.deal_docs)
    flags = terms.exclude_warrant_deals(iss.number_tranches(t.issues))
    return publish_plan.append_post_log(spark, receipts, flags, t.post_log, run_dir(spark, "post_log"))


def deal_document_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields in which stored deal documents differ from the deals as built today, to review late tranches."""
    t = Tables(spark, tables_dir)
    return late.deal_document_diff(_all_issues(t), t.companies, t.aliases, t.codes, t.deal_docs)
