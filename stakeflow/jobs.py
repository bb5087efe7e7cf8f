"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the project's Parquet tables.  Jobs that
write files put them under the session's shared folder
(``spark.checkpoint.dir``), see ``stakeflow.session``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from stakeflow.plans import (approx, enrichment, extraction, funds, holdings, investors, leads, learning,
                            portfolio, portfolio_changes, rounds, staging)
from stakeflow.session import job_dir, run_id
from stakeflow.sources import org_feed as orgs
from stakeflow.sources import tables
from stakeflow.sources.sinks import publish, read_published


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return orgs.load_org_profiles(tables.org_feed(spark, data_dir))


def load_org_profiles(spark: SparkSession, data_dir: str, malformed_root: str | None = None) -> DataFrame:
    """Typed profile rows from the organisation feed (permissive read).

    Lines that are no JSON object are published under ``malformed_root``, with their id and source file.
    """
    publish(orgs.malformed_org_lines(tables.org_feed(spark, data_dir)), malformed_root or job_dir(spark, "malformed_org_lines"))
    return _profiles(spark, data_dir)


def validate_org_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines a strict read would reject, with reason and field."""
    return orgs.validate_org_feed(tables.org_feed(spark, data_dir))


def infer_org_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level field of the feed: merged JSON type and presence counts."""
    return orgs.infer_org_feed_schema(tables.org_feed(spark, data_dir))


def enriched_portfolio(spark: SparkSession, data_dir: str,
                       options: enrichment.EnrichOptions = enrichment.EnrichOptions()) -> DataFrame:
    """The enrichment result as a lazy plan (not written)."""
    return enrichment.enrich_latest(
        tables.staged_holdings(spark, data_dir), tables.funding_rounds(spark, data_dir),
        _profiles(spark, data_dir), tables.staged_funds(spark, data_dir), options)


def enrich_portfolio(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Enrich the latest staged crawl, publish it as Parquet, return the published rows.

    Rows are written ordered by company_name, then fund (nulls first).  The
    output replaces the previous one as a whole (see ``sources.sinks``).
    """
    root = output_root or job_dir(spark, "enrich_portfolio")
    publish(enrichment.ordered_for_write(enriched_portfolio(spark, data_dir)), root)
    return read_published(spark, root)


def enrich_portfolio_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment with every clean-up option on."""
    return enriched_portfolio(spark, data_dir, enrichment.CLEAN)


# -- organisation profiles -------------------------------------------------

def dedup_org_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per exact company name with a fixed tie-break and line count."""
    return portfolio.dedup_org_profiles(_profiles(spark, data_dir))


def org_profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled share of each profile field over deduplicated profiles."""
    return portfolio.org_profile_completeness(_profiles(spark, data_dir))


def employee_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio companies by employee band of their profile."""
    return portfolio.employee_band_distribution(tables.staged_holdings(spark, data_dir),
                                                _profiles(spark, data_dir))


def funding_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile funding totals against the sums of portfolio companies' rounds."""
    return portfolio.funding_total_reconciliation(tables.staged_holdings(spark, data_dir),
                                                  _profiles(spark, data_dir),
                                                  tables.funding_rounds(spark, data_dir))


# -- round feed -----------------------------------------------------------

def dedup_funding_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per round_id with the number of copies delivered."""
    return rounds.dedup_funding_rounds(tables.funding_rounds(spark, data_dir))


def company_round_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered round history per company name."""
    return rounds.company_round_history(tables.funding_rounds(spark, data_dir))


def company_funding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds, total raised, first and last announcement per company name."""
    return rounds.company_funding_totals(tables.funding_rounds(spark, data_dir))


def funding_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding per announcement year and round type."""
    return rounds.funding_by_year_type(tables.funding_rounds(spark, data_dir))


def round_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each company's previous round."""
    return rounds.round_gaps(tables.funding_rounds(spark, data_dir))


def cumulative_company_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total raised per company in round order."""
    return rounds.cumulative_company_funding(tables.funding_rounds(spark, data_dir))


def investor_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds whose stated investor count disagrees with the names listed."""
    return rounds.investor_count_check(tables.funding_rounds(spark, data_dir))


def ingestion_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed volume per UTC arrival day: rows, new rounds, re-deliveries, late rows."""
    return rounds.ingestion_volume_daily(tables.funding_rounds(spark, data_dir))


def orphan_round_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed companies never held by the firm."""
    return rounds.orphan_round_companies(tables.funding_rounds(spark, data_dir),
                                         tables.staged_holdings(spark, data_dir))


def stage_progression_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage and yearly cohort: companies that went on to the next stage, and how soon."""
    return rounds.stage_progression_by_cohort(tables.funding_rounds(spark, data_dir))


# -- investors ------------------------------------------------------------

def top_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 investors in most rounds."""
    return investors.top_investors(tables.funding_rounds(spark, data_dir))


def co_investor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor pairs sharing at least five rounds."""
    return investors.co_investor_pairs(tables.funding_rounds(spark, data_dir))


def investor_pair_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 investor pairs whose shared rounds grew most from 2025 to 2026."""
    return investors.investor_pair_growth(tables.funding_rounds(spark, data_dir))


def investor_portfolio_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio companies and rounds per investor."""
    return investors.investor_portfolio_reach(tables.funding_rounds(spark, data_dir),
                                              tables.staged_holdings(spark, data_dir))


def investor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the co-investment network."""
    return investors.investor_components(tables.funding_rounds(spark, data_dir))


def investor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over the weighted co-investment network."""
    return investors.investor_pagerank(tables.funding_rounds(spark, data_dir))


def approx_distinct_investors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct investors per announcement year."""
    return approx.approx_distinct_investors_by_year(tables.funding_rounds(spark, data_dir))


def approx_round_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate round-size quantiles per round type."""
    return approx.approx_round_size_quantiles(tables.funding_rounds(spark, data_dir))


def approx_heavy_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investors behind at least 0.5% of rounds, with estimated counts."""
    return approx.approx_heavy_investors(tables.funding_rounds(spark, data_dir))


# -- holdings crawls ------------------------------------------------------

def duplicate_holding_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-crawl holding keys listed more than once."""
    return holdings.duplicate_holding_keys(tables.staged_holdings(spark, data_dir))


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding period in months of each divested holding."""
    return holdings.holding_periods(tables.staged_holdings(spark, data_dir))


def yearly_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits per calendar year."""
    return holdings.yearly_entries_exits(tables.staged_holdings(spark, data_dir))


def sdg_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current companies per sustainability goal tag."""
    return holdings.sdg_tag_counts(tables.staged_holdings(spark, data_dir))


def sector_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current companies by sector and country with subtotals."""
    return holdings.sector_country_rollup(tables.staged_holdings(spark, data_dir))


def fund_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund: current and divested companies, mean holding period, status."""
    return holdings.fund_portfolio_summary(tables.staged_holdings(spark, data_dir),
                                           tables.staged_funds(spark, data_dir))


def validate_staged_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-crawl rows breaking the required columns and formats."""
    return holdings.validate_staged_holdings(tables.staged_holdings(spark, data_dir))


def holdings_history(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Validity spells of holdings across crawls.

    With ``table_root`` the spells are kept there, and later calls only merge new crawls.
    """
    root = table_root or f"{job_dir(spark, 'holdings_history')}/{run_id()}"
    return holdings.holdings_history(tables.staged_holdings(spark, data_dir), root)


def upsert_holdings_snapshot(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Holdings snapshot after merging every crawl in order.

    With ``table_root`` the snapshot is kept there, and later calls only merge new crawls.
    """
    root = table_root or f"{job_dir(spark, 'upsert_holdings_snapshot')}/{run_id()}"
    return holdings.upsert_holdings_snapshot(tables.staged_holdings(spark, data_dir), root)


def listing_changes_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings added, removed and exited between consecutive crawls."""
    return holdings.listing_changes_between_crawls(tables.staged_holdings(spark, data_dir))


def parse_fund_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency and amount in millions of the latest fund list's sizes."""
    return funds.parse_fund_sizes(tables.staged_funds(spark, data_dir))


# -- holdings with rounds and profiles ------------------------------------

def rounds_around_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds before entry, during the holding and after exit."""
    return portfolio.rounds_around_entry(tables.staged_holdings(spark, data_dir),
                                         tables.funding_rounds(spark, data_dir))


def last_round_before_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holding's latest round on or before entry."""
    return portfolio.last_round_before_entry(tables.staged_holdings(spark, data_dir),
                                             tables.funding_rounds(spark, data_dir))


def name_mismatch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding names that match the feed only after normalising."""
    return portfolio.name_mismatch_candidates(tables.staged_holdings(spark, data_dir),
                                              tables.funding_rounds(spark, data_dir))


def company_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company name variants grouped into entities."""
    return portfolio.company_entity_resolution(tables.staged_holdings(spark, data_dir),
                                               tables.funding_rounds(spark, data_dir),
                                               _profiles(spark, data_dir))


def investment_type_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-type counts of each fund's portfolio companies."""
    return portfolio.investment_type_by_fund(tables.staged_holdings(spark, data_dir),
                                             tables.funding_rounds(spark, data_dir))


def round_size_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round size statistics per portfolio sector."""
    return portfolio.round_size_by_sector(tables.staged_holdings(spark, data_dir),
                                          tables.funding_rounds(spark, data_dir))


# -- listing pages --------------------------------------------------------

def route_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed fetches with the fetch each URL uses."""
    return extraction.route_listing_pages(tables.listing_pages(spark, data_dir))


def listing_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows of each selected page with their cell counts."""
    return extraction.listing_table_rows(tables.listing_pages(spark, data_dir))


def extract_current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current holdings from the current-portfolio pages."""
    return extraction.extract_current_holdings(tables.listing_pages(spark, data_dir))


def extract_divestments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divested holdings from the divestment pages."""
    return extraction.extract_divestments(tables.listing_pages(spark, data_dir))


def extract_active_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active funds from the active-funds page."""
    return extraction.extract_active_funds(tables.listing_pages(spark, data_dir))


def fund_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All funds on the firm's site, active and realised."""
    return extraction.fund_directory(tables.listing_pages(spark, data_dir))


def fund_vintage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds and money raised per fund vintage since the firm's entries."""
    return funds.fund_vintage_performance(tables.staged_holdings(spark, data_dir), tables.funding_rounds(spark, data_dir),
                                          fund_directory(spark, data_dir))


def extraction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected pages rejected by extraction, with first failing row and reason."""
    return extraction.extraction_quarantine(tables.listing_pages(spark, data_dir))


def page_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch counts, failures and latest status per URL."""
    return extraction.page_fetch_health(tables.listing_pages(spark, data_dir))


def staged_vs_extracted_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest staged holdings against freshly extracted ones."""
    from stakeflow.plans.common import latest_crawl
    return extraction.staged_vs_extracted_diff(latest_crawl(tables.staged_holdings(spark, data_dir)),
                                               tables.listing_pages(spark, data_dir))


# -- enrichment runs that write ------------------------------------------

def portfolio_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run checks over the enrichment: rows, unmatched joins, nested round sums."""
    from pyspark.sql import functions as F
    from stakeflow.plans.common import latest_funds
    fr = tables.funding_rounds(spark, data_dir)
    round_names = fr.select("company_name").where(F.col("company_name").isNotNull()).distinct()
    org_names = (_profiles(spark, data_dir).select("company_name")
                 .where(F.col("company_name").isNotNull()).distinct())
    fund_names = latest_funds(tables.staged_funds(spark, data_dir)).select("fund").distinct()
    return enrichment.control_totals(enriched_portfolio(spark, data_dir), round_names, org_names, fund_names)


def export_portfolio_formats(spark: SparkSession, data_dir: str, formats=("json", "orc"),
                             output_root: str | None = None) -> DataFrame:
    """Write the enrichment as JSON lines and ORC; return the JSON rows read back.

    Each format goes to its own folder, published as a whole.  Reading back
    uses the enrichment column types, so nulls, nested lists, dates and
    decimals come back exactly.
    """
    root = output_root or job_dir(spark, "export_portfolio_formats")
    enriched = enrichment.ordered_for_write(enriched_portfolio(spark, data_dir)).persist()
    try:
        for fmt in formats:
            publish(enriched, f"{root}/{fmt}", fmt=fmt)
    finally:
        enriched.unpersist()
    return read_published(spark, f"{root}/{formats[0]}", fmt=formats[0], schema=enrichment.OUTPUT_DDL)


def stage_extracted_records(spark: SparkSession, data_dir: str, staging_root: str | None = None) -> DataFrame:
    """Stage extracted current, divested and fund records as JSON lines; return them.

    A dataset's staging folder is replaced only when its pages could be
    extracted (at least one page of that kind was fetched successfully).  Records
    that earlier runs staged are not returned.
    """
    root = staging_root or _staging_of(spark, data_dir)
    return staging.staged_view(spark, root, staging.stage_records(tables.listing_pages(spark, data_dir), root))


def _staging_of(spark: SparkSession, data_dir: str) -> str:
    """Each input folder has a staging folder of its own."""
    return job_dir(spark, f"staging/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}")


def refresh_portfolio(spark: SparkSession, data_dir: str, reuse_staged: bool = False,
                      output_root: str | None = None, staging_root: str | None = None) -> DataFrame:
    """Full run: extract and stage (unless reusing staging), enrich, publish, return rows.

    Only the reuse option takes records that an earlier run staged from the same
    input folder.  Quarantined pages are written beside the output for review.
    """
    root = output_root or job_dir(spark, "refresh_portfolio")
    stage_root = staging_root or _staging_of(spark, data_dir)
    pages = tables.listing_pages(spark, data_dir)
    staged = tuple(staging.DATASETS)
    if not reuse_staged:
        staged = staging.stage_records(pages, stage_root)
        publish(extraction.extraction_quarantine(pages), f"{root}/quarantine")
    holdings_rows, fund_rows = staging.staged_inputs(spark, stage_root, staged)
    enriched = enrichment.enrich(holdings_rows,
                                 tables.funding_rounds(spark, data_dir).select(
                                     "company_name", *enrichment.ROUND_FIELDS),
                                 _profiles(spark, data_dir), fund_rows)
    publish(enrichment.ordered_for_write(enriched), f"{root}/output")
    return read_published(spark, f"{root}/output")


def upsert_enriched_portfolio(spark: SparkSession, data_dir: str, cutoff: str = "2026-07-01",
                              table_root: str | None = None) -> DataFrame:
    """Build the enriched table from rounds ingested before ``cutoff``, then merge the rest.

    The merge recomputes and writes only keys whose company received new
    rounds, as a folder of changes beside the first load; readers take a
    changed row in place of the first one.  Each call makes a table of its own
    under ``table_root``.
    """
    from pyspark.sql import functions as F
    from stakeflow.plans.common import holding_key_rows, latest_holdings
    root = f"{table_root or job_dir(spark, 'upsert_enriched_portfolio')}/{run_id()}"
    fr = tables.funding_rounds(spark, data_dir)
    cut = F.to_timestamp(F.lit(cutoff))
    first = fr.where(F.col("ingested_at") < cut)
    second = fr.where(F.col("ingested_at") >= cut)
    sh = tables.staged_holdings(spark, data_dir)
    enrichment.enrich_latest(sh, first, _profiles(spark, data_dir),
                             tables.staged_funds(spark, data_dir)).write.parquet(f"{root}/base")
    table = spark.read.parquet(f"{root}/base")
    counts = holding_key_rows(latest_holdings(sh).drop("listing"), payload=(), count_as="_n")
    enrichment.merge_new_rounds(table, counts, second.select("company_name", *enrichment.ROUND_FIELDS),
                                first.select("company_name")).write.parquet(f"{root}/changes")
    return enrichment.with_changes(table, spark.read.parquet(f"{root}/changes"))


def enriched_portfolio_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or changed between the enrichments of the last two crawls."""
    return portfolio_changes.enriched_portfolio_changes(
        tables.staged_holdings(spark, data_dir), tables.funding_rounds(spark, data_dir),
        _profiles(spark, data_dir), tables.staged_funds(spark, data_dir))


# -- models and similarity ------------------------------------------------

def similar_outside_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investment leads: companies never held that describe themselves like current holdings."""
    return leads.similar_outside_companies(tables.staged_holdings(spark, data_dir), _profiles(spark, data_dir))


def near_duplicate_org_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lines whose descriptions are near copies (Jaccard of word 3-shingles)."""
    return learning.near_duplicate_org_descriptions(_profiles(spark, data_dir))


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector predicted from profile text, trained on portfolio companies."""
    return learning.sector_classifier(tables.staged_holdings(spark, data_dir),
                                      _profiles(spark, data_dir))


def round_amount_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted raised amount for rounds without one."""
    return learning.round_amount_imputation(tables.funding_rounds(spark, data_dir),
                                            _profiles(spark, data_dir))


def exit_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each current holding is divested by the next crawl."""
    return learning.exit_prediction(tables.staged_holdings(spark, data_dir),
                                    tables.funding_rounds(spark, data_dir))
