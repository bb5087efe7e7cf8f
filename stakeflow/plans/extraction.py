"""Extraction of holdings and funds from fetched listing pages.

Pages are routed by exact URL (query string removed), the newest successful
fetch of each URL is selected, and selected pages are parsed once on the
executors into raw cell texts.  Dates and tags are then typed with native
expressions, and a page with any row that breaks its kind's rules is
rejected as a whole and reported in the quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.text import month_year_to_date, split_tags, trim_ws, year_start
from stakeflow.operators.html import OWN_TEXT, RowSpec, extract_page_rows
from stakeflow.operators.relational import asc, desc, keep_first

# The listing site and the paths the extraction handles, by page kind.
DEFAULT_SITE = "https://www.harborline-partners.test"
ROUTES = {
    "current": "/investments/current-portfolio/",
    "divested": "/investments/divestments/",
    "active_funds": "/about/funds/active-funds/",
}
# Laid out like the active funds, but no part of the staged fund list.
OTHER_ROUTES = {"realized_funds": "/about/funds/realized-funds/"}

_HOLDING_FIELDS = [("company_name", 0, "span a"), ("sector", 1, "td > span"),
                   ("country", 2, "td > span"), ("fund", 3, "td div a"),
                   ("entry", 4, "td div div")]
ROW_SPECS = {
    "current": RowSpec("all_but_first", _HOLDING_FIELDS + [("sdg", 5, "td span")]),
    "divested": RowSpec("tbody", _HOLDING_FIELDS + [("exit", 5, "td div div")]),
    "active_funds": RowSpec("tbody", [("fund", 0, "a"), ("launch_year", 1, OWN_TEXT),
                                      ("size", 2, OWN_TEXT), ("status", 3, OWN_TEXT)]),
}


def _kind(url, site: str, routes: dict) -> F.Column:
    base = F.substring_index(url, "?", 1)
    expr = None
    for kind, path in routes.items():
        cond = base == F.lit(site + path)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def routed_pages(listing_pages: DataFrame, site: str = DEFAULT_SITE, routes: dict = ROUTES) -> DataFrame:
    """Routed fetches with ``selected`` marking the fetch each URL uses (html kept)."""
    routed = listing_pages.withColumn("kind", _kind(F.col("url"), site, routes)).where(
        F.col("kind").isNotNull())
    best = keep_first(routed.where(F.col("http_status") == 200), ["url"],
                      [desc("fetched_at"), desc("page_id")], payload=["page_id"])
    best = best.select("url", F.col("page_id").alias("_best"))
    return (routed.join(best, "url", "left")
            .withColumn("selected", F.coalesce(F.col("page_id") == F.col("_best"), F.lit(False)))
            .drop("_best"))


def route_listing_pages(listing_pages: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """page_id, url, kind, http_status, selected for every routed fetch."""
    return routed_pages(listing_pages, site).select("page_id", "url", "kind", "http_status", "selected")


def selected_pages(listing_pages: DataFrame, site: str = DEFAULT_SITE, routes: dict = ROUTES) -> DataFrame:
    return routed_pages(listing_pages, site, routes).where(F.col("selected"))


def page_rows(listing_pages: DataFrame, site: str = DEFAULT_SITE, routes: dict = ROUTES) -> DataFrame:
    """Raw rows of every selected page with cell texts (parsed once per page)."""
    return extract_page_rows(selected_pages(listing_pages, site, routes), ROW_SPECS)


def listing_table_rows(listing_pages: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    return page_rows(listing_pages, site).select("page_id", "kind", "row_idx", "cells")


def typed_rows(rows: DataFrame) -> DataFrame:
    """Type the raw texts and attach each row's first failing reason (or null)."""
    kind = F.col("kind")
    entry_text = trim_ws("entry")
    entry = F.when(entry_text.isNotNull() & (entry_text != ""), month_year_to_date(entry_text))
    entry_bad = entry_text.isNotNull() & (entry_text != "") & entry.isNull()
    exit_text = F.col("exit")
    exit_ = F.when(exit_text.isNotNull() & (exit_text != ""), month_year_to_date(exit_text))
    exit_bad = exit_text.isNotNull() & (exit_text != "") & exit_.isNull()
    launch = year_start("launch_year")
    min_cells = F.when(kind == "current", 6).when(kind == "divested", 6).otherwise(4)
    bad_date = (F.when(kind == "current", entry_bad)
                .when(kind == "divested", entry_bad | exit_bad)
                .otherwise(launch.isNull()))
    reason = (F.when(F.col("cells") < min_cells, F.lit("short_row"))
              .when(bad_date, F.lit("bad_date"))
              .when((kind == "current") & F.col("sdg").isNull(), F.lit("no_tags")))
    return rows.select(
        "page_id", "kind", "row_idx", "cells", "company_name", "sector", "country", "fund",
        F.when(kind != "active_funds", entry).alias("entry"),
        F.when(kind == "divested", exit_).alias("exit"),
        F.when(kind == "current", split_tags("sdg")).alias("SDG"),
        F.when(kind == "active_funds", launch).alias("launch_year"),
        "size", "status", reason.alias("reason"))


def _rejected(typed: DataFrame) -> DataFrame:
    """First failing row per rejected page."""
    return (typed.where(F.col("reason").isNotNull())
            .groupBy("page_id").agg(F.min(F.struct("row_idx", "reason")).alias("_f"))
            .select("page_id", F.col("_f.row_idx").alias("row_idx"), F.col("_f.reason").alias("reason")))


def extracted_rows(listing_pages: DataFrame, site: str = DEFAULT_SITE, routes: dict = ROUTES) -> DataFrame:
    """Typed rows from pages that pass their rules; only pages on ``routes`` are parsed."""
    typed = typed_rows(page_rows(listing_pages, site, routes))
    return typed.join(_rejected(typed).select("page_id"), "page_id", "left_anti")


def extract_current_holdings(listing_pages: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    return (extracted_rows(listing_pages, site, {"current": ROUTES["current"]})
            .select("page_id", "row_idx", "company_name", "sector", "country", "fund", "entry", "SDG"))


def extract_divestments(listing_pages: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    return (extracted_rows(listing_pages, site, {"divested": ROUTES["divested"]})
            .select("page_id", "row_idx", "company_name", "sector", "country", "fund", "entry", "exit"))


def extract_active_funds(listing_pages: DataFrame, site: str = DEFAULT_SITE,
                         path: str = ROUTES["active_funds"]) -> DataFrame:
    """Fund rows of the pages under ``path``, which are laid out like the list of active funds."""
    return (extracted_rows(listing_pages, site, {"active_funds": path})
            .select("page_id", "row_idx", "fund", "launch_year", "size", "status"))


def fund_directory(listing_pages: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """All funds on the site, one row each; ``realized`` ones are no longer listed as active.

    A fund's details come from one of its rows: of an active list if there is one, then the first
    by size, status and launch year.
    """
    active = extract_active_funds(listing_pages, site).withColumn("realized", F.lit(False))
    realized = extract_active_funds(listing_pages, site, OTHER_ROUTES["realized_funds"]).withColumn("realized", F.lit(True))
    return keep_first(active.unionByName(realized).where("fund is not null"), ["fund"],
                      [asc("realized"), asc("size"), asc("status"), asc("launch_year")],
                      payload=["launch_year", "size", "status", "realized"])


def extraction_quarantine(listing_pages: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Selected pages rejected as a whole, with the first failing row and reason."""
    pages = selected_pages(listing_pages, site).select("page_id", "kind", "url")
    rejected = _rejected(typed_rows(page_rows(listing_pages, site)))
    return pages.join(rejected, "page_id").select("page_id", "kind", "url", "row_idx", "reason")


def page_fetch_health(listing_pages: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Per URL: fetches, failed fetches, and status and time of the latest fetch."""
    routes = dict(ROUTES)
    routes.update(OTHER_ROUTES)
    latest = F.max(F.struct("fetched_at", "page_id", "http_status"))
    return (listing_pages.groupBy("url")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_if(F.col("http_status") != 200).alias("failed"),
                 latest.alias("_l"))
            .select("url", _kind(F.col("url"), site, routes).alias("kind"), "fetches", "failed",
                    F.col("_l.http_status").alias("latest_status"),
                    F.col("_l.fetched_at").alias("latest_fetched_at")))


def extracted_holdings(listing_pages: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Current and divested rows as holdings for enrichment (exit/SDG null where absent)."""
    rows = extracted_rows(listing_pages, site).where(F.col("kind").isin("current", "divested"))
    return rows.select("company_name", "sector", "country", "fund", "entry", "exit", "SDG",
                       F.col("kind").alias("listing"))


def staged_vs_extracted_diff(staged_latest: DataFrame, listing_pages: DataFrame,
                             site: str = DEFAULT_SITE) -> DataFrame:
    """Triples (company_name, fund, listing) staged only, extracted only, or both."""
    key = ["company_name", "fund", "listing"]

    def clean(df):
        return df.select(*key).where(F.col("company_name").isNotNull() & F.col("fund").isNotNull()).distinct()

    staged = clean(staged_latest).withColumn("_s", F.lit(True))
    extracted = clean(extracted_holdings(listing_pages, site)).withColumn("_e", F.lit(True))
    j = staged.join(extracted, key, "full")
    status = (F.when(F.col("_s") & F.col("_e"), "both")
              .when(F.col("_s"), "staged_only").otherwise("extracted_only"))
    return j.select(*key, status.alias("status"))
