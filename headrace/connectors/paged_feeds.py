"""Pagination strategies for the feeds in ``api_exchanges``."""

from pyspark.sql import DataFrame

from headrace.connectors import attribution, code, experience, helpdesk, sales, surveys
from headrace.connectors.historian import assets
from headrace.functions.sql import case_when, literal, evaluate_once, project
from headrace.functions.variant import RECORD, Json
from headrace.sources.walks import resolve_page_chains

PAGED_FEEDS = {
    "attribution_": attribution.PAGED,
    "code_": code.PAGED,
    "experience_": experience.PAGED,
    "plant_": assets.PAGED,
    "sales_": sales.PAGED,
    "survey_": surveys.PAGED,
    "helpdesk_": helpdesk.PAGED,
}
"""Pagination strategies keyed by feed name prefix."""

PAGINATION_KEYS = ("feed", "scope_id", "sync_no")


def get_traversed_pages(exchanges: DataFrame) -> DataFrame:
    """Return the pages in each pagination chain of these feeds, with their ``entry_count``."""

    def parse_page(body: Json) -> str:
        return case_when(
            {
                f"startswith(feed, {literal(prefix)})": pagination.read(body)
                for prefix, pagination in PAGED_FEEDS.items()
            }
        )

    successful_exchanges = exchanges.filter("http_status = 200")
    parsed = project(
        successful_exchanges,
        *PAGINATION_KEYS,
        "request",
        page_no="exchange_no",
        _page=evaluate_once(RECORD.parse("body", parse_page)),
    )
    pages = parsed.selectExpr(
        "* EXCEPT (_page)",
        "_page.next_request",
        "array_size(_page.entries) AS entry_count",
    )
    return resolve_page_chains(pages.filter("entry_count IS NOT NULL"), PAGINATION_KEYS)
