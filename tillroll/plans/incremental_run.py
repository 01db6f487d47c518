"""Scheduled job that ingests new data and refreshes the reports."""

from __future__ import annotations

from tillroll.operators.cleansing import DEFAULT_RULES, CleansingRules, cleanse
from tillroll.operators.sales import with_line_total
from tillroll.plans.reports import publish_reports
from tillroll.sources.tables import TableStore
from tillroll.streaming.ingest import InboxIngest


def run_incremental(
    inbox_folder: str,
    ingest: InboxIngest,
    reports: TableStore,
    rules: CleansingRules = DEFAULT_RULES,
) -> None:
    """Ingest the files that arrived since the last run, then rerun cleansing and reports over all ingested data.

    Only ingestion can be incremental. New rows shift the outlier bounds and segment thresholds, and a late-arriving
    row can move a user to an earlier cohort, so any run can change the reports for past days and months.
    """
    ingest.run(ingest.watch(inbox_folder))
    publish_reports(with_line_total(cleanse(ingest.read(), rules)), reports)
