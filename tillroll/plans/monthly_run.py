"""End-to-end ETL job: extract, cleanse, publish the reports, and store the enriched rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.operators.cleansing import DEFAULT_RULES, CleansingRules, cleanse
from tillroll.operators.sales import with_line_total
from tillroll.plans.reports import publish_reports
from tillroll.schema import EXPORT_SCHEMA
from tillroll.sources.csv_export import extract_csv
from tillroll.sources.folders import Folder
from tillroll.sources.loads import BeforeCommit, validate_load_name
from tillroll.sources.tables import ParquetTable, Table, TableFolder, TableStore

STAGES = ("extract", "cleanse", "transform", "store")


def run_etl(
    purchases_df: DataFrame,
    reports: TableStore,
    target: Table,
    rules: CleansingRules = DEFAULT_RULES,
    run_name: str | None = None,
) -> None:
    """Cleanse ``purchases_df``, overwrite the reports, and append the rows with their ``total_amount`` to ``target``.

    Ids may be numbers or strings, prices double or decimal, and dates timestamps or strings; extra columns are kept.
    Invalid input fails before anything is written, and the rows are committed last, so a failed run leaves ``target``
    unchanged. Every run appends, unless it reuses the ``run_name`` of a completed run. Each attempt publishes
    reports from its own rows, so a retry with corrected input keeps the reports and rows consistent.
    """
    enriched_df = with_line_total(cleanse(purchases_df, rules))
    # Building reports from the written rows reads three columns at a time and avoids repeatedly cleansing the source.
    target.append(
        enriched_df,
        run_name,
        before_commit=lambda written_df: publish_reports(written_df, reports),
    )


def run_monthly(
    spark: SparkSession,
    export_folder: str,
    report_folder: str,
    target: Table,
    rules: CleansingRules = DEFAULT_RULES,
    schema: StructType = EXPORT_SCHEMA,
) -> None:
    """Call ``run_etl`` on a folder of CSV files with headers, writing Parquet report tables to ``report_folder``."""
    run_etl(
        extract_csv(spark, export_folder, schema),
        TableFolder(spark, report_folder),
        target,
        rules,
    )


class ResumableRun:
    """A named ETL run that persists each stage's output, so that a restart resumes where it stopped.

    A stage is marked finished after it completes. If the run stops before the marker is written, the stage reruns,
    which is idempotent because its writes either overwrite or are keyed by the run name. A resumed run reuses its
    extracted input, so corrected input needs a new run name. ``before_commit`` is a final validation hook, such as a
    control total or deadline check, that can abort the run before its rows are committed. A ``ParquetTable`` then
    keeps the uncommitted rows, and the resumed run validates and commits them without rewriting them.
    """

    def __init__(
        self,
        spark: SparkSession,
        runs_folder: str,
        run_name: str,
        source: Callable[[], DataFrame],
        reports: TableStore,
        target: Table,
        rules: CleansingRules = DEFAULT_RULES,
        before_commit: BeforeCommit | None = None,
    ):
        self.name = validate_load_name(run_name)
        self.source = source
        self.reports = reports
        self.target = target
        self.rules = rules
        self.before_commit = before_commit
        outputs = TableFolder(spark, f"{runs_folder}/run-{run_name}")
        self._extracted = outputs.table("extracted")
        self._cleansed = outputs.table("cleansed")
        self._finished = Folder(spark, f"{outputs.path}/finished")
        self._journal = Folder(spark, f"{outputs.path}/written")

    def finished_stages(self) -> list[str]:
        """Return the finished stages in execution order."""
        markers = self._finished.names()
        return [stage for stage in STAGES if stage in markers]

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run the unfinished stages up to and including ``until``, and return their names."""
        stage_handlers = {
            "extract": self._extract,
            "cleanse": self._cleanse,
            "transform": self._transform,
            "store": self._store,
        }
        finished = self.finished_stages()
        pending = [
            stage
            for stage in STAGES[: STAGES.index(until) + 1]
            if stage not in finished
        ]
        for stage in pending:
            stage_handlers[stage]()
            self._finished.make_folder(stage)
        return pending

    def _extract(self) -> None:
        self._extracted.replace(self.source(), self.name)

    def _cleanse(self) -> None:
        self._cleansed.replace(cleanse(self._extracted.read(), self.rules), self.name)

    def _transform(self) -> None:
        publish_reports(with_line_total(self._cleansed.read()), self.reports)

    def _store(self) -> None:
        enriched_df = with_line_total(self._cleansed.read())
        if isinstance(self.target, ParquetTable):
            self.target.append_resumably(
                enriched_df, self.name, self._journal, self.before_commit
            )
        else:
            self.target.append(enriched_df, self.name, self.before_commit)
