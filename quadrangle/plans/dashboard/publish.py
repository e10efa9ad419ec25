"""Writing the reports for readers: all of them, the years that changed, or one year's tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.cells import literal
from quadrangle.operators.reshape import sort_report, to_long, union_all
from quadrangle.plans.dashboard import reports
from quadrangle.plans.dashboard.charts import CHARTS, chart_points, report_years
from quadrangle.plans.dashboard.labels import with_display_labels, with_titles
from quadrangle.plans.loads.core import load_rows
from quadrangle.schema import COMPLETION, DIRECTORY, SCORECARD_FEED
from quadrangle.session import run_concurrently
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import read_staged
from quadrangle.sources.table import Table, empty_dataframe
from quadrangle.sources.warehouse import Warehouse, output_folder, target_warehouse

log = logging.getLogger(__name__)

YEAR_TABLES = (
    reports.institution_counts,
    reports.tuition_by_state_and_class,
    reports.best_repayment,
    reports.worst_repayment,
    reports.completion_by_state,
)
CHART_TABLES = (
    reports.tuition_repayment_trend,
    reports.sat_by_state,
    reports.act_by_state,
)
REPORTS = (*YEAR_TABLES, *CHART_TABLES)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
EXPORTED_CELL_COLUMNS = {
    "report": "string",
    "row_no": "int",
    "label": "string",
    "year": "smallint",
    "text_value": "string",
    "number_value": "double",
}


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Let every plan that contains ``rows`` compute them only once."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def publish_dashboard(
    spark: SparkSession, location: str, output: str
) -> dict[str, DataFrame]:
    """Write each of the eight reports as a table below ``output``, replacing the previous one.

    Returns the reports by name, as read back.
    """

    def publish(report: Callable[..., DataFrame]) -> tuple[str, DataFrame]:
        table = Warehouse(spark, output).side_table(report.__name__)
        table.overwrite(report(spark, location))
        return report.__name__, table.read()

    with (
        _cached(reports.financial_sums(spark, location, year=None)),
        _cached(reports.rank_by_default_rate(spark, location, year=None)),
        _cached(reports.score_means(spark, location, year=None)),
    ):
        return dict(
            run_concurrently(spark, [partial(publish, report) for report in REPORTS])
        )


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    types = dict(report.dtypes)
    item = next(
        (c for c in ("institution_type", "carnegie_class", "unitid") if c in types),
        "NULL",
    )
    state = "state" if "state" in types else "NULL"
    ids = [
        f"'{name}' AS report",
        "year",
        f"string({state}) AS state",
        f"string({item}) AS item",
    ]
    measures = [
        c
        for c, data_type in types.items()
        if data_type == "double" or c == "institutions"
    ]
    return to_long(report, ids, measures)


def dashboard_refresh(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish the eight reports and return every written figure, one per row."""
    published = publish_dashboard(
        spark, location, output_folder(spark, output).location
    )
    return union_all(
        _unpivot_report(name, report) for name, report in published.items()
    )


def refresh_years(published: Table, report: DataFrame, years: Collection[int]) -> None:
    """Replace some years of a published report. Only those years of the facts are read."""
    if years:
        published.overwrite_years(report.filter(F.col("year").isin(list(years))), years)


def refresh_changed_years(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the staged completion figures and update the published report where they touch it.

    The report is kept year by year in the table ``completion_report``, which is first written in
    full if it does not exist. ``refreshed`` marks the years that this load replaced.
    """
    warehouse = target_warehouse(spark, data_dir, location, DIRECTORY, COMPLETION)
    published = warehouse.side_table("completion_report", by_year=True)
    if not published.exists():
        published.overwrite(reports.completion_by_state(spark, warehouse.location))
    feed = SCORECARD_FEED.only(COMPLETION)
    years = load_rows(warehouse, feed, read_staged(spark, feed, data_dir)).years[
        COMPLETION.name
    ]
    refresh_years(
        published, reports.completion_by_state(spark, warehouse.location), years
    )
    marked = published.read().withColumn("refreshed", F.col("year").isin(years))
    return sort_report(marked, "year", "state")


def export_year(
    spark: SparkSession, location: str, output: str, year: int, file_format: str = "csv"
) -> dict[str, str]:
    """Write one year's five tables as a reader sees them: in order, under their display labels.

    Each is a single file, at most a row per state and class long, in ``<output>/<year>/<report>``,
    which must not exist. The completion table keeps its column names. Returns the folders by name.
    """

    def export(report: Callable[..., DataFrame]) -> tuple[str, str]:
        table = report(spark, location, year).coalesce(1).drop("year", "rank", "unitid")
        if report is not reports.completion_by_state:
            table = with_display_labels(table)
        folder = f"{output}/{year}/{report.__name__}"
        table.write.save(
            folder, file_format, **(CSV_OPTIONS if file_format == "csv" else {})
        )
        return report.__name__, folder

    return dict(
        run_concurrently(spark, [partial(export, report) for report in YEAR_TABLES])
    )


def _unpivot_exported_table(name: str, table: DataFrame, year: int) -> DataFrame:
    cells = ", ".join(
        (
            f"{literal(label)}, `{label}`, double(NULL)"
            if data_type == "string"
            else f"{literal(label)}, string(NULL), double(`{label}`)"
        )
        for label, data_type in table.dtypes
    )
    return table.selectExpr(
        f"'{name}' AS report",
        "int(_metadata.row_index + 1) AS row_no",
        f"smallint({year}) AS year",
        f"stack({len(table.columns)}, {cells}) AS (label, text_value, number_value)",
    )


def export_year_tables(
    spark: SparkSession,
    location: str,
    year: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export a year's tables, by default the earliest selectable one's, and list their cells."""
    cells = [empty_dataframe(spark, EXPORTED_CELL_COLUMNS)]
    if year is None:
        year = report_years(spark, location).agg(F.min("year")).first()[0]
    if year is not None:
        output = output_folder(spark, output).location
        for name, folder in export_year(
            spark, location, output, year, "parquet"
        ).items():
            cells.append(
                _unpivot_exported_table(name, spark.read.parquet(folder), year)
            )
    return union_all(cells)


def export_charts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish every chart that a reader can open, with its titles, and return its points.

    The tables ``trend_report`` and ``<chart>_chart`` below ``output`` are replaced, under their
    display labels. A choice without any value is left out, and listed in ``empty_charts``.
    """
    folder = output_folder(spark, output)

    def write(name: str, rows: DataFrame) -> DataFrame:
        folder.side_table(name).overwrite(rows)
        return folder.side_table(name).read()

    def export(chart: str) -> DataFrame:
        choice, line = (
            ("metric", "carnegie_class") if chart == "trend" else ("state", "metric")
        )
        columns = "year", "choice", "line", "value", "title", "axis_title"
        series = points.filter(f"chart = '{chart}' AND has_values").select(*columns)
        labelled = with_display_labels(
            series.withColumnsRenamed({"choice": choice, "line": line})
        )
        return (
            write(f"{chart}_chart", labelled)
            .toDF(*columns)
            .withColumn("chart", F.lit(chart))
        )

    def list_empty() -> None:
        choices = points.filter("NOT has_values").select("chart", "choice").distinct()
        if count := write("empty_charts", choices).count():
            log.warning(
                "left out %d empty charts; see %s/empty_charts", count, folder.path
            )

    has_values = F.count("value").over(Window.partitionBy("chart", "choice")) > 0
    with _cached(reports.financial_sums(spark, location, year=None)), Scratch(
        spark
    ) as scratch:
        points = chart_points(Warehouse(spark, location)).withColumn(
            "has_values", has_values
        )
        points = scratch.store(with_titles(points))
        trend = with_display_labels(reports.tuition_repayment_trend(spark, location))
        others = [partial(write, "trend_report", trend), list_empty]
        charts = run_concurrently(
            spark, [*(partial(export, chart) for chart in CHARTS), *others]
        )
    exported = union_all(charts[: len(CHARTS)])
    return exported.select(
        "chart", "choice", "line", "year", "title", "axis_title", "value"
    )
