"""Analysis job that builds the eight standard reports from a single scan of the case table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.jobs.common import JobResult, run_concurrently, publish_table
from docketry.plans.reports import (
    BAR_CHARTS,
    REPORTS,
    aggregate_all_dimensions,
    to_overview_rows,
    with_bar_order,
)
from docketry.schema import TARGET_TERM
from docketry.sources.files import read_csv, write_csv
from docketry.sources.inputs import read_case_cells


def analyze_cases(
    spark: SparkSession,
    cases: str,
    output: str,
    *,
    per_crawl: bool = False,
    number_bars: bool = False,
    term: str = TARGET_TERM,
) -> JobResult:
    """Write statistics for a case table or case CSV: one CSV table per report, plus a combined ``overview`` table.

    All cells are read as strings, and missing columns are treated as blank. ``per_crawl`` groups each report by
    ``crawl_id``. ``number_bars`` adds the ascending bar chart order to the counts by cause and by province.
    """
    group_cols = ("crawl_id",) if per_crawl else ()
    cases_df = read_case_cells(
        spark, cases, "case table (run the export job first)", term, group_cols
    )
    aggregates = aggregate_all_dimensions(
        cases_df.withColumns(
            {name: F.col(name).try_cast("long") for name in group_cols}
        ),
        group_cols,
    )

    def write_report(name: str) -> DataFrame:
        report, path = REPORTS[name], f"{output}/{name}"
        report_df = report.derive(
            aggregates[report.dimension], report.dimension, group_cols
        )
        if number_bars and name in BAR_CHARTS:
            report_df = with_bar_order(report_df, report.dimension, group_cols)
        output_df = report_df.orderBy(
            *group_cols, *map(F.expr, report.order)
        ).withColumnsRenamed(report.headers)
        write_csv(output_df, path)
        return to_overview_rows(
            name,
            read_csv(spark, path, output_df.schema).toDF(*report_df.columns),
            group_cols,
        )

    report_dfs = run_concurrently(
        spark, *(partial(write_report, name) for name in REPORTS)
    )
    overview_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    )
    return publish_table(overview_df, f"{output}/overview")
