"""Sales analysis pipeline: reads sales files and a holiday file, and writes reports to an output folder."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.analysis import holidays, profile, sales
from tillroll.analysis.features import prepare_sales
from tillroll.analysis.summaries import SalesAggregates
from tillroll.schema import CATEGORY_COLUMNS, SALES_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sources.csv_lines import SPLIT_KEY
from tillroll.sources.folders import list_names
from tillroll.sources.holiday_files import read_holiday_file
from tillroll.sources.sales_files import Delivery
from tillroll.sources.scratch import materialise, write_and_read

Report = Callable[[DataFrame], DataFrame]

# Profiles describe the source columns as they were delivered.
PROFILES: dict[str, Report] = {
    "numeric_profile": profile.describe_numeric,
    "text_profile": profile.describe_text,
    "column_info": profile.column_info,
    "category_levels": partial(profile.category_levels, columns=CATEGORY_COLUMNS),
}
# Reports take the sales enriched with time features and holidays.
REPORTS: dict[str, Report] = {
    "correlation_matrix": profile.correlation_matrix,
    "segment_boxes": sales.segment_boxes,
    "day_type_boxes": holidays.day_type_boxes,
    "holiday_dates": holidays.dates,
}
# These reports only need per-group sums, which are computed in a single shuffle for all of the groupings below.
SUMMARY_REPORTS: dict[str, Callable[[SalesAggregates], DataFrame]] = {
    "overview": sales.overview,
    "kpis": sales.kpis,
    "months": sales.by_month,
    "branch_scorecard": sales.branch_scorecard,
    "branch_shares": sales.branch_shares,
    "top_product_lines": sales.top_product_lines,
    "product_margins": sales.product_margins,
    "segments": sales.by_segment,
    "segments_complete": partial(sales.by_segment, complete=True),
    "day_counts": holidays.day_counts,
    "day_types": holidays.by_day_type,
    "daily_rates": holidays.daily_rates,
    "holiday_ranking": holidays.ranking,
}
GROUPINGS = [
    *(keys for keys, _, _ in sales.OVERVIEW_GROUPINGS.values()),
    ["branch", "city"],
    ["sale_date", "is_holiday"],
]


def analyse_sales(
    spark: SparkSession, sales_folder: str, holiday_file: str | None, output_folder: str
) -> DataFrame:
    """Write all profiles and reports for a folder's valid sales files as Parquet, and return the stored overview.

    Each is written to a subfolder of ``output_folder``, which must be new or empty. ``files`` records which files were
    rejected and why, and ``preview`` holds the first rows. A missing holiday file means no holidays.
    """
    if list_names(spark, output_folder):
        raise FileExistsError(f"{output_folder} is not empty")

    def write_reports(
        reports: Mapping[str, Callable], source: DataFrame | SalesAggregates
    ) -> dict[str, DataFrame]:
        def write_report(name: str) -> DataFrame:
            return write_and_read(reports[name](source), f"{output_folder}/{name}")

        return dict(
            zip(
                reports,
                run_concurrently(
                    spark, (partial(write_report, name) for name in reports)
                ),
            )
        )

    def build_preview(df: DataFrame) -> DataFrame:
        return profile.get_top_n_rows(df, [*SPLIT_KEY, "row"]).select(*SALES_COLUMNS)

    holidays_df = read_holiday_file(spark, holiday_file)
    delivery = Delivery.from_folder(spark, sales_folder)
    valid_df = delivery.sound_rows(
        write_and_read(
            delivery.verdicts().drop("content_hash"), f"{output_folder}/files"
        )
    )
    enriched_df = materialise(
        prepare_sales(
            valid_df.withColumn("date_text", valid_df["sale_date"]), holidays_df
        ),
        "sales",
    )
    source_df = enriched_df.withColumn("sale_date", enriched_df["date_text"])
    jobs = [
        lambda: write_reports(SUMMARY_REPORTS, SalesAggregates(enriched_df, GROUPINGS)),
        partial(write_reports, PROFILES, source_df.select(*SALES_COLUMNS)),
        partial(
            write_reports, REPORTS, enriched_df.drop(*SPLIT_KEY, "row", "date_text")
        ),
        partial(write_reports, {"preview": build_preview}, source_df),
    ]
    return run_concurrently(spark, jobs)[0]["overview"]
