"""Layouts of the five province report tables and the projections that dashboards read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airtally.operators.totals import (
    MONEY_TOTAL_TYPE,
    VOLUME_COLUMNS,
    failed_orders,
    sum_columns,
)

# Maps internal column names to the names that the dashboards expect.
DASHBOARD_COLUMN_NAMES = {
    "province": "provience",
    "total_orders": "totalorder",
    "success_orders": "totalsuccessorder",
    "failed_orders": "failureamount",
    "total_amount": "money",
}


@dataclass(frozen=True)
class ReportLayout:
    """A report with one row per time bucket and province.

    ``table`` is the dashboard table name. ``shown`` lists its columns and may omit key columns.
    """

    name: str
    buckets: tuple[str, ...]
    table: str
    shown: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.buckets, "province"]

    @property
    def measures(self) -> list[str]:
        """The report's count and amount columns."""
        return [column for column in self.shown if column not in self.keys]

    @property
    def schema(self) -> str:
        """The DDL schema of the :meth:`report` output."""
        return ", ".join(
            f"{name} {self._type(name)}" for name in self.keys + self.measures
        )

    @property
    def shown_schema(self) -> str:
        """The DDL schema of the :meth:`project` output."""
        columns = (
            f"{DASHBOARD_COLUMN_NAMES.get(name, name)} {self._type(name)}"
            for name in self.shown
        )
        return ", ".join(columns)

    def report(self, totals_df: DataFrame) -> DataFrame:
        """Aggregate totals of the same or a finer grain to the report's grain."""
        report_df = (
            totals_df.groupBy(*self.keys)
            .agg(*sum_columns(*VOLUME_COLUMNS))
            .select("*", failed_orders())
        )
        return report_df.selectExpr(*self.keys, *self.measures)

    def project(self, report_df: DataFrame) -> DataFrame:
        """Select and rename the dashboard columns, without deduplicating the resulting rows."""
        return report_df.selectExpr(
            *(
                f"{name} AS {DASHBOARD_COLUMN_NAMES.get(name, name)}"
                for name in self.shown
            )
        )

    def _type(self, name: str) -> str:
        types = {**dict.fromkeys(self.keys, "string"), "total_amount": MONEY_TOTAL_TYPE}
        return types.get(name, "bigint")


# Table names and column order match what the dashboards expect.
FAILURES = ReportLayout(
    "failures", ("day", "hour"), "table12", ("province", "hour", "failed_orders")
)
ORDERS = ReportLayout(
    "orders", ("day",), "table13", ("province", "total_orders", "success_orders")
)
AMOUNTS = ReportLayout(
    "amounts", ("day", "hour"), "table14", ("hour", "success_orders", "total_amount")
)
DAILY_REQUESTS = ReportLayout(
    "daily", ("day",), "table21", ("day", "province", "total_orders", "success_orders")
)
MINUTE_REQUESTS = ReportLayout(
    "minute",
    ("day", "hour", "minute"),
    "table22",
    ("day", "hour", "minute", "province", *VOLUME_COLUMNS),
)

NOTIFICATION_LAYOUTS = (FAILURES, ORDERS, AMOUNTS)
REQUEST_LAYOUTS = (DAILY_REQUESTS, MINUTE_REQUESTS)


def build_dashboard_tables(hourly_df: DataFrame) -> dict[str, DataFrame]:
    """Build the rows for the three notification tables from totals per day, hour and province."""
    return {
        layout.table: layout.project(layout.report(hourly_df))
        for layout in NOTIFICATION_LAYOUTS
    }
