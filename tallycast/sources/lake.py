"""Data lake layout: all tables and folders under one root URI."""

from pyspark.sql import SparkSession

from tallycast import schemas
from tallycast.sources.change_log import ChangeLog
from tallycast.sources.folders import Folder
from tallycast.sources.table import Table


class Lake:
    """The tables and folders of one deployment. Creating an instance performs no I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

        self.raw = self.uri("raw")
        self.bronze = self.table("bronze/sales", schemas.BRONZE, "category", writers=0)
        self.silver = self.table(
            "silver/status=clean", schemas.SILVER, "category", "sale_year"
        )
        self.sale_versions = self.table(
            "history/sale_versions", schemas.SALE_HISTORY, "landing_month"
        )
        self.silver_changes = ChangeLog(self.root / "audit/silver_changes")
        self.product_monthly = self.table(
            "gold/product_monthly", schemas.PRODUCT_MONTHLY, "category"
        )
        self.team_monthly = self.table(
            "gold/team_monthly", schemas.TEAM_MONTHLY, "category"
        )
        self.account_monthly = self.table(
            "gold/account_monthly", schemas.ACCOUNT_MONTHLY, "sale_year"
        )

        self.forecast_export = self.uri("exports/sales_forecast")
        self.product_report = self.uri("exports/product_report")
        self.models = self.table(
            "forecast/models", {"product": "string", **schemas.MODEL}
        )
        self.holdout_trials = self.table(
            "forecast/holdout_trials", schemas.HOLDOUT_PREDICTIONS
        )
        self.holdout_accuracy = self.table(
            "forecast/holdout_accuracy", schemas.HOLDOUT_ACCURACY
        )

        self.faulty_lines = self.table("quarantine/lines", schemas.QUARANTINED_LINES)
        self.rejected_sales = self.table(
            "quarantine/sales", schemas.REJECTED_SALES, "reason"
        )
        self.file_checks = self.table("audit/file_checks", schemas.FILE_CHECKS)
        self.row_counts = self.table("audit/row_counts", schemas.ROW_COUNTS)

        self.daily_quality = self.table(
            "monitoring/daily_quality",
            {**schemas.DAILY_QUALITY, "landing_year": "int"},
            "landing_year",
        )
        trend_update_schema = {
            **schemas.RUNNING_TRENDS,
            "batch": "bigint",
            "tier": "int",
            "slot": "int",
        }
        self.trend_updates = self.table(
            "monitoring/trends", trend_update_schema, "tier", "slot"
        )

    def uri(self, name: str) -> str:
        """Return the URI of a folder under the root."""
        return (self.root / name).uri

    def table(
        self, name: str, schema: schemas.Schema, *partition_by: str, **layout
    ) -> Table:
        """Return a table under the root. ``category`` comes from the source feed, so it may contain arbitrary text."""
        free_text = "category" if "category" in partition_by else None
        return Table(
            self.spark,
            self.uri(name),
            schema,
            partition_by,
            free_text=free_text,
            **layout
        )

    def kept_copies(self, keep: str | None = None) -> Table:
        """Return the deduplicated sales table for a keep strategy, defaulting to the recorded one.

        Silver is a partition of this table, so a single pass writes both silver and the state that later merges need.
        When corrections replace stored sales, it is also partitioned by month, so only affected months are rewritten.
        """
        partition_by = ["status", "category", "sale_year"]
        layout = {"sort_by": ("sale_date",)}
        if (keep or self.keep_rule()) == "last":
            return self.table(
                "silver",
                schemas.DEDUPLICATED_SALES,
                *partition_by,
                "sale_month",
                writers=1,
                **layout
            )
        return self.table("silver", schemas.DEDUPLICATED_SALES, *partition_by, **layout)

    def keep_rule(self) -> str:
        """Return silver's keep strategy, ``first`` or ``last``, or an empty string until its build has finished."""
        return self.silver.folder.read_note("_keep")

    def intended_keep_rule(self) -> str:
        """Return the last recorded :meth:`keep_rule`, even if a rebuild has since started. Defaults to ``first``."""
        return (self.root / "audit").read_note("_keep") or "first"

    def set_keep_rule(self, keep: str) -> None:
        """Record the :meth:`keep_rule`, or clear it if ``keep`` is an empty string."""
        if keep:
            (self.root / "audit").write_note("_keep", keep)
        self.silver.folder.write_note("_keep", keep)
