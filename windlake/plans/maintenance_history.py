"""Maintenance history: each database extract corrects the daily flags, and the
table of validity periods follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlake.operators.periods import validity_periods
from windlake.plans.history import MAINTENANCE_KEY, MAINTENANCE_ORDER
from windlake.plans.layout import Layout
from windlake.sources.tables import apply_changes_scd1, replace_table


def load_extract(spark: SparkSession, extract: DataFrame, layout: Layout) -> DataFrame:
    """Bring the history table up to date with an extract of maintenance days.

    Only the dates that the extract holds are merged. Corrected flags split or
    join earlier periods, as if all extracts had been loaded at once; loading
    one again changes nothing. Returns the table of periods.
    """
    days = apply_changes_scd1(spark, extract, layout.derived("maintenance_by_day"), MAINTENANCE_KEY, MAINTENANCE_ORDER)
    return replace_table(validity_periods(days), layout.derived("maintenance_periods"))
