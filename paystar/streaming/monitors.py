"""Monitoring jobs for the employee change stream. They do not modify the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, pmod, when
from pyspark.sql.streaming import DataStreamWriter

from paystar.operators.batches import StagingRules
from paystar.reports.benchmarks import band_breach_side
from paystar.schema import EMPLOYEE, to_ddl
from paystar.settings import DEFAULT_SETTINGS, Settings
from paystar.sources.store import Store
from paystar.streaming.sinks import append_deduplicated, publish_micro_batches

ARRIVALS_TABLE = "staging_arrivals"

_SALT_COUNT = 64
_ALERT_KEY_COLUMNS = ("employee_id", "batch_at", "job_id", "salary")
_ALERT_COLUMNS = {
    **{name: EMPLOYEE.staging_columns[name] for name in _ALERT_KEY_COLUMNS},
    "alert": "string",
}


def write_band_alerts(
    changes_df: DataFrame,
    jobs_df: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Write one alert per valid staged salary that is ``below`` or ``above`` its job's salary band.

    A job missing from ``jobs_df`` produces an ``unknown_job`` alert. Deduplication runs after the
    comparison, so the state grows with the number of alerts rather than with the input stream.
    """
    valid_df = StagingRules(EMPLOYEE, settings).good_rows(changes_df)
    # Stateful streams do not use adaptive query execution, so salt the join key to handle skew.
    bands_df = jobs_df.selectExpr(
        "job_id",
        "min_salary",
        "max_salary",
        f"explode(sequence(0, {_SALT_COUNT - 1})) AS salt",
    )
    salted_df = valid_df.withColumn(
        "salt", pmod(F.hash("employee_id"), lit(_SALT_COUNT))
    )
    joined_df = salted_df.join(bands_df, ["job_id", "salt"], "left")
    alert_type = when(isnull("min_salary"), "unknown_job").otherwise(band_breach_side())
    alerts_df = joined_df.select(*_ALERT_KEY_COLUMNS, alert_type.alias("alert")).filter(
        "alert IS NOT NULL"
    )
    return append_deduplicated(alerts_df, _ALERT_KEY_COLUMNS, output_dir)


def read_band_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts that :func:`write_band_alerts` has written so far."""
    return spark.read.schema(to_ddl(_ALERT_COLUMNS)).parquet(f"{output_dir}/rows")


def count_arrivals(
    changes_df: DataFrame, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Publish total, invalid and late row counts per arrival date and batch.

    A row is late if it arrives after its batch took effect. The state is one row per date and batch.
    """
    delay_seconds_sql = "CAST(CAST(arrived_at - batch_at AS interval second) AS bigint)"
    counts_df = changes_df.groupBy(
        expr("CAST(arrived_at AS date) AS arrival_date"), "batch_at"
    ).agg(
        expr("count(*) AS row_count"),
        count(StagingRules(EMPLOYEE, settings).reason()).alias("bad_rows"),
        expr("count_if(arrived_at > batch_at) AS late_rows"),
        expr(f"greatest(max({delay_seconds_sql}), 0) AS max_delay_seconds"),
    )
    writer = publish_micro_batches(
        counts_df,
        store,
        "count_arrivals",
        lambda txn, totals_df: txn.replace(ARRIVALS_TABLE, totals_df),
    )
    return writer.outputMode("complete")
