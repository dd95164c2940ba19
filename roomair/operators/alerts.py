"""CO2 alerts with hysteresis: an alert opens above a high threshold and clears only below a much lower one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from roomair.operators.series import BLOCK_SECONDS, find_runs, with_preceding_aggregates
from roomair.settings import FRESH_CO2, HIGH_CO2


def co2_alerts(
    readings_df: DataFrame,
    open_threshold: float = HIGH_CO2,
    clear_threshold: float = FRESH_CO2,
    block_seconds: int = BLOCK_SECONDS,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per alert in each device's finite CO2 readings, assuming no alert is initially open.

    ``cleared_at`` is null while the alert is open. ``readings`` and ``peak_co2`` cover the opening reading
    (inclusive) to the clearing reading (exclusive). ``last_reading`` is the time of the last reading evaluated.
    ``weight`` optionally names a column holding the number of readings each row represents.
    """
    co2 = col("co2")
    state_update = when(co2 > open_threshold, True).when(co2 < clear_threshold, False)
    # Forward-fill the alert state for readings between the two thresholds.
    last_state_agg = {
        "decided": (
            F.max,
            when(state_update.isNotNull(), struct("time_", state_update.alias("open"))),
        )
    }
    prior_state_df = with_preceding_aggregates(
        readings_df,
        ["device_id"],
        ["time_"],
        last_state_agg,
        block_seconds=block_seconds,
    )
    row_weight = (col(weight) if weight else lit(1)).alias("weight")
    states_df = prior_state_df.select(
        "device_id",
        "time_",
        co2,
        row_weight,
        coalesce(state_update, "decided.open").alias("open"),
    )

    # Each run contains an alert's open readings, followed by the reading that clears it.
    alerts_df = find_runs(
        states_df,
        ["device_id"],
        ["time_"],
        lambda previous, _: previous["open"],
        totals={
            "readings": (F.sum, when(col("open"), col("weight"))),
            "peak_co2": (F.max, co2),
        },
        keep=col("first.open"),
        block_seconds=block_seconds,
    )
    return alerts_df.select(
        "device_id",
        col("first.time_").alias("opened_at"),
        when(~col("last.open"), col("last.time_")).alias("cleared_at"),
        "readings",
        "peak_co2",
        col("last.time_").alias("last_reading"),
    )
