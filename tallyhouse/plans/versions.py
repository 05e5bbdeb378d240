"""Payment version history: bronze-to-silver reconciliation, lineage and point-in-time snapshots.

Each function takes cleansed bronze rows, so the results follow the same rules as the silver table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.datasets import PAYMENT_DATASETS
from tallyhouse.functions.money import as_total, total
from tallyhouse.functions.payments import is_deletion
from tallyhouse.operators.latest import get_latest_rows
from tallyhouse.plans.silver import PAYMENT_KEY, VERSION_ORDER, version_rank, with_keys
from tallyhouse.plans.star import manufacturer_key

# Publication deadline as (month, day) in the year after the program year.
PUBLICATION_DAY = (6, 30)


def reconcile_versions(versions: DataFrame) -> DataFrame:
    """Reconcile input, superseded, deleted and output row counts and amounts for each payment category."""
    ranked_df = versions.select(
        *PAYMENT_KEY,
        "payment_category",
        "amount_usd",
        version_rank(versions).alias("version"),
    )
    input_aggs = []
    for category in PAYMENT_DATASETS:
        in_category = F.col("payment_category") == category
        input_aggs += [
            F.count_if(in_category).alias(f"rows_{category}"),
            total(where=in_category).alias(f"usd_{category}"),
        ]
    payments = ranked_df.groupBy(*PAYMENT_KEY).agg(
        F.max("version").alias("latest"), *input_aggs
    )

    def summarize_category(category: str) -> Column:
        in_category = F.col("latest.payment_category") == category
        is_deleted = is_deletion("latest.change_type")
        rows_in = F.coalesce(F.sum(f"rows_{category}"), F.lit(0))
        rows_out = F.count_if(in_category & ~is_deleted)
        usd_in = total(f"usd_{category}")
        return F.struct(
            F.lit(category).alias("payment_category"),
            rows_in.alias("rows_in"),
            (rows_in - F.count_if(in_category)).alias("rows_superseded"),
            F.count_if(in_category & is_deleted).alias("rows_deleted"),
            rows_out.alias("rows_out"),
            (rows_in - rows_out).alias("rows_removed"),
            usd_in.alias("usd_in"),
            as_total(usd_in - total("latest.amount_usd", in_category)).alias(
                "usd_superseded"
            ),
            total("latest.amount_usd", in_category & is_deleted).alias("usd_deleted"),
            total("latest.amount_usd", in_category & ~is_deleted).alias("usd_out"),
        )

    return payments.agg(
        F.array(*map(summarize_category, PAYMENT_DATASETS)).alias("fates")
    ).select(F.inline("fates"))


def build_lineage(versions: DataFrame) -> DataFrame:
    """Return each current payment's source file and load metadata, along with details of its first version."""
    ranked_df = versions.select(
        *PAYMENT_KEY,
        is_deletion().alias("deletes"),
        version_rank(versions).alias("version"),
    )
    payments = ranked_df.groupBy(*PAYMENT_KEY).agg(
        F.max("version").alias("latest"),
        F.min("version").alias("earliest"),
        F.count("*").alias("versions"),
        F.bool_or("deletes").alias("was_deleted"),
    )
    return payments.where(~is_deletion("latest.change_type")).selectExpr(
        *PAYMENT_KEY,
        "latest.amount_usd",
        "latest._ingest_source_file as source_file",
        "latest._ingest_run_id as run_id",
        "latest._ingest_timestamp as loaded_at",
        "earliest._ingest_source_file as first_source_file",
        "earliest._ingest_timestamp as first_loaded_at",
        "earliest.amount_usd as first_amount_usd",
        "versions",
        "was_deleted",
    )


def snapshot_as_of(versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a snapshot of payments just before ``cutoff``, with their current status: deleted, restated or same."""
    compare_cols = [
        "program_year",
        "amount_usd",
        "recipient_key",
        "manufacturer_name_norm",
    ]
    is_before_cutoff = F.col("version._ingest_timestamp") < F.lit(
        cutoff.isoformat()
    ).cast("timestamp_ntz")
    payments = (
        versions.select(*PAYMENT_KEY, version_rank(versions).alias("version"))
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.max(F.when(is_before_cutoff, F.col("version"))).alias("then"),
            F.max("version").alias("now"),
        )
        .where(F.col("then").isNotNull() & ~is_deletion("then.change_type"))
    )
    comparison_df = with_keys(payments.select(*PAYMENT_KEY, "then", "now.*")).select(
        *PAYMENT_KEY,
        F.when(~is_deletion(), F.struct(*compare_cols)).alias("now"),
        "then.*",
    )
    status = F.when(F.col("now").isNull(), "deleted").when(
        F.col("now") == F.struct(*compare_cols), "same"
    )
    return with_keys(comparison_df).select(
        *PAYMENT_KEY,
        *compare_cols,
        "_ingest_run_id",
        status.otherwise("restated").alias("status_now"),
        F.col("now.amount_usd").alias("amount_now_usd"),
    )


def roll_forward(versions: DataFrame) -> DataFrame:
    """Count the payments added, restated and removed on each load day, with closing counts and totals.

    Each payment's state is compared with its previous state, so the history is scanned once rather than
    once per day. The first window processes one row per payment and day, and the second one row per day.
    """
    daily_df = get_latest_rows(
        versions.withColumn("load_day", load_day()),
        [*PAYMENT_KEY, "load_day"],
        VERSION_ORDER,
    )
    states_df = daily_df.select(
        *PAYMENT_KEY,
        "load_day",
        F.when(~is_deletion(), F.struct("amount_usd")).alias("after"),
    )
    transitions_df = states_df.withColumn(
        "before",
        F.lag("after").over(Window.partitionBy(*PAYMENT_KEY).orderBy("load_day")),
    )

    before, after = F.col("before"), F.col("after")
    daily_changes_df = transitions_df.groupBy("load_day").agg(
        F.count_if(before.isNull() & after.isNotNull()).alias("added"),
        F.count_if(before != after).alias("restated"),
        F.count_if(before.isNotNull() & after.isNull()).alias("removed"),
        as_total(total("after.amount_usd") - total("before.amount_usd")).alias(
            "net_change_usd"
        ),
    )
    cumulative_window = Window.orderBy("load_day")
    return daily_changes_df.withColumns(
        {
            "payments_after": F.sum(F.col("added") - F.col("removed")).over(
                cumulative_window
            ),
            "total_after_usd": as_total(
                F.sum("net_change_usd").over(cumulative_window)
            ),
        }
    )


def summarize_timeliness(versions: DataFrame) -> DataFrame:
    """Summarise, by manufacturer and program year, current payments that missed publication or are dated outside that year."""
    payments = (
        versions.select(
            *PAYMENT_KEY,
            load_day().alias("load_day"),
            version_rank(versions).alias("version"),
        )
        .groupBy(*PAYMENT_KEY)
        .agg(F.max("version").alias("latest"), F.min("load_day").alias("first_loaded"))
        .select("latest.*", "first_loaded")
        .where(~is_deletion())
    )
    year = F.col("program_year")
    deadline = F.when(
        year.between(1, 9998), F.make_date(year + 1, *map(F.lit, PUBLICATION_DAY))
    )
    days_late = F.datediff("first_loaded", deadline)
    is_late = days_late > 0
    is_out_of_year = F.year("payment_date") != year
    grouped = with_keys(payments).groupBy(manufacturer_key(), "program_year")
    return grouped.agg(
        F.count("*").alias("payments"),
        F.count_if(is_late).alias("late_payments"),
        total(where=is_late).alias("late_usd"),
        F.max(F.when(is_late, days_late)).alias("longest_delay_days"),
        F.count_if(is_out_of_year).alias("out_of_year_payments"),
        total(where=is_out_of_year).alias("out_of_year_usd"),
    )


def load_day() -> Column:
    """Return the ingestion date of a bronze row."""
    return F.col("_ingest_timestamp").cast("date")
