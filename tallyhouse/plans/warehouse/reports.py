"""Reports on service requests and warehouse loads.

Reports that take ``requests`` and ``locations`` accept either the persisted star schema (from
``load.read_requests`` and ``load.read_locations``) or equivalent rows built from raw records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    percentile_approx,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.times import month_start
from tallyhouse.operators import quantiles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.profile import SKETCH_PRECISION
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.reshape import stack
from tallyhouse.plans.warehouse.records import (
    UNKNOWN_ID,
    hours_to_close,
    parse_lot_id,
    coalesce_unknown,
)
from tallyhouse.scratch import materialize, materialize_if_large

# Sentinel end date, in days since the epoch, for requests that are still open.
_NEVER_CLOSED_SENTINEL = 2**31 - 1


def resolution_times(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute volume and exact mean and median hours to close by agency, borough and created month.

    Uses the lot's current borough rather than the borough recorded on the request.
    """
    durations_df = requests.select(
        coalesce_unknown("agency"),
        "bbl_id",
        month_start(col("created_date")).alias("created_month"),
        hours_to_close().alias("hours"),
    )
    with_borough_df = lookup_join(
        durations_df, locations.select("bbl_id", "borough"), ["bbl_id"]
    )
    group_keys = ["agency", "borough", "created_month"]
    return (
        quantiles.rank_distinct_values(with_borough_df, group_keys, "hours")
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("requests"),
            F.max("size").alias("resolved"),
            quantiles.mean().alias("mean_hours"),
            quantiles.quantile(0.5).alias("median_hours"),
        )
    )


def backlog(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute opened and closed counts, backlog size and backlog age for each day with activity.

    Results are grouped by agency and the lot's current borough. Requests are pre-aggregated by
    created and closed date, so the windows process one row per day regardless of request volume.
    """
    request_days_df = requests.where(
        "created_date <= coalesce(closed_date, created_date)"
    ).select(
        coalesce_unknown("agency"),
        "bbl_id",
        expr("unix_date(date(created_date)) AS created"),
        expr(
            f"coalesce(unix_date(date(closed_date)), {_NEVER_CLOSED_SENTINEL}) AS ended"
        ),
    )
    group_keys = ["agency", "borough"]
    with_borough_df = lookup_join(
        request_days_df, locations.select("bbl_id", "borough"), ["bbl_id"]
    )
    intervals_df = materialize(
        with_borough_df.groupBy(*group_keys, "created", "ended").agg(
            count("*").alias("n")
        )
    )

    # Requests created on a given day become the oldest in the backlog once all earlier ones close.
    creation_window = Window.partitionBy(*group_keys).orderBy("created")
    preceding_window = creation_window.rowsBetween(Window.unboundedPreceding, -1)
    oldest_from_day = greatest(
        "created", F.max(F.max("ended")).over(preceding_window)
    ).alias("day")
    oldest_cohorts_df = (
        intervals_df.groupBy(*group_keys, "created")
        .agg(oldest_from_day)
        .withColumnRenamed("created", "oldest")
    )
    open_event = {"day": "created", "opened": "n", "closed": "0L"}
    close_event = {"day": "ended", "opened": "0L", "closed": "n"}
    daily_df = (
        stack(intervals_df, [*group_keys, "created"], [open_event, close_event])
        .unionByName(oldest_cohorts_df, allowMissingColumns=True)
        .where(col("day") != _NEVER_CLOSED_SENTINEL)
        .groupBy(*group_keys, "day")
        .agg(
            expr("sum(opened) AS opened"),
            expr("sum(closed) AS closed"),
            expr("sum((opened - closed) * created) AS creation_days"),
            expr("max(oldest) AS oldest"),
        )
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("day")
    open_count = F.sum(col("opened") - col("closed")).over(cumulative_window)
    total_age_days = open_count * col("day") - F.sum("creation_days").over(
        cumulative_window
    )
    return daily_df.select(
        *group_keys,
        date_from_unix_date("day").alias("day"),
        "opened",
        "closed",
        open_count.alias("backlog"),
        try_divide(total_age_days, open_count).alias("mean_age_days"),
        when(
            open_count > 0, col("day") - F.max("oldest").over(cumulative_window)
        ).alias("max_age_days"),
    )


def estimate_resolution_quantiles(
    requests: DataFrame, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate p50, p90 and p99 hours to close per complaint type using mergeable sketches."""
    percentiles = percentile_approx(
        hours_to_close(), [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        requests.groupBy(coalesce_unknown("complaint_type"))
        .agg(count(hours_to_close()).alias("n"), percentiles.alias("hours"))
        .where("n > 0")
        .selectExpr(
            "complaint_type",
            "n",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def top_locations(
    requests: DataFrame, locations: DataFrame, lots: int = 10
) -> DataFrame:
    """Return the top lots by request count per complaint type, with their share of that type."""
    counts_df = materialize_if_large(
        requests.groupBy(coalesce_unknown("complaint_type"), "bbl_id")
        .agg(count("*").alias("requests"))
        .where(col("bbl_id") != UNKNOWN_ID)
    )
    totals_df = counts_df.groupBy("complaint_type").agg(
        F.sum("requests").alias("total")
    )
    return (
        top_k(
            counts_df,
            ["complaint_type"],
            [desc("requests"), "bbl_id"],
            lots,
            "lot_rank",
        )
        .join(totals_df, "complaint_type")
        .join(locations, "bbl_id")
        .selectExpr(
            "complaint_type",
            "bbl_id",
            "incident_address",
            "requests",
            "requests / total AS share",
            "lot_rank",
        )
    )


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct request and lot counts by agency and landing month, by agency, and overall.

    HyperLogLog sketches are built once at the finest grain, then merged to produce the totals.
    """
    sketches_df = records.groupBy(
        coalesce_unknown("agency"), month_start(col("landed_at")).alias("landed_month")
    ).agg(
        count("*").alias("rows_landed"),
        # HLL sketches ignore empty strings, so hash the IDs first.
        hll_sketch_agg(xxhash64("unique_id"), SKETCH_PRECISION).alias("requests"),
        hll_sketch_agg(parse_lot_id(), SKETCH_PRECISION).alias("lots"),
    )
    aggregates = [
        expr("coalesce(sum(rows_landed), 0) AS rows_landed"),
        expr("hll_sketch_estimate(hll_union_agg(requests)) AS requests"),
        expr("hll_sketch_estimate(hll_union_agg(lots)) AS lots"),
    ]
    grouping_sets = [["agency", "landed_month"], ["agency"]]
    by_agency_df = sketches_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *aggregates
    )
    return by_agency_df.unionByName(
        sketches_df.agg(*aggregates), allowMissingColumns=True
    )


def build_load_audit(records: DataFrame) -> DataFrame:
    """Compute landed, inserted and updated row counts per daily load, flagging skipped days."""
    with_load_date_df = records.withColumn("load_date", to_date("landed_at"))
    landing_counts_df = (
        with_load_date_df.groupBy("load_date", "landed_at")
        .agg(
            count("*").alias("rows_landed"),
            count_distinct("record_no").alias("records"),
        )
        .groupBy("load_date")
        .agg(
            F.sum("rows_landed").alias("rows_landed"),
            F.sum("records").alias("records"),
            count("*").alias("landings"),
        )
    )
    # distinct() leaves at most one row per request per day, which limits skew in this window.
    is_first_day = col("load_date") == F.min("load_date").over(
        Window.partitionBy("unique_id")
    )
    upsert_counts_df = (
        with_load_date_df.select("unique_id", "load_date")
        .distinct()
        .withColumn("is_new", is_first_day)
        .groupBy("load_date")
        .agg(
            expr("count_if(is_new) AS inserted"),
            expr("count_if(NOT is_new) AS updated"),
        )
    )
    date_range_df = with_load_date_df.selectExpr(
        "sequence(min(load_date), max(load_date)) AS days"
    )
    calendar_df = date_range_df.selectExpr("explode(days) AS load_date")
    daily_df = calendar_df.join(
        landing_counts_df.join(upsert_counts_df, "load_date"), "load_date", "left"
    ).fillna(0)
    # The unpartitioned window is safe: it has one row per day regardless of record volume.
    fact_row_count = F.sum("inserted").over(Window.orderBy("load_date"))
    return daily_df.withColumns(
        {"fact_rows": fact_row_count, "skipped": col("rows_landed") == 0}
    )
