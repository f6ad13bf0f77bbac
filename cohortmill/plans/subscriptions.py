"""Subscription analytics: plan transitions, paid periods, conversion and survival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lead,
    lit,
    map_from_arrays,
    product,
    struct,
    transform,
    when,
)

from cohortmill.functions.business import is_paid
from cohortmill.functions.dates import (
    MICROS_PER_DAY,
    day_of,
    ceil_to_date,
    ceil_to_month_index,
    micros_between,
    month_index,
    month_start,
)
from cohortmill.functions.numbers import floor_div, is_true, indicator, safe_divide
from cohortmill.operators.aggregates import (
    scalar_aggregate,
    union_by_name,
    with_group_totals,
)
from cohortmill.operators.calendars import (
    daily_running_totals,
    build_daily_calendar,
    presence_delta,
    so_far,
    intervals_to_deltas,
)
from cohortmill.operators.joins import Keys, normalize_keys
from cohortmill.operators.ordered import partition_by_order
from cohortmill.plans import cohorts
from cohortmill.sources.tables import Source, Tables

PLAN_STATES = ("paid", "free", "lapsed")


def plan_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between consecutive plans, with each one's share of its origin plan."""
    plan_starts = (
        _valid_subscriptions(Tables(spark, source))
        .select("client_id", "started_at", "plan_id")
        .distinct()
    )
    ordered = partition_by_order(plan_starts, "client_id", ["started_at", "plan_id"])
    transitions = (
        ordered.following("to_plan", "plan_id")
        .rows.where(col("to_plan").isNotNull())
        .groupBy(col("plan_id").alias("from_plan"), "to_plan")
        .agg(count("*").alias("moves"), count_distinct("client_id").alias("clients"))
    )
    return (
        with_group_totals(transitions, "from_plan", moves_out=F.sum("moves"))
        .withColumn("move_share", safe_divide("moves", "moves_out"))
        .drop("moves_out")
    )


def paid_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each client's overlapping or adjacent paid subscriptions into continuous periods."""
    subscriptions = _valid_subscriptions(Tables(spark, source)).where(is_paid())
    # The struct's field order makes an open-ended subscription sort after any end timestamp.
    end = struct(col("ended_at").isNull().alias("open"), col("ended_at").alias("at"))
    intervals = (
        subscriptions.where(~is_true(col("ended_at") <= col("started_at")))
        .groupBy("client_id", "started_at", "plan_id", end.alias("end"))
        .agg(count("*").alias("subscriptions"))
    )
    continues_period = col("covered.open") | (col("started_at") <= col("covered.at"))
    return (
        partition_by_order(intervals, "client_id", ["started_at", "plan_id", "end"])
        .running_max("covered", "end", inclusive=False)
        .running_max(
            "period_start", when(~is_true(continues_period), col("started_at"))
        )
        .rows.groupBy("client_id", "period_start")
        .agg(
            when(~bool_or("end.open"), F.max("end.at")).alias("period_end"),
            F.sum("subscriptions").alias("subscriptions"),
            count_distinct("plan_id").alias("plans"),
        )
    )


def daily_paid_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Count currently paying and ever-paid clients as of the start of each day.

    Each subscription becomes a start and an end delta, which avoids exploding to one row per day.
    """
    paid = _valid_subscriptions(Tables(spark, source)).where(is_paid())
    start_date = ceil_to_date("started_at")
    end_date = ceil_to_date("ended_at")
    active_count = F.sum("subscriptions").over(so_far("date", by="client_id"))
    deltas = (
        intervals_to_deltas(paid, "date", start_date, end_date)
        .groupBy("client_id", "date")
        .agg(F.sum("step").alias("subscriptions"))
        .withColumn("paid_clients", presence_delta(active_count, "subscriptions"))
        .drop("client_id")
    )
    new_paid_clients = (
        paid.groupBy("client_id")
        .agg(F.min(start_date).alias("date"))
        .select("date", lit(1).alias("ever_paid_clients"))
    )
    calendar = build_daily_calendar(paid, day_of("started_at"))
    return daily_running_totals(union_by_name(deltas, new_paid_clients), calendar)


def free_to_paid_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute conversion rate and time to convert for clients who start free, by cohort month."""
    first_starts = (
        _valid_subscriptions(Tables(spark, source))
        .groupBy("client_id")
        .agg(
            F.min(when(~is_paid(), col("started_at"))).alias("free_at"),
            F.min(when(is_paid(), col("started_at"))).alias("paid_at"),
        )
    )
    micros_to_convert = micros_between("free_at", "paid_at")
    return (
        first_starts.where(
            col("free_at").isNotNull() & ~is_true(micros_to_convert <= 0)
        )
        .groupBy(month_start("free_at").alias("cohort_month"))
        .agg(
            count("*").alias("clients"),
            count(micros_to_convert).alias("converted"),
            count_if(micros_to_convert <= 30 * MICROS_PER_DAY).alias("converted_30d"),
            count_if(micros_to_convert <= 90 * MICROS_PER_DAY).alias("converted_90d"),
            safe_divide(count(micros_to_convert), count("*")).alias("conversion_rate"),
            (avg(micros_to_convert) / MICROS_PER_DAY).alias("mean_days"),
        )
    )


def subscription_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Kaplan-Meier curves for paid subscriptions, stratified by ``profits_started``."""
    tables = Tables(spark, source)
    durations = cohorts.with_profits_started(paid_spells(tables), tables)
    return survival_curves(durations, "profits_started", weight=lit(1))


def paid_spells(tables: Tables) -> DataFrame:
    """Return each distinct paid subscription's duration in whole ``days`` and ``has_ended`` flag.

    Ongoing subscriptions are right-censored at the latest timestamp in the subscription table.
    """
    censor_time = scalar_aggregate(
        tables["plan_subscription"], F.max(greatest("started_at", "ended_at"))
    )
    duration_micros = micros_between("started_at", coalesce("ended_at", censor_time))
    return (
        _valid_subscriptions(tables)
        .where(is_paid() & ~is_true(col("ended_at") < col("started_at")))
        .distinct()
        .select(
            "client_id",
            floor_div(duration_micros, MICROS_PER_DAY).cast("int").alias("days"),
            col("ended_at").isNotNull().alias("has_ended"),
        )
    )


def survival_curves(durations: DataFrame, by: Keys, weight: Column) -> DataFrame:
    """Compute the Kaplan-Meier estimate per group. Windows run over one row per ``days`` value."""
    keys = normalize_keys(by)
    at_risk_window = Window.partitionBy(*keys).orderBy(desc("days"))
    return (
        durations.groupBy(*keys, "days")
        .agg(
            F.sum(weight * indicator("has_ended")).alias("ended"),
            F.sum(weight * indicator(~col("has_ended"))).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(col("ended") + col("censored")).over(at_risk_window)
        )
        .withColumn(
            "survival",
            product(1 - safe_divide("ended", "at_risk")).over(so_far("days", keys)),
        )
        .select(*keys, "days", "at_risk", "ended", "censored", "survival")
    )


def plan_mix_projection(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Project current clients across plan states with a Markov chain fitted to monthly history."""
    intervals = _state_intervals(_valid_subscriptions(Tables(spark, source)))
    markov_chain = intervals.agg(
        array(*[_count_current_clients(state) for state in PLAN_STATES]).alias("now"),
        array(*[_transition_probabilities(state) for state in PLAN_STATES]).alias(
            "shares_into"
        ),
    )

    def advance_one_month(state_counts: Column, _: Column) -> Column:
        def compute_inflow(probabilities: Column) -> Column:
            return sum(
                state_counts[origin] * probabilities[origin]
                for origin in range(len(PLAN_STATES))
            )

        return transform("shares_into", compute_inflow)

    projected_counts = aggregate(
        array_repeat(lit(0), col("months_ahead")), "now", advance_one_month
    )
    by_state = explode(map_from_arrays(lit(list(PLAN_STATES)), projected_counts))
    return markov_chain.withColumn(
        "months_ahead", explode(lit(list(range(months + 1))))
    ).select("months_ahead", by_state.alias("state", "clients"))


def _valid_subscriptions(tables: Tables) -> DataFrame:
    """Return subscriptions with a non-null client ID, plan ID and start time."""
    subscriptions = cohorts.drop_null_clients(tables["plan_subscription"])
    return subscriptions.where(
        col("plan_id").isNotNull() & col("started_at").isNotNull()
    )


def _state_intervals(subscriptions: DataFrame) -> DataFrame:
    """Split each client's history into intervals of constant ``state``, sampled at month starts.

    ``repeats`` counts self-transitions within an interval; ``next_state`` is null on the last one.
    """
    last_month = scalar_aggregate(subscriptions, month_index(F.max("started_at")))
    start_month = ceil_to_month_index("started_at")
    end_month = ceil_to_month_index("ended_at")
    # A subscription that spans no month start must still begin its client's observation period.
    zero_deltas = subscriptions.withColumns({"month": start_month, "step": lit(0)})
    paid_delta = col("step") * indicator(is_paid())
    cumulative_window = so_far("month", by="client_id")
    state = (
        when(F.sum("paid_step").over(cumulative_window) > 0, "paid")
        .when(F.sum("step").over(cumulative_window) > 0, "free")
        .otherwise("lapsed")
    )
    client_window = Window.partitionBy("client_id").orderBy("month")
    next_month = coalesce(lead("month").over(client_window), col("last_month") + 1)
    return (
        intervals_to_deltas(subscriptions, "month", start_month, end_month)
        .unionByName(zero_deltas)
        .groupBy("client_id", "month")
        .agg(F.sum(paid_delta).alias("paid_step"), F.sum("step").alias("step"))
        .withColumn("last_month", last_month)
        .where(col("month") <= col("last_month"))
        .withColumn("state", state)
        .select(
            "state",
            (next_month - col("month") - 1).alias("repeats"),
            lead("state").over(client_window).alias("next_state"),
        )
    )


def _count_current_clients(state: str) -> Column:
    return count_if((col("state") == state) & col("next_state").isNull()).cast("double")


def _transition_probabilities(target: str) -> Column:
    """Build an aggregate expression for each state's probability of transitioning to ``target``."""
    probabilities = []
    for origin in PLAN_STATES:
        is_self_transition = int(origin == target)
        from_origin = indicator(col("state") == origin)
        to_target = col("repeats") * is_self_transition + indicator(
            col("next_state") == target
        )
        to_any = col("repeats") + indicator(col("next_state").isNotNull())
        observed_rate = safe_divide(
            F.sum(from_origin * to_target), F.sum(from_origin * to_any)
        )
        probabilities.append(coalesce(observed_rate, lit(float(is_self_transition))))
    return array(*probabilities)
