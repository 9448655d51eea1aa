"""Distinguish accidents and closures from rush-hour congestion and feed faults.

Feeds that repeat the same value for hours or report implausible speeds are flagged first. In the
remaining data, each spell (a run of 15-minute steps) in which a location is well below its typical
speed for the hour is a candidate. A logistic regression trained on the control room's incident log
classifies candidates by speed loss, duration, suddenness, provider confidence and speed loss at
neighbouring locations. Every third day is held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from jamgauge.analytics.distributions import compute_typical_speeds
from jamgauge.analytics.incident_log import BLOCKAGE_KINDS, filter_incidents
from jamgauge.analytics.quality import frozen_feeds
from jamgauge.functions import clock
from jamgauge.functions.numbers import clamp, finite_or_null
from jamgauge.models.linear import fit_logistic
from jamgauge.operators.proximity import POINT, aggregate_by_point, pairs_within
from jamgauge.operators.readings import filter_finite_speed, with_time_of_week
from jamgauge.operators.series import reduce_hot_keys, slice_hot_keys
from jamgauge.operators.skew import num_tasks_for
from jamgauge.rules import NEIGHBOUR_METRES, PLAUSIBLE_KMH, STALE_SECONDS, THRESHOLDS
from jamgauge.sources.scratch import materialize
from jamgauge.sources.table import Table

_STEP_SECONDS = 15 * clock.MINUTE
# Thresholds for a slowdown, a severe drop and a closure, as fractions of the typical speed.
_SLOW_SHARE = 0.75
_COLLAPSED_SHARE = 0.4
_CLOSED_SHARE = 0.15
_MIN_DROP_KMH = 3.0
# Minimum mean speed loss among neighbours that corroborates a location's speed drop.
_SUPPORTING_LOSS = 0.15
_HOLDOUT_DAY_MODULUS = 3
_LOSS_COLUMNS = ("loss", "off_peak_loss", "lasting_loss")
_FEATURES = (*_LOSS_COLUMNS, "suddenness", "length", "confidence", "support")
_BLOCKAGE, _FAULT = "blockage", "feed_fault"
_AVERAGED_COLUMNS = ("speed", "ratio", "confidence")


def _hour_of_week() -> Column:
    return col("hour_of_day") + 24 * col("weekend").cast("int")


def _compute_typical_speeds(readings: DataFrame, num_partitions: int) -> DataFrame:
    """Build a `usual` map per location: time of week to typical_speed and its `lowest` within 1h."""
    adjacent_hours = (
        Window.partitionBy("location", "weekend")
        .orderBy("hour_of_day")
        .rangeBetween(-1, 1)
    )
    map_entry = struct(_hour_of_week(), struct("typical_speed", "lowest"))
    return (
        compute_typical_speeds(readings, min_readings=3)
        .repartition(num_partitions, "location")
        .withColumn("lowest", F.min("typical_speed").over(adjacent_hours))
        .groupBy("location")
        .agg(map_from_entries(collect_list(map_entry)).alias("usual"))
    )


def _relative_speed_loss(baseline_speed: Column | str) -> Column:
    return clamp(1 - try_divide("speed", baseline_speed), 0.0, 1.0)


def _join_overlapping_periods(steps: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each step to the [start_ts, end_ts] periods it overlaps at the same location.

    Periods are clipped to the location's observed time range and exploded by day, so the range join
    only compares steps and periods from the same day.
    """
    bound_aggs = F.min("event_ts").alias("a"), F.max("last_ts").alias("b")
    location_bounds = steps.groupBy("location").agg(*bound_aggs)
    start = greatest("start_ts", "a")
    end = least("end_ts", "b")
    daily_periods = periods.join(location_bounds, "location").filter(start <= end)
    days = explode(clock.date_range(start, end)).alias("day")
    daily_periods = daily_periods.select(*periods.columns, days)
    overlaps = (col("last_ts") >= col("start_ts")) & (col("event_ts") <= col("end_ts"))
    steps_with_day = steps.withColumn("day", clock.to_date("event_ts"))
    return steps_with_day.join(daily_periods, ["location", "day"]).filter(overlaps)


def _period_start_markers(periods: DataFrame, name: str) -> DataFrame:
    """Return a marker row at each period's first `step`, with its last step in column `name`."""
    first_step, last_step = (
        clock.time_bucket(ts_col, _STEP_SECONDS) for ts_col in ("start_ts", "end_ts")
    )
    return periods.select("location", first_step.alias("step"), last_step.alias(name))


def _step_aggregates() -> list[Column]:
    sum_cols = [
        "n_readings",
        *_AVERAGED_COLUMNS,
        *[f"n_{name}" for name in _AVERAGED_COLUMNS],
    ]
    bound_aggs = F.min("event_ts").alias("event_ts"), F.max("last_ts").alias("last_ts")
    return [*bound_aggs, *[F.sum(name).alias(name) for name in sum_cols]]


def _preaggregate_steps(readings: DataFrame, is_plausible: Column) -> DataFrame:
    """Prepare rows for `_step_aggregates`: one per reading, with hot keys pre-aggregated."""
    metrics = {
        "speed": when(is_plausible, col("current_speed")),
        "ratio": finite_or_null("ratio"),
        "confidence": clamp(finite_or_null("confidence"), 0.0, 1.0),
    }
    rows = filter_finite_speed(readings).select(
        "location",
        clock.time_bucket("event_ts", _STEP_SECONDS).alias("step"),
        "event_ts",
        col("event_ts").alias("last_ts"),
        *[value.alias(name) for name, value in metrics.items()],
        *[
            value.isNotNull().cast("int").alias(f"n_{name}")
            for name, value in metrics.items()
        ],
        lit(1).alias("n_readings"),
    )
    return reduce_hot_keys(
        slice_hot_keys(rows, ["location"], position=lit(0)),
        lambda hot_rows: hot_rows.groupBy("location", "slice", "step").agg(
            *_step_aggregates()
        ),
    )


def _build_steps(
    readings: DataFrame, log_entries: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute mean speed and `loss` relative to typical speed per location and 15-minute step.

    A step is `stuck` if it overlaps a frozen-feed period and `near_entry` if it overlaps a logged
    incident. These periods are unioned with the readings as marker rows and all other lookups are
    keyed by location, so a single shuffle covers everything through spell ID assignment.
    """
    is_plausible = col("current_speed").between(*PLAUSIBLE_KMH)
    periods = {"stuck": frozen_feeds(readings), "near_entry": log_entries}
    rows = _preaggregate_steps(readings, is_plausible)
    for name, periods_df in periods.items():
        rows = rows.unionByName(
            _period_start_markers(periods_df, name), allowMissingColumns=True
        )
    running_window = Window.partitionBy("location").orderBy("step")
    steps = (
        rows.repartition(num_partitions, "location")
        .groupBy("location", "step")
        .agg(*_step_aggregates(), *[F.max(name).alias(name) for name in periods])
        .withColumns(
            {name: F.max(name).over(running_window) >= col("step") for name in periods}
        )
        .filter(col("n_readings").isNotNull())
        .withColumns(
            {name: try_divide(name, f"n_{name}") for name in _AVERAGED_COLUMNS}
        )
        .withColumn("confidence", coalesce("confidence", lit(1.0)))
    )
    baseline = try_element_at("usual", _hour_of_week())
    return (
        with_time_of_week(steps)
        .join(
            _compute_typical_speeds(readings.filter(is_plausible), num_partitions),
            "location",
            "left",
        )
        .withColumns({name: baseline[name] for name in ("typical_speed", "lowest")})
        .withColumn("loss", _relative_speed_loss("typical_speed"))
        .drop(
            "weekend",
            "hour_of_day",
            "usual",
            *[f"n_{name}" for name in _AVERAGED_COLUMNS],
        )
    )


def _with_spell_id(steps: DataFrame) -> DataFrame:
    """Assign each step a `state`, and a `spell` ID to each run of the same state per location."""
    speed = col("speed")
    typical_speed = col("typical_speed")
    state = (
        when(col("stuck") | speed.isNull(), "faulty")
        .when(
            (speed <= _SLOW_SHARE * typical_speed)
            & (typical_speed - speed >= _MIN_DROP_KMH),
            "drop",
        )
        .when(
            typical_speed.isNotNull() & (col("ratio") < THRESHOLDS.high_ratio),
            "usual_jam",
        )
        .otherwise("normal")
    )
    window = Window.partitionBy("location").orderBy("step")
    within_max_gap = (
        col("step") - lag("step").over(window) <= STALE_SECONDS // _STEP_SECONDS
    )
    continues_spell = within_max_gap & (lag("state").over(window) == col("state"))
    return (
        steps.withColumn("state", state)
        .withColumn("loss", when(col("state") != "faulty", col("loss")))
        .withColumn("suddenness", col("loss") - zeroifnull(lag("loss").over(window)))
        .withColumn("spell", ~continues_spell.eqNullSafe(True))
        .withColumn("spell", count_if("spell").over(window))
        .drop("stuck")
    )


def _materialize_steps(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize (node, step, loss) for all steps, and full rows for abnormal or logged steps."""
    base_cols = ["node", "step", "loss"]
    needs_details = (col("state") != "normal") | col("near_entry")
    details = when(needs_details, struct(*steps.drop(*base_cols).columns)).alias(
        "details"
    )
    stored = materialize(steps.select(*base_cols, details), "steps")
    return stored.select(*base_cols), stored.dropna(subset="details").select(
        *base_cols, "details.*"
    )


def _with_neighbour_loss(
    abnormal_steps: DataFrame, losses: DataFrame, points: DataFrame, num_partitions: int
) -> DataFrame:
    """Add `neighbour_loss`, the mean loss at other nearby locations, to each speed drop.

    Losses are aggregated by point first to avoid pairing up locations that share a point.
    """
    neighbour_pairs = pairs_within(points, points, NEIGHBOUR_METRES).select(
        "a.node", "b.node"
    )
    point_totals = (
        losses.filter(col("node").isNotNull() & col("loss").isNotNull())
        .withColumnRenamed("node", "peer")
        .repartition(num_partitions, "peer", "step")
        .groupBy("peer", "step")
        .agg(F.sum("loss").alias("losses"), count("*").alias("places"))
    )
    is_drop = col("state") == "drop"
    neighbourhood_totals = (
        abnormal_steps.filter(is_drop)
        .select("node", "step")
        .distinct()
        .join(neighbour_pairs.toDF("node", "peer"), "node")
        .join(point_totals, ["peer", "step"])
        .groupBy("node", "step")
        .agg(F.sum("losses").alias("losses"), F.sum("places").alias("places"))
    )
    neighbour_loss = when(
        is_drop, try_divide(col("losses") - col("loss"), col("places") - 1)
    )
    return abnormal_steps.join(
        neighbourhood_totals, ["node", "step"], "left"
    ).withColumn("neighbour_loss", zeroifnull(neighbour_loss))


def _aggregate_spells(abnormal_steps: DataFrame) -> DataFrame:
    n_steps = count("*")
    return abnormal_steps.groupBy("location", "spell", "state").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_readings").alias("n_readings"),
        avg("speed").alias("avg_speed"),
        avg("typical_speed").alias("typical_speed"),
        (F.min("ratio") < THRESHOLDS.high_ratio).alias("jammed"),
        F.max("loss").alias("loss"),
        zeroifnull(F.max(_relative_speed_loss("lowest"))).alias("off_peak_loss"),
        F.max("suddenness").alias("suddenness"),
        log(n_steps).alias("length"),
        ((F.sum("loss") - F.max("loss")) / greatest(n_steps - 1, lit(1))).alias(
            "lasting_loss"
        ),
        avg("confidence").alias("confidence"),
        avg("neighbour_loss").alias("support"),
    )


def _is_holdout() -> Column:
    return clock.time_bucket("start_ts", clock.DAY) % _HOLDOUT_DAY_MODULUS == 0


def _scoring_category(kind: Column) -> Column:
    """Map `kind` to a scoring category, merging accidents and closures as their speeds look alike."""
    return (
        when(kind.isin(*BLOCKAGE_KINDS), _BLOCKAGE)
        .when(kind == _FAULT, _FAULT)
        .alias("topic")
    )


def _classify_spell() -> Column:
    """Return the spell's kind; null for a slowdown that is no blockage, jam or isolated outlier."""
    is_blockage = col("probability") >= 0.5
    speed = col("avg_speed")
    typical_speed = col("typical_speed")
    is_isolated = (col("length") == 0) & (col("support") < _SUPPORTING_LOSS)
    return (
        when(col("state") == "faulty", _FAULT)
        .when(
            is_blockage,
            when(speed <= _CLOSED_SHARE * typical_speed, "closure").otherwise(
                "accident"
            ),
        )
        .when(
            (col("state") == "drop")
            & is_isolated
            & (speed <= _COLLAPSED_SHARE * typical_speed),
            _FAULT,
        )
        .when(col("jammed"), "rush_hour")
    )


def _evaluate_detections(detections: DataFrame, logged: DataFrame) -> DataFrame:
    """Compute holdout precision and recall. Only logged incidents that overlap readings count."""
    join_keys = ["location", "spell", "topic"]
    detections = detections.select(
        "location", "spell", "start_ts", _scoring_category(col("kind"))
    ).dropna()

    def compute_match_rate(
        df: DataFrame,
        reference: DataFrame,
        id_cols: list,
        count_col: str,
        rate_col: str,
    ) -> DataFrame:
        reference_keys = reference.select(*join_keys, lit(1).alias("agrees")).distinct()
        grouped = (
            df.filter(_is_holdout())
            .join(reference_keys, join_keys, "left")
            .groupBy("topic", *id_cols)
        )
        match_flags = grouped.agg(zeroifnull(F.max("agrees")).alias("agrees"))
        return match_flags.groupBy("topic").agg(
            count("*").alias(count_col), avg("agrees").alias(rate_col)
        )

    precision = compute_match_rate(
        detections, logged, ["location", "spell"], "n_detected", "precision"
    )
    recall = compute_match_rate(
        logged, detections, ["incident_id"], "n_logged", "recall"
    )
    return precision.join(recall, "topic", "full")


def detect(
    readings: DataFrame, locations: DataFrame, incidents: DataFrame, output: str
) -> DataFrame:
    """Detect abnormal spells and classify them as accident, closure, rush_hour or feed_fault.

    Speed drops also include the `probability` of a blockage and the mean speed loss at neighbouring
    locations. Writes the model `weights` and the evaluation `report` under `output`.
    """
    log_entries = filter_incidents(incidents, *BLOCKAGE_KINDS, _FAULT)
    num_partitions = num_tasks_for(readings)
    points = aggregate_by_point(locations, count("*").alias("size"))
    nodes = locations.join(points, POINT).select("location", "node")
    steps = _with_spell_id(_build_steps(readings, log_entries, num_partitions))
    losses, flagged_steps = _materialize_steps(steps.join(nodes, "location", "left"))
    logged = _join_overlapping_periods(flagged_steps.filter("near_entry"), log_entries)
    logged = logged.select(
        "location", "spell", "incident_id", "start_ts", _scoring_category(col("kind"))
    )
    logged = materialize(logged.distinct(), "logged")
    blockage_labels = (
        logged.filter(col("topic") == _BLOCKAGE)
        .drop("incident_id", "start_ts")
        .distinct()
    )
    abnormal_steps = _with_neighbour_loss(
        flagged_steps.filter("state <> 'normal'"), losses, points, num_partitions
    )
    spells = _aggregate_spells(abnormal_steps).join(
        blockage_labels, ["location", "spell"], "left"
    )
    spells = materialize(spells, "spells")
    is_drop = col("state") == "drop"

    model = fit_logistic(
        spells.filter(is_drop & ~_is_holdout()), _FEATURES, col("topic").isNotNull()
    )
    model.save(readings.sparkSession, f"{output}/weights")
    detections = spells.withColumn("probability", when(is_drop, model.probability()))
    detections = detections.withColumn("kind", _classify_spell()).filter(
        col("kind").isNotNull()
    )
    Table(readings.sparkSession, f"{output}/report").replace(
        _evaluate_detections(detections, logged)
    )
    return detections.select(
        "location",
        "start_ts",
        "last_ts",
        "kind",
        "probability",
        "n_readings",
        "avg_speed",
        "typical_speed",
        when(is_drop, col("support")).alias("neighbour_loss"),
    )
