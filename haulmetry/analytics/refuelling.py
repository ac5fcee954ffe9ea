"""Split each truck's driving steps into refuel cycles.

Each cycle boundary depends on the previous one, a sequential dependency that window functions cannot
express. Within a segment, a short NumPy scan finds the boundaries. Across the segments of a skewed
truck, they are resolved by pointer doubling, so no single task processes all of that truck's rows.

Fuel is summed in fixed-point units of about 1e-12 litres. Unlike floating-point sums, these
totals do not depend on how a truck is segmented.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    least,
    lit,
    rint,
    when,
)

from haulmetry.functions.driving import TANK_LITRES
from haulmetry.operators import kernels
from haulmetry.operators.asof import asof_join
from haulmetry.operators.series import SEGMENT_COLUMN, Series
from haulmetry.operators.steps import build_step_series
from haulmetry.sources.scratch import materialize

# Tank capacity is below 2 ** _TANK_BITS units, so a double represents any amount up to a full tank exactly.
_TANK_BITS = 50
_TOTAL_TYPE = "decimal(38, 0)"


def summarise_refuel_cycles(steps: DataFrame, tank: float = TANK_LITRES) -> DataFrame:
    """Return the step count, distance and fuel consumption per truck and refuel cycle.

    The step that would empty the tank, ``empty_step_id``, ends the cycle and is excluded from its totals.
    The next step starts with a full tank.
    """
    units_per_litre = 2.0 ** (_TANK_BITS - math.frexp(tank)[1])
    capacity = lit(round(tank * units_per_litre)).cast(_TOTAL_TYPE)
    # Cap each step's consumption at tank capacity, since any larger amount ends the cycle the same way.
    step_units = (
        rint(least("step_litres", lit(tank)) * units_per_litre)
        .cast("long")
        .cast(_TOTAL_TYPE)
    )
    series = build_step_series(steps).with_running_sum(burnt=step_units)
    divmod_columns = call_function("div", "burnt", capacity).alias("tanks"), (
        col("burnt") % capacity
    ).cast("long").alias("rest")
    projected_df = series.rows.select(
        "truck_id",
        SEGMENT_COLUMN,
        "step_id",
        "step_km",
        "step_litres",
        "burnt",
        *divmod_columns,
    )
    flagged = _flag_known_empty_steps(
        series.with_rows(projected_df), capacity
    ).with_computed(
        "dry boolean, piece_no bigint", kernels.dry_steps, "tanks", "rest", "known_dry"
    )

    # A cycle can span segments, so compute its partial aggregates per segment first.
    partial_cycles_df = flagged.rows.groupBy(
        "truck_id", SEGMENT_COLUMN, "piece_no"
    ).agg(
        F.min("step_id").alias("first_step_id"),
        expr("max(step_id) FILTER (WHERE dry) AS empty_step_id"),
        expr("count_if(NOT dry) AS kept_steps"),
        expr("sum(if(dry, 0, step_km)) AS km"),
        expr("sum(if(dry, 0, step_litres)) AS litres"),
    )
    cycle_series = replace(
        series,
        rows=(
            partial_cycles_df
            if series.split is None
            else materialize(partial_cycles_df)
        ),
        order=("first_step_id",),
    )
    cycle_end_flag = col("empty_step_id").isNotNull().cast("long")
    return (
        cycle_series.with_running_sum(runs_ended=cycle_end_flag)
        .rows.groupBy(
            "truck_id", (col("runs_ended") - cycle_end_flag + 1).alias("run_no")
        )
        .agg(
            F.min("first_step_id").alias("first_step_id"),
            F.max("empty_step_id").alias("empty_step_id"),
            *(F.sum(name).alias(name) for name in ("kept_steps", "km", "litres")),
        )
    )


def _flag_known_empty_steps(series: Series, capacity: Column) -> Series:
    """Add a ``known_dry`` flag whose first true row in each segment marks that segment's first empty-tank step."""
    is_first_tank_used = col("tanks") > 0
    if series.split is None:
        return series.with_columns(known_dry=is_first_tank_used)
    first_empty_df = _find_first_empty_steps(
        series.with_rows(series.rows.filter(series.split & is_first_tank_used)),
        capacity,
    )
    # Safe to broadcast: there is at most one row per segment, and the number of segments is capped.
    joined_df = series.rows.join(
        broadcast(first_empty_df.withColumn("entry", lit(True))), "step_id", "left"
    )
    is_known_empty = when(series.split, col("entry").isNotNull()).otherwise(
        is_first_tank_used
    )
    return series.with_rows(
        joined_df.withColumn("known_dry", is_known_empty).drop("entry")
    )


def _find_first_empty_steps(skewed: Series, capacity: Column) -> DataFrame:
    """Return the ``step_id`` of the first empty-tank step in each segment of the skewed trucks.

    Each graph node is a cumulative fuel total, ``due``, at which a tank may be empty. Its edge identifies the
    first step to reach that total and points to the next such total beyond that step's segment.
    """
    next_due_df = skewed.with_computed(
        "due_tanks bigint, due_rest bigint", kernels.next_due, "tanks", "rest"
    ).rows
    candidates_df = materialize(
        next_due_df.withColumn(
            "next_due", col("due_tanks") * capacity + col("due_rest")
        )
    )
    start_nodes_df = candidates_df.select("truck_id", capacity.alias("due")).distinct()
    nodes_df = start_nodes_df.union(
        candidates_df.select("truck_id", "next_due")
    ).distinct()
    # Negate the totals so the backward as-of join (last at or below) finds the first step at or above.
    lookup_df = candidates_df.selectExpr(
        "truck_id", "-burnt AS level", "-step_id AS earliest", "step_id", "next_due"
    )
    joined_df = asof_join(
        nodes_df.withColumn("wanted", -col("due")),
        lookup_df,
        ["truck_id"],
        "wanted",
        "level",
    )
    edges_df = materialize(
        joined_df.filter("match IS NOT NULL").select(
            "truck_id", "due", "match.step_id", "match.next_due"
        )
    )

    # Pointer doubling: each iteration doubles both the hop length and the number of nodes reached.
    node_key = ["truck_id", "due"]
    reachable_df = start_nodes_df
    hops_df = edges_df.drop("step_id")
    while not hops_df.isEmpty():
        endpoints_sql = "explode(array_compact(array(due, next_due))) AS due"
        reachable_df = reachable_df.join(hops_df, node_key, "left").selectExpr(
            "truck_id", endpoints_sql
        )
        first_hop_df = hops_df.selectExpr(
            "truck_id", "due AS origin", "next_due AS due"
        )
        hops_df = materialize(
            first_hop_df.join(hops_df, node_key).selectExpr(
                "truck_id", "origin AS due", "next_due"
            )
        )
    return reachable_df.join(edges_df, node_key).select("step_id")
