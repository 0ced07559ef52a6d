"""How settled generation of a day changes as late readings and revised reports arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.columns import H, S
from gridcast.functions.time import add_hours, hour_floor
from gridcast.functions.values import nan_to_null
from gridcast.operators.joins import broadcast_if_bounded
from gridcast.operators.reshape import parse_dispatch_date
from gridcast.operators.rollup import mapped_stations
from gridcast.sources.feeds import HOUR_COLUMNS

HORIZONS = (1, 3, 7, 30)


def _known_versions(value: Column, order: Column, arrived: str, day: Column, horizons: Sequence[int | None]) -> Column:
    """An array of the latest ``value`` that arrived within each horizon after the end of ``day``; null without any."""
    def by(horizon: int | None) -> Column:
        return order if horizon is None else F.when(F.col(arrived) < F.date_add(day, horizon + 1).cast("timestamp_ntz"), order)

    return F.array(*[F.max_by(value, by(h)) for h in horizons]).alias("known")


def settlement_convergence(
    publications: DataFrame, readings: DataFrame, metadata: DataFrame, horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Each substation's generation of a day as known some days later, beside the final figure.

    A version of a reading or report counts until its successor has arrived, so later rows never
    change the figures of an earlier horizon. ``hours`` counts the hours with a figure by then;
    without any, ``generation`` is null. The rules are those of ``rollup.settled_generation``. One
    row holds the figures of all horizons, so readings are read and shuffled once.
    """
    every = (*horizons, None)
    each = range(len(every))
    figures = lambda known, kind: [known(i).alias(f"{kind}_{i}") for i in each]
    none = lambda i: F.lit(None).cast("double")

    reading = F.struct("BidMapping", nan_to_null("actual").alias("value"))
    latest = readings.groupBy("meter_id", "ts").agg(_known_versions(reading, F.struct("received_at"), "received_at", F.to_date("ts"), every))
    # A restated reading may name another bid mapping.
    mappings = F.array_distinct("known.BidMapping")
    own = lambda i: F.when(F.col("known")[i]["BidMapping"] == F.col("BidMapping"), F.col("known")[i]["value"])
    metered = latest.select(hour_floor("ts").alias(H), "known", F.explode(mappings).alias("BidMapping")).select(
        "BidMapping", H, *figures(none, "report"), *figures(own, "metered"),
    )

    report = F.struct(*[nan_to_null(c).alias(c) for c in HOUR_COLUMNS])
    day = parse_dispatch_date(F.col("dispatch_date"))
    revised = publications.groupBy("settlement_point", "dispatch_date").agg(_known_versions(report, F.col("published_at"), "published_at", day, every))
    hours = F.array(*[F.col(f"known.{c}") for c in HOUR_COLUMNS])
    reported = revised.select(F.col("settlement_point").alias("BidMapping"), day.cast("timestamp_ntz").alias("day"), F.posexplode(hours).alias("hour", "values")).select(
        "BidMapping", add_hours("day", F.col("hour")).alias(H), *figures(lambda i: F.col("values")[i], "report"), *figures(none, "metered"),
    )

    values = reported.unionByName(metered).where(F.col("BidMapping").isNotNull() & F.col(H).isNotNull()).groupBy("BidMapping", H).agg(
        *[F.coalesce(F.max(f"report_{i}"), F.sum(f"metered_{i}")).alias(f"settled_{i}") for i in each],
    )
    hourly = values.join(broadcast_if_bounded(mapped_stations(metadata), source=metadata), "BidMapping").groupBy(H, S).agg(
        *[F.sum(f"settled_{i}").alias(f"settled_{i}") for i in each],
    )
    days = hourly.groupBy(S, F.to_date(H).alias("day")).agg(
        F.array(*[
            F.struct(F.lit(h).alias("horizon_days"), F.count(f"settled_{i}").alias("hours"), F.sum(f"settled_{i}").alias("generation"))
            for i, h in enumerate(horizons)
        ]).alias("by_then"),
        F.sum(f"settled_{each[-1]}").alias("final_generation"),
    )
    return days.where("final_generation is not null").select(S, "day", F.inline("by_then"), "final_generation")
