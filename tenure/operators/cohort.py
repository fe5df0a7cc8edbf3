"""Freeze entities at their N-th event, build early-signal features and a censored label.

Terms used throughout:

* **events**: one row per event with the role columns of :class:`Roles`.
* **horizon**: the latest event time in the whole table, computed before rows
  with a null entity or time are dropped. Outcomes after it cannot be seen.
* **cutoff**: the time of an entity's N-th event (events ordered by time, then
  the tie-break columns). Entities with fewer than N events are not eligible.
* **outcome window**: ``(cutoff, cutoff + W]``. An event tied with the cutoff
  does not count as a return, even if it ranks after N; one at exactly
  ``cutoff + W`` does.
* **censored**: ``cutoff + W > horizon``. Censored entities are dropped from the
  dataset, even when they already returned; equality is kept.

Plan shape. Features need only the first N events of each entity, so they are
taken with ``row_number() <= N``; Spark plans this as a partial
``WindowGroupLimit`` on each map task before the shuffle, so a very active
entity sends at most N rows per task. The label joins one cutoff row per entity
with the entity's first and last event of each time slice, which the map side
reduces before the shuffle. Listing the events of the outcome windows joins on
entity and time slice. So no task receives the whole history of one entity. The
horizon is a scalar subquery.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenure.operators.ranking import epoch_like
from tenure.functions.time import as_span, elapsed_days, plus
from tenure.operators.ranking import gap_days, order_columns


@dataclass(frozen=True)
class Roles:
    """Which columns of an event table play which part.

    ``entity`` may name several columns (for example repository and author).
    ``tiebreak`` orders events with equal times. ``success`` is a boolean
    column (null counts as false). ``success_time``, when given, is the time
    of the success; with ``success_as_of`` the success only counts when it
    happened at or before the cutoff.
    """

    entity: Sequence[str]
    ts: str
    tiebreak: Sequence[str] = field(default_factory=tuple)
    success: str = "success"
    category: str = "category"
    success_time: str | None = None

    @property
    def keys(self) -> list[str]:
        return [self.entity] if isinstance(self.entity, str) else list(self.entity)


# Generic output names; jobs rename them to their domain's names.
FEATURE_COLUMNS = ["n_obs", "frac_success", "last_category", "avg_days_between", "days_to_reach_nth"]


def horizon(events: DataFrame, roles: Roles) -> Column:
    """Latest event time over all rows, as a scalar subquery column."""
    return events.agg(F.max(roles.ts)).scalar()


def valid_events(events: DataFrame, roles: Roles) -> DataFrame:
    """Events that can be ranked: known entity and known time."""
    cond = F.col(roles.ts).isNotNull()
    for k in roles.keys:
        cond = cond & F.col(k).isNotNull()
    return events.where(cond)


def _window(roles: Roles) -> Window:
    return Window.partitionBy(*roles.keys).orderBy(*order_columns(roles.ts, roles.tiebreak))


def first_events(events: DataFrame, roles: Roles, n: int) -> DataFrame:
    """The first ``n`` events of each entity with their rank and floored gap in days.

    ``events`` must already be valid (see :func:`valid_events`).
    """
    w = _window(roles)
    top = events.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.withColumn("gap_days", gap_days(F.lag(roles.ts).over(w), F.col(roles.ts)))


def entity_features(
    events: DataFrame, roles: Roles, n: int, success_as_of: bool = False
) -> DataFrame:
    """Features of every entity with at least ``n`` events, plus its cutoff.

    Columns: entity keys, ``cutoff``, then :data:`FEATURE_COLUMNS`. No label
    and no censoring. Changing events after rank ``n`` leaves rows unchanged.
    """
    first = first_events(valid_events(events, roles), roles, n)
    success = F.coalesce(F.col(roles.success).cast("boolean"), F.lit(False))
    if success_as_of:
        if not roles.success_time:
            raise ValueError("success_as_of needs Roles.success_time")
        cutoff_w = F.max(roles.ts).over(Window.partitionBy(*roles.keys))
        success = F.coalesce(F.col(roles.success_time) <= cutoff_w, F.lit(False))
    first = first.withColumn("__success", success.cast("double"))
    category_rank = F.when(F.col(roles.category).isNotNull(), F.col("rank"))
    feats = first.groupBy(*roles.keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.max(roles.ts).alias("cutoff"),
        F.min(roles.ts).alias("__first_ts"),
        F.avg("__success").alias("frac_success"),
        F.max_by(F.col(roles.category), category_rank).alias("last_category"),
        F.avg(F.col("gap_days").cast("double")).alias("avg_days_between"),
    )
    return feats.where(F.col("n_obs") == n).select(
        *roles.keys,
        "cutoff",
        F.col("n_obs").cast("bigint").alias("n_obs"),
        "frac_success",
        "last_category",
        "avg_days_between",
        elapsed_days("__first_ts", "cutoff").alias("days_to_reach_nth"),
    )


def cutoffs(
    features: DataFrame, roles: Roles, window: timedelta | str | int, end_of_data: Column
) -> DataFrame:
    """Add ``outcome_end = cutoff + W`` and ``censored = outcome_end > horizon``."""
    span = as_span(window)
    end = plus(F.col("cutoff"), span)
    return features.withColumn("outcome_end", end).withColumn("censored", end > end_of_data)


def _slot(events: DataFrame, roles: Roles, ts: str, span: timedelta) -> Column:
    """Number of the time slice of length ``span`` that holds ``ts``."""
    micros = int(span / timedelta(microseconds=1))
    return F.floor(F.timestamp_diff("MICROSECOND", epoch_like(events, roles.ts), F.col(ts)) / F.lit(micros))


def events_in_window(
    events: DataFrame, roles: Roles, cut: DataFrame, slice_span: timedelta = timedelta(days=30)
) -> DataFrame:
    """Events with ``cutoff < ts <= outcome_end`` of the entities in ``cut``.

    Each outcome window is listed once per time slice it touches and joined on
    entity and slice, which spreads a very active entity over many tasks.
    """
    touched = F.sequence(*[_slot(events, roles, c, slice_span) for c in ("cutoff", "outcome_end")])
    windows = cut.select(*roles.keys, "cutoff", "outcome_end", F.explode(touched).alias("__slot"))
    sliced = valid_events(events, roles).withColumn("__slot", _slot(events, roles, roles.ts, slice_span))
    inside = (F.col(roles.ts) > F.col("cutoff")) & (F.col(roles.ts) <= F.col("outcome_end"))
    return sliced.join(windows, on=[*roles.keys, "__slot"], how="inner").where(inside).drop("__slot")


def active_spans(events: DataFrame, roles: Roles, window: timedelta | str | int) -> DataFrame:
    """First and last event time of each entity in each time slice as long as ``window``.

    An outcome window of that length holds an event exactly when some slice has
    a last event after the window's start and a first event up to its end: two
    events of one slice are too close to lie on both sides of the window. The
    map side reduces an entity with any number of events to a row per slice.
    """
    slot = _slot(events, roles, roles.ts, as_span(window))
    return (
        valid_events(events, roles).groupBy(*roles.keys, slot.alias("__slot"))
        .agg(F.min(roles.ts).alias("__first"), F.max(roles.ts).alias("__last")).drop("__slot")
    )


def label_entities(events: DataFrame, roles: Roles, cut: DataFrame, window: timedelta | str | int) -> DataFrame:
    """Add ``label``: 1 when the entity has an event inside its outcome window.

    Every entity in ``cut`` has events of its own (its cutoff is one of them),
    so an inner join with its active spans keeps every entity; one aggregation
    per entity then carries its columns and checks the window.
    """
    spans = active_spans(events, roles, window)
    carried = [c for c in cut.columns if c not in roles.keys]
    inside = (F.col("__last") > F.col("cutoff")) & (F.col("__first") <= F.col("outcome_end"))
    return (
        cut.join(spans, on=roles.keys, how="inner")
        .groupBy(*roles.keys)
        .agg(*[F.any_value(c).alias(c) for c in carried], F.max(inside.cast("int")).alias("label"))
    )


def build_dataset(
    events: DataFrame,
    roles: Roles,
    n: int = 3,
    window: timedelta | str | int = timedelta(days=180),
    end_of_data: Column | None = None,
    success_as_of: bool = False,
    keep_cutoff: bool = False,
) -> DataFrame:
    """One row per eligible, uncensored entity: keys, features and ``label``.

    ``end_of_data`` defaults to the horizon of ``events`` (all rows, before
    dropping null entities or times).
    """
    end = horizon(events, roles) if end_of_data is None else end_of_data
    feats = entity_features(events, roles, n, success_as_of=success_as_of)
    cut = cutoffs(feats, roles, window, end).where(~F.col("censored"))
    out = label_entities(events, roles, cut, window)
    cols = [*roles.keys, *FEATURE_COLUMNS, "label"]
    if keep_cutoff:
        cols += ["cutoff", "outcome_end"]
    return out.select(*cols)


def dataset_for_many_n(
    events: DataFrame,
    roles: Roles,
    ns: Sequence[int],
    window: timedelta | str | int = timedelta(days=180),
    end_of_data: Column | None = None,
) -> DataFrame:
    """Datasets for several freeze points at once, with an ``n`` column.

    Events are ranked once up to the largest N; each N's features then come
    from the same ranked rows.
    """
    end = horizon(events, roles) if end_of_data is None else end_of_data
    top = max(ns)
    w = _window(roles)
    ranked = (
        valid_events(events, roles)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .withColumn("gap_days", gap_days(F.lag(roles.ts).over(w), F.col(roles.ts)))
    )
    exploded = ranked.withColumn("n", F.explode(F.array(*[F.lit(int(x)) for x in ns]))).where(
        F.col("rank") <= F.col("n")
    )
    success = F.coalesce(F.col(roles.success).cast("boolean"), F.lit(False)).cast("double")
    category_rank = F.when(F.col(roles.category).isNotNull(), F.col("rank"))
    feats = (
        exploded.groupBy(*roles.keys, "n")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.max(roles.ts).alias("cutoff"),
            F.min(roles.ts).alias("__first_ts"),
            F.avg(success).alias("frac_success"),
            F.max_by(F.col(roles.category), category_rank).alias("last_category"),
            F.avg(F.col("gap_days").cast("double")).alias("avg_days_between"),
        )
        .where(F.col("n_obs") == F.col("n"))
        .withColumn("days_to_reach_nth", elapsed_days("__first_ts", "cutoff"))
        .drop("__first_ts")
    )
    cut = cutoffs(feats, roles, window, end).where(~F.col("censored"))
    spans = active_spans(events, roles, window)
    inside = (F.col("__last") > F.col("cutoff")) & (F.col("__first") <= F.col("outcome_end"))
    carried = [c for c in cut.columns if c not in (*roles.keys, "n")]
    out = (
        cut.join(spans, on=roles.keys, how="inner")
        .groupBy(*roles.keys, "n")
        .agg(*[F.any_value(c).alias(c) for c in carried], F.max(inside.cast("int")).alias("label"))
    )
    return out.select(
        F.col("n").cast("int").alias("n"), *roles.keys, "n_obs", "frac_success", "last_category",
        "avg_days_between", "days_to_reach_nth", "label",
    )
