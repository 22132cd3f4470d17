"""As-of joins: attach the first or last visit within each record's time window.

A visit is all rows of one entity at one date or timestamp, aggregated into a struct of that date
(``condition_date``), the row count (``amt_measures``) and an ``avg_<variable>`` for each
variable. These structs sort by date, so the latest visit is simply the maximum.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgraft.functions.dates import floor_divide, to_epoch_micros
from rowgraft.functions.keys import has_key
from rowgraft.functions.names import quote_identifiers, column
from rowgraft.functions.numbers import measure
from rowgraft.operators.joins import lookup_join
from rowgraft.operators.time_window import TimeWindow
from rowgraft.operators.timeline import TIME_POINT, Timeline

VISIT = "_visit"
VISIT_DATE = "condition_date"
VISIT_ROW_COUNT = "amt_measures"

_TIME_BUCKET = "_span"
# Bucket sizes in microseconds. Timestamps are matched within their second, then within their day.
_TIME_BUCKET_SIZES = (1_000_000, 86_400_000_000)
_TIMESTAMP_TYPES = ("timestamp", "timestamp_ntz")


class VisitSelector(NamedTuple):
    """Selects the last visit in a time window, or the first if ``first`` is true."""

    window: TimeWindow
    first: bool = False

    def bound(self, time_type: str) -> Column | None:
        """Return the as-of bound, or None if only the entity's first or last visit can match."""
        return (
            self.window.opens(time_type)
            if self.first
            else self.window.closes(time_type)
        )

    def extreme(self) -> Column:
        """Return the aggregate expression for the earliest or latest visit."""
        return F.min(VISIT) if self.first else F.max(VISIT)

    def best(self, candidates: Sequence[Column], time_type: str) -> Column:
        """Return the earliest or latest candidate visit that is within the time window."""
        matches = [
            F.when(
                self.window.holds(visit[VISIT_DATE].cast(time_type), time_type), visit
            )
            for visit in candidates
        ]
        if len(matches) == 1:
            return matches[0]
        return F.least(*matches) if self.first else F.greatest(*matches)


def visits_of(
    events: DataFrame, entity: Sequence[str], date: str, variables: Sequence[str]
) -> DataFrame:
    """Aggregate events into visits. String values are included only if they are plain numbers."""
    means = [F.avg(measure(events, name)).alias(f"avg_{name}") for name in variables]
    visit = F.struct(
        F.col(TIME_POINT).alias(VISIT_DATE), F.count("*").alias(VISIT_ROW_COUNT), *means
    )
    timed_events = events.withColumn(
        TIME_POINT, column(date).cast(common_time_type((events, date)))
    )
    valid_events = timed_events.filter(has_key(timed_events, [*entity, TIME_POINT]))
    return valid_events.groupBy(*quote_identifiers(entity), TIME_POINT).agg(
        visit.alias(VISIT)
    )


def visits_as_known(
    events: DataFrame,
    entity: Sequence[str],
    date: str,
    variables: Sequence[str],
    received: str,
) -> DataFrame:
    """For each entity and day on which rows arrived, return the latest visit those rows update.

    Each visit includes only the rows known by the end of that day. An as-of lookup from a record's
    date therefore returns a point-in-time baseline, unaffected by late-arriving data.
    """
    keys = quote_identifiers(entity)
    event_date = column(date).cast("date")
    available_date = F.greatest(event_date, column(received).cast("date"))
    values = [measure(events, name) for name in variables]
    daily_totals = (
        events.filter(has_key(events, [*entity, date, received]))
        .groupBy(*keys, event_date.alias(VISIT_DATE), available_date.alias(TIME_POINT))
        .agg(
            F.count("*").alias("_rows"),
            *(
                F.sum(value).alias(f"_sum_{index}")
                for index, value in enumerate(values)
            ),
            *(
                F.count(value).alias(f"_count_{index}")
                for index, value in enumerate(values)
            ),
        )
    )

    def running_sum(name: str) -> Column:
        return F.sum(name).over(
            Window.partitionBy(*keys, VISIT_DATE).orderBy(TIME_POINT)
        )

    means = [
        F.try_divide(
            running_sum(f"_sum_{index}"), running_sum(f"_count_{index}")
        ).alias(f"avg_{name}")
        for index, name in enumerate(variables)
    ]
    visit = F.struct(VISIT_DATE, running_sum("_rows").alias(VISIT_ROW_COUNT), *means)
    return (
        daily_totals.withColumn(VISIT, visit)
        .groupBy(*keys, TIME_POINT)
        .agg(F.max(VISIT).alias(VISIT))
    )


def attach_visits(
    dataset: DataFrame,
    visits: DataFrame,
    entity: Sequence[str],
    selectors: Mapping[str, VisitSelector],
    requests: DataFrame | None = None,
    *,
    whole_days: bool = False,
) -> DataFrame:
    """Add a struct column per selector, null where no visit matches. Selectors share one shuffle.

    With ``whole_days``, timestamp anchors are truncated to dates.
    """
    requests = dataset if requests is None else requests
    anchors = [
        (dataset, anchor)
        for selector in selectors.values()
        for anchor in selector.window.anchors
    ]
    time_type = (
        "date" if whole_days else common_time_type((visits, TIME_POINT), *anchors)
    )
    bounded = {
        name: selector
        for name, selector in selectors.items()
        if selector.bound(time_type) is not None
    }
    if not bounded:
        return _attach_boundary_visits(
            dataset, visits, entity, selectors, time_type, requests
        )

    visits = visits.withColumn(TIME_POINT, F.col(TIME_POINT).cast(time_type))
    bucket_aliases = {name: [] for name in selectors}
    for bucket_size in _TIME_BUCKET_SIZES if time_type in _TIMESTAMP_TYPES else ():
        for name, selector in bounded.items():
            bucket_aliases[name].append(alias := f"{name}_within_{bucket_size}")
            dataset = _attach_within_bucket(
                dataset,
                visits,
                entity,
                selector,
                alias,
                time_type,
                bucket_size,
                requests,
            )
        visits = _bucket_boundary_visits(visits, entity, time_type, bucket_size)

    timeline = Timeline(dataset, visits, entity, requests)
    window_columns, result_columns = {}, []
    for name, selector in selectors.items():
        frames = {}
        if name in bounded:
            frames[f"{name}_nearest"] = timeline.beside(
                selector.bound(time_type),
                later=selector.first,
                inclusive=selector.window.includes_bounds,
            )
        if name not in bounded or selector.window.mode == "outside":
            frames[f"{name}_extreme"] = timeline.whole()
        window_columns.update(
            {alias: selector.extreme().over(frame) for alias, frame in frames.items()}
        )
        candidates = [column(alias) for alias in (*frames, *bucket_aliases[name])]
        result_columns.append(selector.best(candidates, time_type).alias(name))
    records = timeline.records(
        timeline.rows.withColumns(window_columns), *result_columns
    )
    return records.drop(
        *(alias for aliases in bucket_aliases.values() for alias in aliases)
    )


def common_time_type(*columns: tuple[DataFrame, str]) -> str:
    """Return the SQL type for comparing the columns: ``date``, unless any is a timestamp."""
    type_names = {df.schema[name].dataType.simpleString() for df, name in columns}
    return next(
        (time_type for time_type in _TIMESTAMP_TYPES if time_type in type_names), "date"
    )


def _attach_boundary_visits(
    dataset: DataFrame,
    visits: DataFrame,
    entity: Sequence[str],
    selectors: Mapping[str, VisitSelector],
    time_type: str,
    requests: DataFrame,
) -> DataFrame:
    """Attach visits without sorting, when only an entity's first or last visit can match."""
    aggregations = [
        selector.extreme().alias(name) for name, selector in selectors.items()
    ]
    boundary_visits = visits.groupBy(quote_identifiers(entity)).agg(*aggregations)
    joined = lookup_join(dataset, boundary_visits, entity, requests=requests)
    return joined.withColumns(
        {name: selectors[name].best([column(name)], time_type) for name in selectors}
    )


def _attach_within_bucket(
    dataset: DataFrame,
    visits: DataFrame,
    entity: Sequence[str],
    selector: VisitSelector,
    alias: str,
    time_type: str,
    bucket_size: int,
    requests: DataFrame,
) -> DataFrame:
    """Attach the nearest visit within the time bucket that contains each record's bound.

    A bucket's fixed duration limits the number of visits it can hold.
    """
    bound = selector.bound(time_type)
    record_bucket = floor_divide(to_epoch_micros(bound, time_type), bucket_size)
    timeline = Timeline(
        dataset.withColumn(_TIME_BUCKET, record_bucket),
        visits.withColumn(
            _TIME_BUCKET,
            floor_divide(to_epoch_micros(F.col(TIME_POINT), time_type), bucket_size),
        ),
        [*entity, _TIME_BUCKET],
        requests.withColumn(_TIME_BUCKET, record_bucket),
    )
    frame = timeline.beside(
        bound, later=selector.first, inclusive=selector.window.includes_bounds
    )
    filled_df = timeline.rows.withColumn(alias, selector.extreme().over(frame))
    return timeline.records(filled_df, column(alias)).drop(_TIME_BUCKET)


def _bucket_boundary_visits(
    visits: DataFrame, entity: Sequence[str], time_type: str, bucket_size: int
) -> DataFrame:
    """Keep each bucket's first and last visit; only these can be nearest to a bound outside it."""
    keys = quote_identifiers(entity)
    first_and_last = F.array_distinct(F.array(F.min(VISIT), F.max(VISIT))).alias(VISIT)
    buckets = visits.groupBy(
        *keys, floor_divide(to_epoch_micros(F.col(TIME_POINT), time_type), bucket_size)
    ).agg(first_and_last)
    boundary_visits = buckets.select(*keys, F.explode(VISIT).alias(VISIT))
    return boundary_visits.withColumn(
        TIME_POINT, F.col(VISIT)[VISIT_DATE].cast(time_type)
    )
