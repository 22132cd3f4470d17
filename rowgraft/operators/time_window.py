"""Time windows that select an entity's events relative to a record's date columns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.functions.dates import shift_days
from rowgraft.functions.names import column

ANCHOR_ROLES = ("ref_date", "begin_date", "end_date")
ANCHORS_BY_MODE = {
    "any": (),
    "before": ("ref_date",),
    "after": ("ref_date",),
    "between": ("begin_date", "end_date"),
    "outside": ("begin_date", "end_date"),
}


@dataclass(frozen=True)
class TimeWindow:
    """A time window defined by a mode, anchor columns in the dataset, and a delay in days.

    Whether an event at time ``t`` matches depends on the mode:

    * ``any``: always;
    * ``before``: if ``t < ref_date + delay``;
    * ``after``: if ``t > ref_date + delay``;
    * ``between``: if ``begin_date + delay <= t <= end_date + delay``;
    * ``outside``: if ``t < begin_date`` or ``t > end_date``. This mode ignores the delay.

    The delay is truncated to whole days. If an anchor is null, no event matches.
    """

    mode: str = "any"
    ref_date: str | None = None
    begin_date: str | None = None
    end_date: str | None = None
    delay: float = 0

    def __post_init__(self):
        if self.mode not in ANCHORS_BY_MODE:
            raise ConfigurationError(
                f"Unknown mode {self.mode!r}; use one of {[*ANCHORS_BY_MODE]}"
            )
        provided_roles = tuple(role for role in ANCHOR_ROLES if getattr(self, role))
        if provided_roles != ANCHORS_BY_MODE[self.mode]:
            raise ConfigurationError(
                f"Mode {self.mode!r} takes exactly the anchors {[*ANCHORS_BY_MODE[self.mode]]}, "
                f"not {[*provided_roles]}"
            )

    @property
    def anchors(self) -> tuple[str, ...]:
        """The names of the dataset columns that anchor the window."""
        return tuple(getattr(self, role) for role in ANCHORS_BY_MODE[self.mode])

    def opens(self, time_type: str = "date") -> Column | None:
        """Return the bound after which events match, as ``time_type``, or None if unbounded."""
        if self.mode == "outside":
            return column(self.end_date).cast(time_type)
        anchor = {"after": self.ref_date, "between": self.begin_date}.get(self.mode)
        return (
            None
            if anchor is None
            else shift_days(column(anchor), self.delay, time_type)
        )

    def closes(self, time_type: str = "date") -> Column | None:
        """Return the bound before which events match, as ``time_type``, or None if unbounded."""
        if self.mode == "outside":
            return column(self.begin_date).cast(time_type)
        anchor = {"before": self.ref_date, "between": self.end_date}.get(self.mode)
        return (
            None
            if anchor is None
            else shift_days(column(anchor), self.delay, time_type)
        )

    @property
    def includes_bounds(self) -> bool:
        """Whether the window's bounds are inclusive."""
        return self.mode == "between"

    def is_anchored(self) -> Column:
        """Return a predicate that is true for records whose anchors are all non-null."""
        has_all_anchors = F.lit(True)
        for anchor in self.anchors:
            has_all_anchors &= column(anchor).isNotNull()
        return has_all_anchors

    def holds(self, event_time: Column, time_type: str = "date") -> Column:
        """Return a predicate that is true if ``event_time`` is in the current record's window."""
        start = self.opens(time_type)
        end = self.closes(time_type)
        match self.mode:
            case "before":
                return event_time < end
            case "after":
                return event_time > start
            case "between":
                return event_time.between(start, end)
            case "outside":
                return self.is_anchored() & ((event_time < end) | (event_time > start))
        return event_time.isNotNull()
