"""The daily dashboard: landing order, late rows and repeated landings (invented rows)."""

from __future__ import annotations

import datetime as dt

from mallpulse.plans import dashboard
from tests.rows import T0, action, frames

DAY = dt.timedelta(days=1)
FIRST, SECOND = T0.date(), (T0 + DAY).date()


def test_late_rows_correct_earlier_days(spark, scratch):
    later, _, _ = frames(spark, [
        action(1, "a", 1, 5, user=1, t=T0 + DAY), action(1, "a", 1, 5, user=1, t=T0 + DAY),
        action(2, "b", 1, pays="1", user=2, t=T0 + DAY)])
    dashboard.land(later, scratch)
    assert [tuple(r) for r in dashboard.read_dashboard(spark, scratch).collect()] == [(SECOND, 2, 2, 2, 2, 1, 0, 1, 1)]

    late = str((T0 + 2 * DAY).date())
    more, _, _ = frames(spark, [
        action(3, "c", 1, orders="1", user=1, t=T0, date=late),       # user 1 now came a day earlier
        action(4, "b", 1, pays="1", user=2, t=T0 + DAY, date=late)])
    expected = [(FIRST, 1, 1, 1, 1, 0, 1, 0, 0), (SECOND, 2, 1, 2, 3, 1, 0, 2, 1)]
    for landed in (more, more, later):
        dashboard.land(landed, scratch)
        assert sorted(tuple(r) for r in dashboard.read_dashboard(spark, scratch).collect()) == expected


def test_landing_nothing_changes_nothing(spark, scratch):
    rows, _, _ = frames(spark, [action(1, "a", 1)])
    dashboard.land(rows.limit(0), scratch)
    assert dashboard.read_dashboard(spark, scratch).collect() == []
    dashboard.land(rows, scratch)
    before = dashboard.read_dashboard(spark, scratch).collect()
    dashboard.land(rows.limit(0), scratch)
    assert dashboard.read_dashboard(spark, scratch).collect() == before
