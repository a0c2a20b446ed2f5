"""Gateway and report checks on small made-up notices."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from topup_analytics.operators import health

START = datetime(2025, 6, 1, tzinfo=UTC)


def facts(spark, rows):
    """Notices from (province, minutes after the start, ok)."""
    made = []
    for province, minutes, ok in rows:
        at = START + timedelta(minutes=minutes)
        made.append(("notice", province, f"{at:%Y%m%d}", f"{at:%H}", at, ok))
    return spark.createDataFrame(
        made, "kind string, province_code string, req_date string, req_hour string, start_ts timestamp, ok int"
    )


def notices(province, hour, good, bad):
    return [(province, hour * 60, 1)] * good + [(province, hour * 60 + 1, 0)] * bad


def test_only_more_than_the_margin_raises_an_alert(spark):
    rows = notices("exact", 0, 7, 3) + notices("exact", 23, 6, 4)  # 0.4 against 0.3
    rows += notices("above", 0, 70, 30) + notices("above", 25, 59, 41)  # over midnight
    rows += notices(None, 0, 9, 1) + notices(None, 168, 1, 1) + notices(None, 400, 0, 1)  # nothing in the last seven days
    rows += notices("late", 0, 9, 1) + notices("late", 169, 0, 5)  # one hour too old
    found = health.failure_rate_alerts(facts(spark, rows)).collect()
    assert {(r.province_code, r.req_date, r.req_hour, r.fail_count, r.trailing_fail_rate) for r in found} == {
        ("above", "20250602", "01", 41, 0.3),
        (None, "20250608", "00", 1, 0.1),
    }


def test_silences_span_slots_and_days(spark):
    day = 24 * 60
    rows = [("a", m, 1) for m in (1, 29, 59, 88, day - 5, day + 20, day + 50)]
    rows += [("a", m, 0) for m in (60, 88, 200, day - 6, day - 5, day + 20)]
    rows += [(None, 0, 1), (None, 3 * day, 1), (None, day, 0), ("b", 5, 1), ("c", 5, 0)]
    found = health.province_silence_periods(facts(spark, rows + rows[:3])).collect()

    def at(minutes):
        return (START + timedelta(minutes=minutes)).replace(tzinfo=None)

    assert {(r.province_code, r.silent_from, r.silent_until, r.failed_notices) for r in found} == {
        ("a", at(29), at(59), 0),
        ("a", at(88), at(day - 5), 3),
        ("a", at(day + 20), at(day + 50), 1),
        (None, at(0), at(3 * day), 1),
    }
