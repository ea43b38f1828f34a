"""Attendance jobs against DuckDB reference SQL."""

import pytest

from quarry.plans import attendance as att
from tests.compare import assert_same

CASES = [
    (att.attendance_clean_punches, att.ATTENDANCE_CLEAN_PUNCHES_SQL),
    (att.attendance_daily_hours, att.ATTENDANCE_DAILY_HOURS_SQL),
    (att.attendance_late_arrivals, att.ATTENDANCE_LATE_ARRIVALS_SQL),
    (att.attendance_daily_gap_fill, att.ATTENDANCE_DAILY_GAP_FILL_SQL),
    (att.attendance_rolling_presence, att.ATTENDANCE_ROLLING_PRESENCE_SQL),
    (att.attendance_work_streaks, att.ATTENDANCE_WORK_STREAKS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, request, fn, sql, scale):
    root = request.getfixturevalue("sf01" if scale == "sf0.01" else "odd")
    con = request.getfixturevalue("duck_sf01" if scale == "sf0.01" else "duck_odd")
    assert_same(fn(spark, root), con, sql)


def test_double_taps_and_pairing(spark):
    # made-up punches: a double tap 30 s after an IN, an IN with no OUT, a 17 h gap
    rows = [(1, 7, "2025-01-06 08:00:00", " in", "G1", "2025-01-06 08:00:01"),
            (2, 7, "2025-01-06 08:00:30", "IN", "G1", "2025-01-06 08:00:31"),
            (2, 7, "2025-01-06 08:00:30", "IN", "G1", "2025-01-06 09:00:00"),
            (3, 7, "2025-01-06 17:00:59", "OUT ", "G2", "2025-01-06 17:01:00"),
            (4, 7, "2025-01-07 08:00:00", "IN", "G1", "2025-01-07 08:00:01"),
            (5, 7, "2025-01-08 01:00:00", "OUT", "G1", "2025-01-08 01:00:01"),
            (6, 9, "2025-01-06 08:00:00", "IN", "G1", "2025-01-06 08:00:01"),
            (7, 7, "2025-01-06 12:00:00", None, "G1", "2025-01-06 12:00:01")]
    df = spark.createDataFrame(rows, "punch_id bigint, staff_id bigint, punch_ts string, punch_type string, "
                                     "device_id string, received_at string") \
        .selectExpr("punch_id", "staff_id", "to_timestamp_ntz(punch_ts) AS punch_ts", "punch_type",
                    "device_id", "to_timestamp_ntz(received_at) AS received_at")
    staff = spark.createDataFrame([(7,)], "staff_id bigint")
    kept = att.clean_punches_df(df, staff)
    assert sorted(r.punch_id for r in kept.collect()) == [1, 3, 4, 5]
    hours = {str(r.work_date): r for r in att.daily_hours_df(kept).collect()}
    assert hours["2025-01-06"].worked_minutes == 540 and hours["2025-01-06"].unpaired_in == 0
    assert hours["2025-01-07"].worked_minutes == 0 and hours["2025-01-07"].unpaired_in == 1
