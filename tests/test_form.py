"""Form at the start of an edition: what was known then, from one pass over each career."""

from __future__ import annotations

from datetime import datetime

from fairway.operators.history import form_at_start
from fairway.sources.tables import ROUND_FEED_SCHEMA


def _record(season: int, sg: str, fetched: datetime) -> tuple:
    return 14, season, 1, "Player", "T1", (None, sg, *[None] * 6), None, None, None, fetched


def test_form_counts_each_record_as_known_and_joins_no_career_with_itself(spark):
    feed = spark.createDataFrame([
        _record(2021, "1.0", datetime(2021, 5, 1)),
        # Corrected after the edition of 2022 has started.
        _record(2021, "3.0", datetime(2022, 5, 1)),
        _record(2022, "2.0", datetime(2022, 4, 20)),
        _record(2023, "0.5", datetime(2023, 4, 20)),
        _record(2024, "0.1", datetime(2024, 4, 20)),
    ], ROUND_FEED_SCHEMA)
    calendar = spark.createDataFrame([(14, y, datetime(y, 4, 10)) for y in range(2021, 2025)], "event_id bigint, season int, start_ts timestamp")
    form = form_at_start(feed, calendar)
    got = {r.season: (r.form, r.rounds_known) for r in form.collect()}
    # The edition of 2022 began 731 days before that of 2024, a day too early to count.
    assert got == {2021: (None, 0), 2022: (1.0, 1), 2023: (2.5, 2), 2024: (0.5, 1)}
    plan = form._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2, "only the calendar is joined"
