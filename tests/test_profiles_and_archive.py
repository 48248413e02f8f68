"""User profiles and the archive of a repeating log, over restarts."""

from __future__ import annotations

from datetime import datetime

from oracle import check
from runnel.session import scratch_path
from runnel.streaming.profiles import USER_ACTIVITY_PROFILES_SQL, profile_changes, user_activity_profiles


def test_profiles_survive_a_restart(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        work = scratch_path(spark, "profiles")
        profile_changes(spark, folder, work, 400, 100, stop_after_batches=1)
        found = user_activity_profiles(spark, folder, work_dir=work, events_per_batch=400, polls_per_batch=100)
        check(found, folder, USER_ACTIVITY_PROFILES_SQL)
