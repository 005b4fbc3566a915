"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each entry is an independent statement of what a job returns, written over
views named after the ten tables. Tests run it next to the Spark job and
compare the rows.
"""

from __future__ import annotations

from peerlab.operators import (attendance, concurrency, curriculum, ledger, outcomes, progress, repair, reports,
                               social, writes)

_O = outcomes.CHECK_OUTCOMES_SQL
_BLOCK = reports.block_sql(_O)
_PROGRESS = progress.progress_sql(_O)

REFERENCE_SQL: dict[str, str] = {
    "check_outcomes": outcomes.CHECK_OUTCOMES_SQL,
    "task_blocks": outcomes.TASK_BLOCKS_SQL,
    "campus_exits": attendance.CAMPUS_EXITS_SQL,
    "friend_edges": social.FRIEND_EDGES_SQL,
    "net_transfers": ledger.NET_TRANSFERS_SQL,
    "points_change": ledger.POINTS_CHANGE_SQL,
    "points_change_from_net": ledger.POINTS_CHANGE_FROM_NET_SQL,
    "rebuild_ledger": ledger.REBUILD_LEDGER_SQL,
    "ledger_reconciliation": ledger.LEDGER_RECONCILIATION_SQL,
    "mutual_review_pairs": ledger.MUTUAL_REVIEW_PAIRS_SQL,
    "passed_tasks_xp": reports.PASSED_TASKS_XP_SQL,
    "stayed_all_day": attendance.STAYED_ALL_DAY_SQL,
    "stayed_all_day_as_coded": attendance.STAYED_ALL_DAY_AS_CODED_SQL,
    "top_task_per_day": reports.TOP_TASK_PER_DAY_SQL,
    "block_finishers": _BLOCK["block_finishers"],
    "block_finishers_as_coded": _BLOCK["block_finishers_as_coded"],
    "recommended_reviewer": social.RECOMMENDED_REVIEWER_SQL,
    "recommended_reviewer_as_coded": social.RECOMMENDED_REVIEWER_AS_CODED_SQL,
    "block_participation": reports.BLOCK_PARTICIPATION_SQL,
    "block_participation_as_coded": reports.BLOCK_PARTICIPATION_AS_CODED_SQL,
    "birthday_checks": _BLOCK["birthday_checks"],
    "birthday_checks_as_coded": reports.BIRTHDAY_CHECKS_AS_CODED_SQL,
    "passed_two_not_third": reports.PASSED_TWO_NOT_THIRD_SQL,
    "prerequisite_depth": curriculum.PREREQUISITE_DEPTH_SQL,
    "lucky_days": _BLOCK["lucky_days"],
    "lucky_days_as_coded": reports.LUCKY_DAYS_AS_CODED_SQL,
    "top_xp_peer": reports.TOP_XP_PEER_SQL,
    "early_arrivers": attendance.EARLY_ARRIVERS_SQL,
    "early_arrivers_as_coded": attendance.EARLY_ARRIVERS_AS_CODED_SQL,
    "frequent_leavers": attendance.FREQUENT_LEAVERS_SQL,
    "frequent_leavers_as_coded": attendance.FREQUENT_LEAVERS_AS_CODED_SQL,
    "early_entry_share": attendance.EARLY_ENTRY_SHARE_SQL,
    "early_entry_share_as_coded": attendance.EARLY_ENTRY_SHARE_AS_CODED_SQL,
    "peer_progress": _PROGRESS["peer_progress"],
    "task_pass_rates": _PROGRESS["task_pass_rates"],
    "attempts_to_first_pass": _PROGRESS["attempts_to_first_pass"],
    "review_durations": progress.REVIEW_DURATIONS_SQL,
    "open_reviews": progress.OPEN_REVIEWS_SQL,
    "reviewer_workload": progress.REVIEWER_WORKLOAD_SQL,
    "xp_leaderboard": progress.XP_LEADERBOARD_SQL,
    "daily_campus_time": attendance.DAILY_CAMPUS_TIME_SQL,
    "campus_occupancy_hourly": attendance.CAMPUS_OCCUPANCY_HOURLY_SQL,
    "late_door_rows": attendance.LATE_DOOR_ROWS_SQL,
    "friend_circles": social.FRIEND_CIRCLES_SQL,
    "task_ancestors": curriculum.TASK_ANCESTORS_SQL,
    "prerequisite_cycles": curriculum.PREREQUISITE_CYCLES_SQL,
    "recommendation_popularity": social.RECOMMENDATION_POPULARITY_SQL,
    "admit_xp": writes.admit_xp_sql(_O),
    "admit_xp_as_coded": writes.admit_xp_sql(_O, as_coded=True),
    "next_available_tasks": curriculum.next_available_tasks_sql(_O),
    "xp_reconciliation": progress.xp_reconciliation_sql(_O),
    "peer_retention": progress.PEER_RETENTION_SQL,
    "curriculum_funnel": curriculum.curriculum_funnel_sql(_O),
    "overlapping_reviews": concurrency.OVERLAPPING_REVIEWS_SQL,
    "repair_references": repair.REPAIR_REFERENCES_SQL,
}
