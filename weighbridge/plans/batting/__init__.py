"""Jobs for the batting dataset."""

from weighbridge.plans.batting.questions import (
    batting_career_average,
    batting_distinct_players_approx,
    batting_home_run_leaders,
    batting_max_hit_by_pitch,
    batting_season_hit_by_pitch,
    batting_stint_average,
    batting_stint_list,
    batting_sum_of_stint_averages,
    batting_twenty_twenty_seasons,
)
from weighbridge.plans.batting.sql_access import (
    answer_by_sql,
    batting_sql_table,
    batting_sql_text,
    batting_table_name,
)

__all__ = [
    "answer_by_sql",
    "batting_career_average",
    "batting_distinct_players_approx",
    "batting_home_run_leaders",
    "batting_max_hit_by_pitch",
    "batting_season_hit_by_pitch",
    "batting_sql_table",
    "batting_sql_text",
    "batting_stint_average",
    "batting_stint_list",
    "batting_sum_of_stint_averages",
    "batting_table_name",
    "batting_twenty_twenty_seasons",
]
