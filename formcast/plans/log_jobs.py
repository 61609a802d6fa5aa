"""Jobs over the raw and current log: resolution, profiles, audits, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.operators import pairing, quality, summaries
from formcast.operators.current import unparseable_dates, with_alone
from formcast.operators.features import temporal_split as split_rows
from formcast.operators.features import with_new_team
from formcast.plans.common import CUTOFF, aliases, complete_attempt, current, current_path, log, new_attempt, played, table, written
from formcast.plans.sql_parts import CURRENT_CTE, date_of, hour_of, num
from formcast.sources.tables import MATCH_LOG_COLUMNS


def match_log_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log every analysis starts from: latest version per team and day.

    The current rows are the stored table for this version of the log
    (built on first use); rows whose date cannot be read are written next
    to it.
    """
    table_rows = current(spark, data_dir)
    rejected = current_path(spark, data_dir) + "_unparseable_dates"
    if not complete_attempt(spark, rejected):
        written(unparseable_dates(log(spark, data_dir)), new_attempt(rejected))
    return table_rows


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log's columns with their types, row count and column count."""
    return quality.table_profile(log(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts per column of the raw log."""
    return quality.null_profile(log(spark, data_dir))


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows per result value, largest first."""
    return summaries.result_counts(current(spark, data_dir))


def team_round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows per team, then per round: the first look at whether a delivery is complete."""
    return summaries.value_counts(current(spark, data_dir), ["team", "round"])


def team_history(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """One team's current rows in date order, ``pos`` counting from 1.

    Without ``team``, inspects the club with the shortest history (fewest
    current rows, ties by name): the usual suspect when counts look wrong.
    """
    cur = current(spark, data_dir)
    if team is not None:
        chosen = cur.where(F.col("team") == F.lit(team))
    else:
        shortest = (
            cur.groupBy("team").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy("_n", "team").limit(1).select("team")
        )
        chosen = cur.join(shortest, "team", "left_semi")
    w = Window.partitionBy("team").orderBy("date")
    return chosen.select(
        "team", "date", F.row_number().over(w).cast("bigint").alias("pos"), "opponent", "venue", "result"
    )


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current rows by team then date (a top-k, not a full sort)."""
    return current(spark, data_dir).orderBy("team", "date").limit(n).select("team", "date", "opponent", "result")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test label of every current row under both cutoff-day rules."""
    return split_rows(current(spark, data_dir), CUTOFF).select("team", "date", "side_inclusive", "side_strict")


def unparseable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose date, or whose played kick-off time, cannot be read."""
    return quality.unparseable_rows(log(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows stored more than once, identical in every column."""
    rows = log(spark, data_dir)
    # Most rows have no copy; these are not shuffled.
    shared = with_alone(rows, [F.col(c) for c in rows.columns]).where(~F.col("_alone")).drop("_alone")
    return quality.duplicate_rows(shared)


def revised_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-days scraped more than once, and whether they became played."""
    return quality.revised_rows(log(spark, data_dir))


def same_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-days recorded against more than one opponent."""
    return quality.same_day_conflicts(log(spark, data_dir))


def stat_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played rows breaking the arithmetic of football statistics, one row per broken rule."""
    return quality.stat_rule_violations(played(spark, data_dir))


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count gaps per team-season and per round against each competition's format."""
    return quality.audit_report(
        current(spark, data_dir), table(spark, data_dir, "competitions"), table(spark, data_dir, "league_rosters")
    )


def missing_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster entries with no scraped rows for their team, competition and season."""
    return quality.missing_team_seasons(table(spark, data_dir, "league_rosters"), log(spark, data_dir))


def alias_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases naming no current team, and teams never seen as an opponent."""
    return quality.alias_gaps(current(spark, data_dir), aliases(spark, data_dir))


def alias_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current team with its short spelling."""
    teams = current(spark, data_dir).select("team").distinct()
    return with_new_team(teams, aliases(spark, data_dir)).select("team", "new_team")


def mirror_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played rows whose other side is missing, ambiguous or disagrees."""
    return quality.mirror_consistency(played(spark, data_dir), aliases(spark, data_dir))


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clubs per competition and season (HyperLogLog++)."""
    return summaries.approx_distinct_teams(log(spark, data_dir))


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of shots and shot distance per competition."""
    return summaries.approx_stat_quantiles(played(spark, data_dir))


def win_rate_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win share per competition and venue (home advantage)."""
    return summaries.win_rate(played(spark, data_dir), ["comp", "venue"], F.col("result") == "W")


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played, won, drawn, lost and goals per team, competition and season."""
    return summaries.team_season_summary(played(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings of every division and season from the played rows."""
    return summaries.league_table(played(spark, data_dir), table(spark, data_dir, "league_rosters")).select(
        "comp", "season", "division", "position", "team", "played", "wins", "draws", "losses",
        "goals_for", "goals_against", "goal_difference", "points",
    )


def result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's longest winning and unbeaten runs over its whole history."""
    return summaries.result_streaks(played(spark, data_dir))


def fixtures_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match with both clubs' goals."""
    return pairing.fixtures_from_log(played(spark, data_dir), aliases(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of clubs' record against each other."""
    return pairing.head_to_head(fixtures_from_log(spark, data_dir))


# Result SQL (DuckDB, input tables as views) stating what each job returns.

MATCH_LOG_CURRENT_SQL = f"WITH {CURRENT_CTE} SELECT * FROM current_rows"

TABLE_PROFILE_SQL = """
SELECT column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
         AS data_type,
       (SELECT count(*) FROM match_log) AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'match_log') AS n_columns
FROM information_schema.columns WHERE table_name = 'match_log'
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {name} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE isnan({name}))" if kind == "double" else "CAST(0 AS BIGINT)")
    + " AS n_nan FROM match_log"
    for name, kind in MATCH_LOG_COLUMNS
)

RESULT_COUNTS_SQL = f"""
WITH {CURRENT_CTE}
SELECT result, count(*) AS count FROM current_rows WHERE result IS NOT NULL
GROUP BY result ORDER BY count DESC, result
"""

TEAM_ROUND_COUNTS_SQL = f"""
WITH {CURRENT_CTE}
SELECT 'team' AS column_name, team AS value, count(*) AS count FROM current_rows WHERE team IS NOT NULL GROUP BY team
UNION ALL
SELECT 'round', round, count(*) FROM current_rows WHERE round IS NOT NULL GROUP BY round
ORDER BY column_name DESC, count DESC, value
"""

TEAM_HISTORY_SQL = f"""
WITH {CURRENT_CTE},
shortest AS (SELECT team FROM current_rows GROUP BY team ORDER BY count(*), team LIMIT 1)
SELECT team, date, row_number() OVER (PARTITION BY team ORDER BY date) AS pos, opponent, venue, result
FROM current_rows WHERE team IN (SELECT team FROM shortest)
"""

FIRST_ROWS_SQL = f"""
WITH {CURRENT_CTE}
SELECT team, date, opponent, result FROM current_rows ORDER BY team, date LIMIT 5
"""

TEMPORAL_SPLIT_SQL = f"""
WITH {CURRENT_CTE}
SELECT team, date,
       CASE WHEN date < DATE '2022-01-01' THEN 'train' ELSE 'test' END AS side_inclusive,
       CASE WHEN date < DATE '2022-01-01' THEN 'train' WHEN date > DATE '2022-01-01' THEN 'test' ELSE 'none' END
         AS side_strict
FROM current_rows
"""

UNPARSEABLE_ROWS_SQL = f"""
SELECT team, row_label, ingested_at, date AS date_text, time,
       CASE WHEN {date_of('date')} IS NULL THEN 'date' ELSE 'time' END AS reason
FROM match_log
WHERE {date_of('date')} IS NULL OR (result IS NOT NULL AND {hour_of('time')} IS NULL)
"""

DUPLICATE_ROWS_SQL = """
SELECT team, date AS date_text, row_label, ingested_at, count(*) AS copies
FROM match_log GROUP BY ALL HAVING count(*) >= 2
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(n for n, _ in MATCH_LOG_COLUMNS))

REVISED_ROWS_SQL = f"""
WITH d AS (SELECT *, {date_of('date')} AS pdate FROM match_log)
SELECT team, pdate AS date, count(DISTINCT ingested_at) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       arg_min(result IS NULL, ingested_at) AND arg_max(result IS NOT NULL, ingested_at) AS became_played
FROM d WHERE pdate IS NOT NULL
GROUP BY team, pdate HAVING count(DISTINCT ingested_at) >= 2
"""

SAME_DAY_CONFLICTS_SQL = f"""
WITH d AS (SELECT *, {date_of('date')} AS pdate FROM match_log)
SELECT team, pdate AS date, count(DISTINCT opponent) AS n_opponents
FROM d WHERE pdate IS NOT NULL GROUP BY team, pdate HAVING count(DISTINCT opponent) >= 2
"""

_NEG = " OR ".join(f"coalesce({num(c)} < 0, false)" for c in ("gf", "ga", "sh", "sot", "fk", "pk", "pkatt", "xg", "xga"))


def _known(a: str, b: str, cond: str) -> str:
    return f"coalesce({num(a)} IS NOT NULL AND {num(b)} IS NOT NULL AND {cond}, false)"


STAT_RULE_VIOLATIONS_SQL = f"""
WITH {CURRENT_CTE}
SELECT team, date, 'sot_gt_sh' AS rule FROM played WHERE {_known('sot', 'sh', 'sot > sh')}
UNION ALL SELECT team, date, 'pk_gt_pkatt' FROM played WHERE {_known('pk', 'pkatt', 'pk > pkatt')}
UNION ALL SELECT team, date, 'pk_gt_gf' FROM played WHERE {_known('pk', 'gf', 'pk > gf')}
UNION ALL SELECT team, date, 'negative' FROM played WHERE {_NEG}
UNION ALL SELECT team, date, 'poss_range' FROM played WHERE coalesce({num('poss')} < 0 OR {num('poss')} > 100, false)
UNION ALL SELECT team, date, 'result_goals' FROM played WHERE
  (result = 'W' AND {_known('gf', 'ga', 'NOT (gf > ga)')})
  OR (result = 'D' AND {_known('gf', 'ga', 'NOT (gf = ga)')})
  OR (result = 'L' AND {_known('gf', 'ga', 'NOT (gf < ga)')})
  OR result NOT IN ('W', 'D', 'L')
"""

AUDIT_REPORT_SQL = f"""
WITH {CURRENT_CTE},
roster AS (SELECT DISTINCT comp, season, team FROM league_rosters),
obs_team AS (SELECT comp, season, team, count(*) AS observed FROM current_rows GROUP BY ALL),
teams AS (
  SELECT coalesce(o.comp, r.comp) AS comp, coalesce(o.season, r.season) AS season,
         coalesce(o.team, r.team) AS grp, coalesce(o.observed, 0) AS observed
  FROM obs_team o FULL OUTER JOIN roster r ON o.comp = r.comp AND o.season = r.season AND o.team = r.team
),
team_rows AS (
  SELECT 'team' AS kind, t.comp, t.season, t.grp, t.observed, CAST(c.rounds AS BIGINT) AS expected
  FROM teams t LEFT JOIN competitions c ON c.comp = t.comp
),
round_rows AS (
  SELECT 'round' AS kind, o.comp, o.season, o.round AS grp, o.observed,
         CASE WHEN o.comp IN (SELECT comp FROM competitions) THEN coalesce(s.n, 0) END AS expected
  FROM (SELECT comp, season, round, count(*) AS observed FROM current_rows GROUP BY ALL) o
  LEFT JOIN (SELECT comp, season, count(*) AS n FROM roster GROUP BY ALL) s
    ON s.comp = o.comp AND s.season = o.season
),
all_rows AS (SELECT * FROM team_rows UNION ALL SELECT * FROM round_rows)
SELECT kind, comp, season, grp, CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       CAST(expected - observed AS BIGINT) AS shortfall
FROM all_rows WHERE expected - observed IS DISTINCT FROM 0
"""

MISSING_TEAM_SEASONS_SQL = """
SELECT roster_id, season, comp, division, team FROM league_rosters r
WHERE NOT EXISTS (SELECT 1 FROM match_log m WHERE m.team = r.team AND m.comp = r.comp AND m.season = r.season)
"""

ALIAS_GAPS_SQL = f"""
WITH {CURRENT_CTE},
teams AS (SELECT DISTINCT team FROM current_rows)
SELECT name, 'unused_alias' AS kind FROM team_aliases WHERE name NOT IN (SELECT team FROM teams)
UNION
SELECT t.team, 'unmatched_team' FROM teams t LEFT JOIN team_aliases a ON a.name = t.team
WHERE coalesce(a.canonical, t.team) NOT IN (SELECT opponent FROM current_rows WHERE opponent IS NOT NULL)
"""

ALIAS_NAMES_SQL = f"""
WITH {CURRENT_CTE}
SELECT t.team, coalesce(a.canonical, t.team) AS new_team
FROM (SELECT DISTINCT team FROM current_rows) t LEFT JOIN team_aliases a ON a.name = t.team
"""

MIRROR_CONSISTENCY_SQL = f"""
WITH {CURRENT_CTE},
mirrors AS (
  SELECT date, opponent, count(*) AS n, any_value(gf) AS m_gf, any_value(ga) AS m_ga, any_value(result) AS m_result
  FROM played GROUP BY date, opponent
),
x AS (
  SELECT p.*, coalesce(a.canonical, p.team) AS new_team FROM played p LEFT JOIN team_aliases a ON a.name = p.team
)
SELECT team, x.date, x.opponent,
       CASE WHEN m.n IS NULL THEN 'no_mirror' WHEN m.n > 1 THEN 'ambiguous' ELSE 'mismatch' END AS status
FROM x LEFT JOIN mirrors m ON m.date = x.date AND m.opponent = x.new_team
WHERE m.n IS NULL OR m.n > 1 OR NOT (
  coalesce({num('m.m_gf')} = {num('x.ga')}, false) AND coalesce({num('m.m_ga')} = {num('x.gf')}, false)
  AND coalesce((x.result = 'W' AND m.m_result = 'L') OR (x.result = 'L' AND m.m_result = 'W')
               OR (x.result = 'D' AND m.m_result = 'D'), false))
"""

WIN_RATE_BY_VENUE_SQL = f"""
WITH {CURRENT_CTE}
SELECT comp, venue, count(*) AS matches, count(*) FILTER (WHERE result = 'W') AS wins,
       count(*) FILTER (WHERE result = 'W') / count(*) AS win_rate
FROM played GROUP BY comp, venue
"""

TEAM_SEASON_SUMMARY_SQL = f"""
WITH {CURRENT_CTE}
SELECT team, comp, season, count(*) AS played,
       count(*) FILTER (WHERE result = 'W') AS wins, count(*) FILTER (WHERE result = 'D') AS draws,
       count(*) FILTER (WHERE result = 'L') AS losses,
       coalesce(sum({num('gf')}), 0.0) AS goals_for, coalesce(sum({num('ga')}), 0.0) AS goals_against
FROM played GROUP BY team, comp, season
"""

FIXTURES_FROM_LOG_SQL = f"""
WITH {CURRENT_CTE},
rows AS (
  SELECT p.date, p.team, p.gf, p.ga, p.opponent, coalesce(a.canonical, p.team) AS own
  FROM played p LEFT JOIN team_aliases a ON a.name = p.team
  WHERE {num('p.gf')} IS NOT NULL AND {num('p.ga')} IS NOT NULL
),
sided AS (
  SELECT *, least(own, opponent) AS club_a, greatest(own, opponent) AS club_b FROM rows
)
SELECT date, club_a, club_b,
       arg_max(CASE WHEN own = club_a THEN gf ELSE ga END, (own = club_a, team)) AS goals_a,
       arg_max(CASE WHEN own = club_a THEN ga ELSE gf END, (own = club_a, team)) AS goals_b,
       CAST(count(*) AS INTEGER) AS sides
FROM sided GROUP BY date, club_a, club_b
"""

HEAD_TO_HEAD_SQL = f"""
WITH fixtures AS ({FIXTURES_FROM_LOG_SQL})
SELECT club_a, club_b, count(*) AS matches, count(*) FILTER (WHERE goals_a > goals_b) AS a_wins,
       count(*) FILTER (WHERE goals_b > goals_a) AS b_wins, count(*) FILTER (WHERE goals_a = goals_b) AS draws
FROM fixtures GROUP BY club_a, club_b
"""

LEAGUE_TABLE_SQL = f"""
WITH {CURRENT_CTE},
totals AS (
  SELECT comp, season, team, count(*) AS played,
         count(*) FILTER (WHERE result = 'W') AS wins, count(*) FILTER (WHERE result = 'D') AS draws,
         count(*) FILTER (WHERE result = 'L') AS losses,
         coalesce(sum({num('gf')}), 0.0) AS goals_for, coalesce(sum({num('ga')}), 0.0) AS goals_against
  FROM played GROUP BY comp, season, team
),
divisions AS (SELECT comp, season, team, min(division) AS division FROM league_rosters GROUP BY comp, season, team)
SELECT comp, season, division,
       CAST(row_number() OVER (PARTITION BY comp, season, division
            ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC, team) AS INTEGER)
         AS position,
       team, played, wins, draws, losses, goals_for, goals_against, goals_for - goals_against AS goal_difference,
       CAST(3 * wins + draws AS BIGINT) AS points
FROM totals LEFT JOIN divisions USING (comp, season, team)
"""

RESULT_STREAKS_SQL = f"""
WITH {CURRENT_CTE},
numbered AS (SELECT team, date, result, row_number() OVER (PARTITION BY team ORDER BY date) AS n FROM played),
wins AS (
  SELECT team, count(*) AS len FROM (
    SELECT team, n - row_number() OVER (PARTITION BY team ORDER BY date) AS island FROM numbered WHERE result = 'W'
  ) GROUP BY team, island
),
unbeaten AS (
  SELECT team, count(*) AS len FROM (
    SELECT team, n - row_number() OVER (PARTITION BY team ORDER BY date) AS island
    FROM numbered WHERE result IN ('W', 'D')
  ) GROUP BY team, island
)
SELECT t.team, coalesce((SELECT max(len) FROM wins w WHERE w.team = t.team), 0) AS longest_win_run,
       coalesce((SELECT max(len) FROM unbeaten u WHERE u.team = t.team), 0) AS longest_unbeaten_run
FROM (SELECT DISTINCT team FROM played) t
"""
