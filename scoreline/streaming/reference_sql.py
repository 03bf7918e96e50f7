"""Reference SQL (DuckDB dialect) for the results of the streaming jobs.

Broker time at an event's arrival is its publish time (messages arrive in
publish-time order), and the broker time when the input ends is the largest
publish time of all messages. With D = 2 minutes of allowed disorder:

* a windowed event counts when published before window end + D (+ lateness);
* a window closes, and is reported, once the final broker time reaches its end + D;
* a session event counts when its event time is at least publish time − D, and a
  session (or a window of session ends) is reported once broker time − D reaches its end.
"""

from __future__ import annotations

from scoreline.plans.reference_sql import (
    PARSED_MESSAGES_CTE,
    USER_RUNNING_TOTALS_SQL,
    USER_TOTALS_FROM_MESSAGES_SQL,
    PARSE_GAME_MESSAGES_SQL,
)

_D_US = 2 * 60_000_000
_HOUR_US = 60 * 60_000_000


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BROKER = "broker AS (SELECT max(epoch_us(publish_time)) AS end_us FROM game_messages)"

_COUNTED_HOURLY = f"""counted AS (
  SELECT *, epoch_us(event_time) - (((epoch_us(event_time) % {_HOUR_US}) + {_HOUR_US}) % {_HOUR_US}) AS ws_us
  FROM msgs
),
kept AS (
  SELECT c.* FROM counted c WHERE epoch_us(c.publish_time) < c.ws_us + {_HOUR_US} + {_D_US}
    AND c.ws_us + {_HOUR_US} + {_D_US} <= (SELECT end_us FROM broker)
)"""

TEAM_TOTALS_HOURLY_STREAM_SQL = _with(PARSED_MESSAGES_CTE, _BROKER, _COUNTED_HOURLY) + """
SELECT team, make_timestamp(ws_us) AS window_start, sum(score)::BIGINT AS total_score FROM kept GROUP BY ALL"""

_SPAM = """ut AS (SELECT ws_us, "user", sum(score) AS total FROM kept GROUP BY ALL),
wstat AS (SELECT ws_us, count(*) AS n, sum(total) AS s FROM ut GROUP BY ws_us),
spam AS (SELECT ut.ws_us, ut."user", ut.total FROM ut JOIN wstat USING (ws_us) WHERE 2 * n * total > 5 * s)"""

SPAM_USERS_STREAM_SQL = _with(PARSED_MESSAGES_CTE, _BROKER, _COUNTED_HOURLY, _SPAM) + """
SELECT make_timestamp(ws_us) AS window_start, "user", total::BIGINT AS total_score FROM spam"""

TEAM_SCORES_WITHOUT_SPAMMERS_STREAM_SQL = _with(PARSED_MESSAGES_CTE, _BROKER, _COUNTED_HOURLY, _SPAM) + """
SELECT team, make_timestamp(ws_us) AS window_start, sum(score)::BIGINT AS total_score
FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM spam s WHERE s.ws_us = k.ws_us AND s."user" = k."user")
GROUP BY ALL"""


def team_leaderboard_sql(lateness_minutes: int) -> str:
    late_us = lateness_minutes * 60_000_000
    return _with(PARSED_MESSAGES_CTE, _BROKER) + f"""
, ev AS (
  SELECT team, score, publish_time, message_id,
    epoch_us(event_time) - (((epoch_us(event_time) % {_HOUR_US}) + {_HOUR_US}) % {_HOUR_US}) AS ws_us
  FROM msgs
),
cls AS (
  SELECT *, CASE WHEN epoch_us(publish_time) < ws_us + {_HOUR_US} + {_D_US} THEN 'open'
                 WHEN epoch_us(publish_time) < ws_us + {_HOUR_US} + {_D_US} + {late_us} THEN 'late' END AS kind
  FROM ev
),
opened AS (
  SELECT team, ws_us, row_number() OVER w AS rn, sum(score) OVER (w ROWS UNBOUNDED PRECEDING) AS total
  FROM cls WHERE kind = 'open'
  WINDOW w AS (PARTITION BY team, ws_us ORDER BY publish_time, message_id)
),
open_tot AS (SELECT team, ws_us, count(*) AS n_open, sum(score) AS open_total FROM cls WHERE kind = 'open' GROUP BY ALL),
lated AS (
  SELECT team, ws_us, row_number() OVER w AS rn, sum(score) OVER (w ROWS UNBOUNDED PRECEDING) AS late_total
  FROM cls WHERE kind = 'late'
  WINDOW w AS (PARTITION BY team, ws_us ORDER BY publish_time, message_id)
),
panes AS (
  SELECT team, ws_us, (rn // 10 - 1) AS pane_index, 'EARLY' AS timing, total FROM opened WHERE rn % 10 = 0
  UNION ALL
  SELECT team, ws_us, n_open // 10, 'ON_TIME', open_total FROM open_tot
  WHERE ws_us + {_HOUR_US} + {_D_US} <= (SELECT end_us FROM broker)
  UNION ALL
  SELECT l.team, l.ws_us,
    COALESCE(o.n_open // 10, 0) + CASE WHEN o.n_open > 0 THEN 1 ELSE 0 END + l.rn // 20 - 1,
    'LATE', COALESCE(o.open_total, 0) + l.late_total
  FROM lated l LEFT JOIN open_tot o USING (team, ws_us) WHERE l.rn % 20 = 0
)
SELECT team, make_timestamp(ws_us) AS window_start, pane_index::INTEGER AS pane_index, timing,
  total::BIGINT AS total_score
FROM panes"""


TEAM_LEADERBOARD_STREAM_SQL = team_leaderboard_sql(0)
TEAM_LEADERBOARD_LATE_SQL = team_leaderboard_sql(120)

_SESSIONS = f"""pts AS (
  SELECT "user", epoch_us(event_time) AS us FROM msgs
  WHERE epoch_us(event_time) >= epoch_us(publish_time) - {_D_US}
),
marks AS (
  SELECT "user", us,
    CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w >= 300000000 THEN 1 ELSE 0 END AS st
  FROM pts WINDOW w AS (PARTITION BY "user" ORDER BY us)
),
ids AS (
  SELECT "user", us, sum(st) OVER (PARTITION BY "user" ORDER BY us, st DESC ROWS UNBOUNDED PRECEDING) AS sid
  FROM marks
),
sess AS (
  SELECT "user", min(us) AS first_us, max(us) + 300000000 AS end_us, count(*) AS events
  FROM ids GROUP BY "user", sid
)"""

USER_SESSIONS_STREAM_SQL = _with(PARSED_MESSAGES_CTE, _BROKER, _SESSIONS) + f"""
SELECT "user", make_timestamp(first_us) AS session_start, make_timestamp(end_us) AS session_end,
  (end_us - first_us) // 1000000 AS duration_s, events
FROM sess WHERE end_us <= (SELECT end_us FROM broker) - {_D_US}"""

_HALF_HOUR_US = 30 * 60_000_000
MEAN_SESSION_LENGTH_STREAM_SQL = _with(PARSED_MESSAGES_CTE, _BROKER, _SESSIONS) + f"""
SELECT make_timestamp(ws_us) AS window_start, avg((end_us - first_us) // 1000000) AS mean_duration
FROM (SELECT *, (end_us - 1) - ((((end_us - 1) % {_HALF_HOUR_US}) + {_HALF_HOUR_US}) % {_HALF_HOUR_US}) AS ws_us FROM sess)
WHERE ws_us + {_HALF_HOUR_US} <= (SELECT end_us FROM broker) - {_D_US}
GROUP BY ws_us"""

USER_LEADERBOARD_STREAM_SQL = USER_RUNNING_TOTALS_SQL
USER_TOTALS_STREAM_SQL = USER_TOTALS_FROM_MESSAGES_SQL
GAME_MESSAGE_INGEST_STREAM_SQL = PARSE_GAME_MESSAGES_SQL

RAW_MESSAGE_TAP_SQL = """
SELECT message_id, timezone('UTC', publish_time) AS publish_time, data FROM ride_messages"""
