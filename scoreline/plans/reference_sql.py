"""Reference SQL (DuckDB dialect) stating what several named queries return.

The statements run over the raw tables registered as views under their own
names (``game_log_lines``, ``game_messages``, ``corpus_lines``). They are written
independently of the Spark operators, as straightforward single-machine SQL, and
the tests compare each Spark query with its statement on small tables.
"""

from __future__ import annotations

# Quoted text in RE2 syntax (inner quotes doubled), and one CSV field: quoted text with
# its closing quote and what follows it, plain, or empty.
_Q = r'"[^"]*(?:""[^"]*)*'
_F = rf'(?:{_Q}"(?:[^",][^,]*)?|[^,"][^,]*|)'
# A line of at least four CSV fields, capturing the first four. The fourth is the fifth
# group when its quoted text does not end before the line does.
_LINE4 = rf"(?s)^({_F}),({_F}),({_F}),(?:({_F})(?:,.*)?|({_Q}))$"
# A strict integer with optional spaces, tabs or CR around it.
_INT = r"^[ \t\r]*([+-]?[0-9]+)[ \t\r]*$"
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def _unquote(col: str) -> str:
    return (
        f"CASE WHEN {col} LIKE '\"%' THEN replace(substr(regexp_extract({col}, '^{_Q}'), 2), '\"\"', '\"') "
        f"|| regexp_extract({col}, '(?s)^{_Q}\"([^\"].*)$', 1) ELSE {col} END"
    )


def _parse_ctes(source: str, keep: str, text: str, prefix: str) -> str:
    """CTEs ``{prefix}_all`` (every row, with ``ok``) and ``{prefix}`` (valid rows)."""
    parts = [f"regexp_extract({text}, '{_LINE4}', {i})" for i in range(1, 6)]
    parts[3:] = [f"{parts[3]} || {parts[4]}"]
    groups = ",\n    ".join(f"{part} AS __f{i}" for i, part in enumerate(parts, 1))
    return f"""{prefix}_split AS (
  SELECT {keep}, {text} AS __text,
    {groups}
  FROM {source}
),
{prefix}_unq AS (
  SELECT {keep}, __text,
    {_unquote('__f1')} AS __u1, {_unquote('__f2')} AS __u2,
    {_unquote('__f3')} AS __u3, {_unquote('__f4')} AS __u4
  FROM {prefix}_split
),
{prefix}_num AS (
  SELECT {keep}, __text, __u1, __u2,
    TRY_CAST(regexp_extract(__u3, '{_INT}', 1) AS BIGINT) AS __score,
    TRY_CAST(regexp_extract(__u4, '{_INT}', 1) AS BIGINT) AS __ms
  FROM {prefix}_unq
),
{prefix}_all AS (
  SELECT {keep}, __text,
    COALESCE(__u1, '') AS "user", COALESCE(__u2, '') AS team, __score AS score,
    CASE WHEN __ms BETWEEN {_MIN_MS} AND {_MAX_MS} THEN make_timestamp(__ms * 1000) END AS event_time,
    COALESCE(__score IS NOT NULL AND __ms BETWEEN {_MIN_MS} AND {_MAX_MS}, false) AS ok
  FROM {prefix}_num
),
{prefix} AS (
  SELECT * FROM {prefix}_all WHERE ok
)"""


# Parsed game log lines: CTEs ``lines_all`` and ``lines`` (line_id, file_name, user, team, score, event_time).
PARSED_LINES_CTE = _parse_ctes("game_log_lines", "line_id, file_name", "line", "lines")

# Distinct messages decoded as UTF-8, then parsed: CTEs ``msgs_all`` and ``msgs``.
PARSED_MESSAGES_CTE = (
    """distinct_msgs AS (
  SELECT message_id, any_value(publish_time) AS publish_time, any_value(data) AS data
  FROM game_messages GROUP BY message_id
),
decoded_msgs AS (
  SELECT message_id, timezone('UTC', publish_time) AS publish_time, data, TRY(decode(data)) AS line
  FROM distinct_msgs
),
"""
    + _parse_ctes("decoded_msgs", "message_id, publish_time, data, line", "line", "msgs")
)


def _window(ts: str, minutes: int) -> str:
    width = minutes * 60_000_000
    return f"make_timestamp(epoch_us({ts}) - (((epoch_us({ts}) % {width}) + {width}) % {width}))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


PARSE_GAME_LINES_SQL = _with(PARSED_LINES_CTE) + """
SELECT line_id, "user", team, score, event_time FROM lines"""

GAME_LINE_REJECTS_SQL = _with(PARSED_LINES_CTE) + """
SELECT line_id, file_name, __text AS line FROM lines_all WHERE NOT ok"""

DECODE_GAME_MESSAGES_SQL = """
SELECT message_id, timezone('UTC', publish_time) AS publish_time, TRY(decode(data)) AS line
FROM game_messages"""

PARSE_GAME_MESSAGES_SQL = _with(PARSED_MESSAGES_CTE) + """
SELECT message_id, publish_time, "user", team, score, event_time FROM msgs"""

GAME_MESSAGE_REJECTS_SQL = _with(PARSED_MESSAGES_CTE) + """
SELECT message_id, publish_time, data,
  CASE WHEN line IS NULL THEN 'not_utf8' ELSE 'bad_line' END AS reason
FROM msgs_all WHERE NOT ok"""

DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT message_id, timezone('UTC', any_value(publish_time)) AS publish_time, any_value(data) AS data
FROM game_messages GROUP BY message_id"""

REJECT_COUNTS_SQL = _with(PARSED_LINES_CTE, PARSED_MESSAGES_CTE) + """
SELECT 'game_log_lines' AS source, count(*) AS inputs, count(*) FILTER (WHERE ok) AS valid,
  count(*) FILTER (WHERE NOT ok) AS rejected FROM lines_all
UNION ALL
SELECT 'game_messages', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM msgs_all"""

REJECT_COUNTS_PER_FILE_SQL = _with(PARSED_LINES_CTE) + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid,
  count(*) FILTER (WHERE NOT ok) AS rejected
FROM lines_all GROUP BY file_name"""

TIME_RANGE_FILTER_SQL = _with(PARSED_LINES_CTE) + """
SELECT line_id, "user", team, score, event_time FROM lines
WHERE event_time > TIMESTAMP '2026-03-05 06:00:00' AND event_time < TIMESTAMP '2026-03-09 18:30:00'"""

TEAM_TOTALS_SQL = _with(PARSED_LINES_CTE) + """
SELECT team, sum(score)::BIGINT AS total_score FROM lines GROUP BY team"""


def _team_window_sql(cte: str, rel: str, minutes: int, where: str = "") -> str:
    return _with(cte) + f"""
SELECT team, {_window('event_time', minutes)} AS window_start, sum(score)::BIGINT AS total_score
FROM {rel} {where} GROUP BY ALL"""


TEAM_TOTALS_HOURLY_SQL = _team_window_sql(PARSED_LINES_CTE, "lines", 60)
TEAM_TOTALS_DAILY_SQL = _team_window_sql(PARSED_LINES_CTE, "lines", 1440)
TEAM_TOTALS_10MIN_SQL = _team_window_sql(PARSED_LINES_CTE, "lines", 10)
TEAM_TOTALS_IN_RANGE_SQL = _team_window_sql(
    PARSED_LINES_CTE, "lines", 60,
    "WHERE event_time > TIMESTAMP '2026-03-05 06:00:00' AND event_time < TIMESTAMP '2026-03-09 18:30:00'",
)
TEAM_TOTALS_HOURLY_FROM_MESSAGES_SQL = _team_window_sql(PARSED_MESSAGES_CTE, "msgs", 60)

USER_TOTALS_HOURLY_SQL = _with(PARSED_LINES_CTE) + f"""
SELECT "user", {_window('event_time', 60)} AS window_start, sum(score)::BIGINT AS total_score
FROM lines GROUP BY ALL"""

USER_TOTALS_SQL = _with(PARSED_LINES_CTE) + """
SELECT "user", sum(score)::BIGINT AS total_score FROM lines GROUP BY "user" """

USER_TOTALS_FROM_MESSAGES_SQL = _with(PARSED_MESSAGES_CTE) + """
SELECT "user", sum(score)::BIGINT AS total_score FROM msgs GROUP BY "user" """

USER_REPORT_LINES_SQL = _with(PARSED_LINES_CTE) + """
SELECT "user", 'user: ' || "user" || ', total_score: ' || CAST(sum(score)::BIGINT AS VARCHAR) AS line
FROM lines GROUP BY "user" """


def _user_window_totals(rel: str, minutes: int | None) -> str:
    if minutes is None:
        return f'SELECT 0 AS ws, "user", sum(score) AS total FROM {rel} GROUP BY "user"'
    return f'SELECT {_window("event_time", minutes)} AS ws, "user", sum(score) AS total FROM {rel} GROUP BY ALL'


def _spam_ctes(rel: str, minutes: int | None) -> str:
    return f"""ut AS ({_user_window_totals(rel, minutes)}),
wstat AS (SELECT ws, count(*) AS n, sum(total) AS s FROM ut GROUP BY ws),
spam AS (SELECT ut.ws, ut."user", ut.total FROM ut JOIN wstat USING (ws) WHERE 2 * n * total > 5 * s)"""


WINDOW_MEAN_USER_TOTAL_SQL = _with(PARSED_LINES_CTE, _spam_ctes("lines", 60)) + """
SELECT ws AS window_start, n AS users, s::DOUBLE / n AS mean_user_total FROM wstat"""

SPAM_USERS_UNWINDOWED_SQL = _with(PARSED_LINES_CTE, _spam_ctes("lines", None)) + """
SELECT "user", total::BIGINT AS total_score FROM spam"""

SPAM_USERS_HOURLY_SQL = _with(PARSED_LINES_CTE, _spam_ctes("lines", 60)) + """
SELECT ws AS window_start, "user", total::BIGINT AS total_score FROM spam"""

SPAM_USERS_DAILY_SQL = _with(PARSED_LINES_CTE, _spam_ctes("lines", 1440)) + """
SELECT ws AS window_start, "user", total::BIGINT AS total_score FROM spam"""

SPAM_LOOKUP_PER_WINDOW_SQL = _with(PARSED_LINES_CTE, _spam_ctes("lines", 60)) + """
SELECT w.ws AS window_start,
  COALESCE(m.spammers, MAP {}::MAP(VARCHAR, BIGINT)) AS spammers
FROM wstat w LEFT JOIN (
  SELECT ws, map_from_entries(list(struct_pack(k := "user", v := total::BIGINT))) AS spammers
  FROM spam GROUP BY ws
) m USING (ws)"""

EVENTS_WITHOUT_SPAMMERS_SQL = _with(PARSED_LINES_CTE, _spam_ctes("lines", 60)) + f"""
SELECT line_id, {_window('event_time', 60)} AS window_start, "user", team, score, event_time
FROM lines l
WHERE NOT EXISTS (
  SELECT 1 FROM spam s WHERE s.ws = {_window('l.event_time', 60)} AND s."user" = l."user")"""


def _without_spam_sql(cte: str, rel: str, minutes: int) -> str:
    return _with(cte, _spam_ctes(rel, minutes)) + f"""
SELECT team, {_window('event_time', minutes)} AS window_start, sum(score)::BIGINT AS total_score
FROM {rel} l
WHERE NOT EXISTS (
  SELECT 1 FROM spam s WHERE s.ws = {_window('l.event_time', minutes)} AND s."user" = l."user")
GROUP BY ALL"""


TEAM_SCORES_WITHOUT_SPAMMERS_SQL = _without_spam_sql(PARSED_LINES_CTE, "lines", 60)
TEAM_SCORES_WITHOUT_SPAMMERS_DAILY_SQL = _without_spam_sql(PARSED_LINES_CTE, "lines", 1440)
TEAM_SCORES_WITHOUT_SPAMMERS_FROM_MESSAGES_SQL = _without_spam_sql(PARSED_MESSAGES_CTE, "msgs", 60)


def _sessions_cte(rel: str) -> str:
    return f"""pts AS (SELECT "user", epoch_us(event_time) AS us FROM {rel}),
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
  SELECT "user", min(us) AS first_us, max(us) AS last_us, count(*) AS events FROM ids GROUP BY "user", sid
)"""


USER_SESSIONS_SQL = _with(PARSED_LINES_CTE, _sessions_cte("lines")) + """
SELECT "user", make_timestamp(first_us) AS session_start, make_timestamp(last_us + 300000000) AS session_end,
  (last_us + 300000000 - first_us) // 1000000 AS duration_s, events
FROM sess"""


def _mean_session_sql(cte: str, rel: str) -> str:
    width = 30 * 60_000_000
    return _with(cte, _sessions_cte(rel)) + f"""
SELECT make_timestamp((last_us + 300000000 - 1) - ((((last_us + 300000000 - 1) % {width}) + {width}) % {width})) AS window_start,
  count(*) AS sessions, avg((last_us + 300000000 - first_us) // 1000000) AS mean_duration
FROM sess GROUP BY 1"""


MEAN_SESSION_LENGTH_SQL = _mean_session_sql(PARSED_LINES_CTE, "lines")
MEAN_SESSION_LENGTH_FROM_MESSAGES_SQL = _mean_session_sql(PARSED_MESSAGES_CTE, "msgs")

USER_RUNNING_TOTALS_SQL = _with(PARSED_MESSAGES_CTE) + """
SELECT "user", event_count, total_score FROM (
  SELECT "user",
    row_number() OVER w AS event_count,
    (sum(score) OVER (w ROWS UNBOUNDED PRECEDING))::BIGINT AS total_score
  FROM msgs WINDOW w AS (PARTITION BY "user" ORDER BY publish_time, message_id)
) WHERE event_count % 10 = 0"""

EVENT_LATENESS_BY_HOUR_SQL = _with(PARSED_MESSAGES_CTE) + f"""
SELECT window_start, count(*) AS events,
  floor(max(epoch_us(publish_time) - epoch_us(event_time)) / 1000000)::BIGINT AS max_delay_s,
  count(*) FILTER (WHERE epoch_us(publish_time) >= epoch_us(window_start) + 3720000000) AS late_2m,
  count(*) FILTER (WHERE epoch_us(publish_time) >= epoch_us(window_start) + 10920000000) AS late_122m
FROM (SELECT *, {_window('event_time', 60)} AS window_start FROM msgs) GROUP BY window_start"""

DROPPED_LATE_EVENTS_SQL = _with(PARSED_MESSAGES_CTE) + f"""
SELECT window_start, count(*) AS dropped, sum(score)::BIGINT AS dropped_score
FROM (SELECT *, {_window('event_time', 60)} AS window_start FROM msgs)
WHERE epoch_us(publish_time) >= epoch_us(window_start) + 3720000000
GROUP BY window_start"""

TEAM_REPORT_LINES_SQL = _with(PARSED_LINES_CTE) + f"""
SELECT team, window_start,
  'team: ' || team || ', total_score: ' || CAST(total_score AS VARCHAR)
  || ', window_start: ' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || '.000'
  || ', processing_time: 2026-04-01 00:00:00.000' AS line
FROM (SELECT team, {_window('event_time', 60)} AS window_start, sum(score)::BIGINT AS total_score
      FROM lines GROUP BY ALL)"""

GAME_LOG_INGEST_SQL = _with(PARSED_LINES_CTE) + """
SELECT line_id, file_name, "user", team, score, event_time FROM lines"""

SHARDED_TEXT_EXPORT_SQL = _with(PARSED_LINES_CTE) + """
SELECT 'user: ' || "user" || ', total_score: ' || CAST(sum(score)::BIGINT AS VARCHAR) AS line
FROM lines GROUP BY "user" """

SESSION_REPORT_LINES_SQL = (
    "SELECT window_start, 'mean_duration: ' || CAST(mean_duration AS VARCHAR) AS line FROM (\n"
    + MEAN_SESSION_LENGTH_SQL
    + "\n)"
)

TEAM_SCORES_BY_DAILY_LOAD_SQL = f"""WITH {PARSED_LINES_CTE},
sums AS (
  SELECT team, {_window('event_time', 60)} AS window_start, regexp_extract(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS load, sum(score) AS score
  FROM lines GROUP BY ALL
)
SELECT team, window_start, arg_min(score, load)::BIGINT AS first_score, sum(score)::BIGINT AS total_score, count(*) AS loads, max(load) AS last_load
FROM sums GROUP BY team, window_start"""

_DAYS = """days AS (SELECT DISTINCT "user", event_time::DATE AS day FROM lines),
firsts AS (SELECT "user", min(day) AS first_day FROM days GROUP BY "user")"""

PLAYER_PROFILES_SQL = _with(PARSED_LINES_CTE, f"sessions AS ({USER_SESSIONS_SQL})", f"spam AS ({SPAM_USERS_HOURLY_SQL})") + """
, main AS (SELECT "user", team, row_number() OVER (PARTITION BY "user" ORDER BY count(*) DESC, encode(team)) AS place FROM lines GROUP BY "user", team)
SELECT "user", count(*) AS events, sum(score)::BIGINT AS total_score, min(event_time) AS first_event, max(event_time) AS last_event,
  count(DISTINCT event_time::DATE) AS active_days, count(DISTINCT team) AS teams,
  (SELECT team FROM main m WHERE m."user" = l."user" AND place = 1) AS main_team,
  (SELECT count(*) FROM sessions s WHERE s."user" = l."user") AS sessions,
  (SELECT sum(duration_s)::BIGINT FROM sessions s WHERE s."user" = l."user") AS play_s,
  (SELECT count(*) FROM spam s WHERE s."user" = l."user") AS spam_hours
FROM lines l GROUP BY l."user" """

PLAYER_RETENTION_DAILY_SQL = _with(PARSED_LINES_CTE, _DAYS) + """
SELECT first_day AS cohort_day, (day - first_day)::INTEGER AS day_number, count(*) AS players,
  (SELECT count(*) FROM firsts f WHERE f.first_day = firsts.first_day) AS cohort_size,
  count(*) / (SELECT count(*) FROM firsts f WHERE f.first_day = firsts.first_day) AS retention
FROM days JOIN firsts USING ("user") GROUP BY first_day, day"""

ACTIVE_PLAYERS_SQL = _with(PARSED_LINES_CTE, _DAYS, "dates AS (SELECT DISTINCT day AS date FROM days)") + """
SELECT date AS day, count(DISTINCT "user") FILTER (day = date) AS players, count(DISTINCT "user") FILTER (day > date - 7) AS players_7d,
  count(DISTINCT "user") AS players_28d, (SELECT count(*) FROM firsts WHERE first_day = date) AS new_players
FROM dates JOIN days ON day <= date AND day > date - 28 GROUP BY date"""

TEAM_LEAGUE_TABLE_SQL = f"""WITH placed AS (
  SELECT window_start::DATE AS day, team, total_score, rank() OVER (PARTITION BY window_start ORDER BY total_score DESC) AS place
  FROM ({TEAM_SCORES_WITHOUT_SPAMMERS_DAILY_SQL})
)
SELECT p.day, p.team, p.total_score, p.place, b.place - p.place AS climbed
FROM placed p LEFT JOIN placed b ON b.team = p.team AND b.day = p.day - 1"""

SESSION_LENGTH_BY_TEAM_SQL = _with(PARSED_LINES_CTE, f"sessions AS ({USER_SESSIONS_SQL})") + f""",
played AS (
  SELECT DISTINCT s.*, l.team FROM sessions s JOIN lines l
    ON l."user" = s."user" AND l.event_time >= session_start AND l.event_time < session_end
)
SELECT {_window("(session_end - INTERVAL 1 MICROSECOND)", 60)} AS window_start, team, count(*) AS sessions, avg(duration_s) AS mean_duration
FROM played GROUP BY ALL"""

PLAYER_TEAM_HISTORY_SQL = _with(PARSED_LINES_CTE, """marks AS (
  SELECT *, (lag(team) OVER w IS DISTINCT FROM team)::INTEGER AS starts FROM lines WINDOW w AS (PARTITION BY "user" ORDER BY event_time, line_id)
)""", """runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY "user" ORDER BY event_time, line_id ROWS UNBOUNDED PRECEDING)::BIGINT AS stint FROM marks
)""") + """
SELECT "user", stint, any_value(team) AS team, min(event_time) AS valid_from,
  lead(min(event_time)) OVER (PARTITION BY "user" ORDER BY stint) AS valid_to, count(*) AS events, sum(score)::BIGINT AS total_score
FROM runs GROUP BY "user", stint"""
