"""Building blocks of the result SQL that states what each job returns.

The result SQL runs on DuckDB over the input tables registered as views
under their own names; tests compare each job's result with it.  The pieces
here restate the log's rules (date and hour parsing, current rows, form) in
SQL, independently of the DataFrame code.
"""

from __future__ import annotations

from formcast.sources.tables import CURRENT_COLUMNS, FORM_STATS

STATS = FORM_STATS
ROLLED = ", ".join(f"{s}_rolling" for s in STATS)


def date_of(col: str) -> str:
    """SQL for the match-day rule: y-M-d, optionally ' HH:mm:ss', a real day."""
    return (
        f"CASE WHEN regexp_full_match({col}, "
        "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
        f"THEN CAST(try_strptime(regexp_extract({col}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), "
        "'%Y-%m-%d') AS DATE) END"
    )


def hour_of(col: str) -> str:
    """SQL for the kick-off hour rule."""
    return (
        f"CASE WHEN regexp_full_match({col}, '(?s)[0-9]+(:.+)?') "
        f"THEN TRY_CAST(regexp_extract({col}, '^([0-9]+)', 1) AS INTEGER) END"
    )


def num(col: str) -> str:
    """A double with NaN read as NULL."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


CURRENT_VALUES = ", ".join(c for c in CURRENT_COLUMNS if c not in ("team", "date"))

# Tie-break among versions with the same stamp: the greatest row, NULL lowest.
TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in CURRENT_COLUMNS if c not in ("team", "date"))

# Current rows and played rows as common table expressions.
CURRENT_CTE = f"""
parsed_log AS (
  SELECT *, {date_of('date')} AS pdate FROM match_log
),
current_rows AS (
  SELECT team, pdate AS date, {CURRENT_VALUES}
  FROM parsed_log WHERE pdate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY team, pdate ORDER BY ingested_at DESC, {TIE_BREAK}) = 1
),
played AS (SELECT * FROM current_rows WHERE result IS NOT NULL)
"""


def rolling_cte(name: str, source: str, window: int, extra: str = "") -> str:
    """``name``: ``source`` rows with each ``<stat>_rolling`` over the previous ``window`` rows."""
    cols = ",\n    ".join(
        f"CASE WHEN count({num(s)}) OVER w = {window} THEN avg({num(s)}) OVER w END AS {s}_rolling"
        for s in STATS
    )
    return f"""
{name} AS (
  SELECT team, date{extra},
    {cols}
  FROM {source}
  WINDOW w AS (PARTITION BY team ORDER BY date ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)
)"""


def complete(prefix: str = "") -> str:
    """SQL condition: every ``<stat>_rolling`` is present."""
    return " AND ".join(f"{prefix}{s}_rolling IS NOT NULL" for s in STATS)


FORM_CTE = CURRENT_CTE + "," + rolling_cte("rolled", "played", 3, ", result, opponent, comp") + f""",
form_rows AS (SELECT * FROM rolled WHERE {complete()})
"""

# Played rows with a readable hour: the feature rows before coding.
USABLE_CTE = f"""
usable AS (
  SELECT *, {hour_of('time')} AS hour, CAST(isodow(date) - 1 AS INTEGER) AS day_code,
         CAST(CASE WHEN result = 'W' THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM played
  WHERE {hour_of('time')} IS NOT NULL
)
"""

# The training dictionary: distinct venue/opponent values of usable rows before 2022.
DICTIONARY_CTE = """
train_values AS (
  SELECT 'venue' AS column_name, venue AS value FROM usable WHERE date < DATE '2022-01-01' AND venue IS NOT NULL
  UNION
  SELECT 'opponent', opponent FROM usable WHERE date < DATE '2022-01-01' AND opponent IS NOT NULL
),
dictionary AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM train_values
)
"""

RULE_PREDICTIONS_CTE = FORM_CTE + """,
rule_preds AS (
  SELECT team, date, opponent,
         CAST(CASE WHEN result = 'W' THEN 1 ELSE 0 END AS INTEGER) AS actual,
         CAST(CASE WHEN gf_rolling > ga_rolling THEN 1 ELSE 0 END AS INTEGER) AS predicted
  FROM form_rows WHERE date >= DATE '2022-01-01'
),
rule_pairs AS (
  SELECT x.date, x.team AS team_x, y.team AS team_y, x.actual AS actual_x,
         x.predicted AS predicted_x, y.predicted AS predicted_y
  FROM rule_preds x
  LEFT JOIN team_aliases a ON a.name = x.team
  JOIN rule_preds y ON y.date = x.date AND y.opponent = coalesce(a.canonical, x.team)
)
"""

# CSV upload lines: fields split and unquoted, bound to the file's header by name.
UPLOAD_COLUMNS = [
    ("row_label", "BIGINT"), ("team", "VARCHAR"), ("time", "VARCHAR"), ("comp", "VARCHAR"),
    ("round", "VARCHAR"), ("venue", "VARCHAR"), ("result", "VARCHAR"), ("gf", "DOUBLE"),
    ("ga", "DOUBLE"), ("opponent", "VARCHAR"), ("attendance", "DOUBLE"), ("notes", "VARCHAR"),
    ("sh", "DOUBLE"), ("sot", "DOUBLE"), ("dist", "DOUBLE"), ("fk", "DOUBLE"), ("pk", "DOUBLE"),
    ("pkatt", "DOUBLE"), ("xg", "DOUBLE"), ("xga", "DOUBLE"), ("poss", "DOUBLE"),
    ("formation", "VARCHAR"), ("match_report", "VARCHAR"), ("season", "INTEGER"), ("date", "VARCHAR"),
]

_FIELDS = "regexp_extract_all(',' || line, ',( *\"(?:[^\"]|\"\")*(?:\"|$)[^,]*|[^,]*)', 1)"


def _upload_value(name: str) -> str:
    return f"CASE WHEN list_position(names, '{name}') > 0 THEN vals[list_position(names, '{name}')] END"


def _upload_cast(name: str, kind: str) -> str:
    v = _upload_value(name)
    if kind == "VARCHAR":
        return f"{v} AS {name}"
    if kind == "DOUBLE":
        return f"TRY_CAST({v} AS DOUBLE) AS {name}"
    return f"CAST(TRY_CAST({v} AS DOUBLE) AS {kind}) AS {name}"


_NUMERIC_BAD = " OR ".join(
    f"({_upload_value(n)} IS NOT NULL AND TRY_CAST({_upload_value(n)} AS DOUBLE) IS NULL)"
    for n, k in UPLOAD_COLUMNS if k != "VARCHAR"
)

UPLOADS_CTE = f"""
lines AS (
  SELECT upload_id, line_no, any_value(line) AS line, any_value(file_name) AS file_name,
         any_value(uploaded_at) AS uploaded_at
  FROM csv_uploads GROUP BY upload_id, line_no
),
headers AS (
  SELECT upload_id,
         list_transform({_FIELDS}, lambda f, i: CASE WHEN i = 1 AND trim(f) = '' THEN 'row_label'
                                                   ELSE regexp_replace(trim(f), '^"|"$', '', 'g') END) AS names
  FROM lines WHERE line_no = 0
),
data_lines AS (
  SELECT l.upload_id, l.line_no, l.file_name, l.uploaded_at, h.names,
         list_transform({_FIELDS}, lambda f: CASE
             WHEN starts_with(trim(f), '"') THEN replace(regexp_extract(trim(f), '^"((?:[^"]|"")*)', 1), '""', '"')
             WHEN trim(f) IN ('', 'NA', 'NaN', 'N/A', 'null') THEN NULL
             ELSE trim(f) END) AS vals
  FROM lines l JOIN headers h ON h.upload_id = l.upload_id
  WHERE l.line_no > 0
),
upload_rows AS (
  SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, file_name, uploaded_at,
         {", ".join(_upload_cast(n, k) for n, k in UPLOAD_COLUMNS)}
  FROM data_lines
  WHERE len(vals) = len(names) AND NOT ({_NUMERIC_BAD})
)
"""

# Scoring requests: JSON validation, first failing reason per line.
REQUESTS_CTE = f"""
req_json AS (
  SELECT received_at, body,
         CASE WHEN json_valid(body) THEN body END AS jbody
  FROM score_requests
),
req AS (
  SELECT received_at, body, jbody,
         coalesce(json_type(jbody) = 'OBJECT', false) AS is_object,
         coalesce(json_type(jbody) = 'OBJECT' AND json_type(jbody, '$.request_id') IN ('UBIGINT', 'BIGINT'), false)
           AS id_ok,
         coalesce(json_type(jbody) = 'OBJECT' AND json_type(jbody, '$.venue') = 'VARCHAR'
                  AND json_type(jbody, '$.opponent') = 'VARCHAR' AND json_type(jbody, '$.time') = 'VARCHAR'
                  AND json_type(jbody, '$.date') = 'VARCHAR', false) AS text_ok
  FROM req_json
),
req_fields AS (
  SELECT received_at, body, is_object,
         CASE WHEN id_ok THEN TRY_CAST(json_extract_string(jbody, '$.request_id') AS BIGINT) END AS request_id,
         CASE WHEN is_object THEN json_extract_string(jbody, '$.venue') END AS venue,
         CASE WHEN is_object THEN json_extract_string(jbody, '$.opponent') END AS opponent,
         CASE WHEN is_object THEN json_extract_string(jbody, '$.time') END AS time,
         CASE WHEN is_object THEN json_extract_string(jbody, '$.date') END AS date,
         id_ok AND text_ok AS fields_ok
  FROM req
),
req_checked AS (
  SELECT *,
         CASE WHEN NOT is_object THEN 'invalid_json'
              WHEN NOT fields_ok THEN 'missing_field'
              WHEN {date_of('date')} IS NULL THEN 'bad_date'
              WHEN {hour_of('time')} IS NULL THEN 'bad_time' END AS reason
  FROM req_fields
),
accepted AS (
  SELECT request_id, venue, opponent, time, date FROM req_checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
)
"""
