"""Named queries over submitted upload files and the CSV export of a click table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshield.functions.calendar import parse_click_time
from clickshield.session import work_dir
from clickshield.sources import uploads as up
from clickshield.sources.csv_files import export_table_csv as _export
from clickshield.sources.csv_files import rename_positional, scan_csv_strings
from clickshield.sources.tables import LABELLED_SCHEMA, labelled_clicks, read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "uploads"), read_table(spark, folder, "upload_lines")


def parse_labelled_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Valid data lines of Offline uploads as typed labelled clicks."""
    return up.parse_uploads(*_inputs(spark, folder), up.OFFLINE)


def parse_unlabelled_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Valid data lines of Online uploads as typed unlabelled clicks."""
    return up.parse_uploads(*_inputs(spark, folder), up.ONLINE)


def upload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected data lines of Offline and Online uploads with the first rule each breaks."""
    return up.quarantine(*_inputs(spark, folder))


def upload_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload's header field count and whether its names match the mode's columns."""
    return up.header_check(*_inputs(spark, folder))


def upload_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The type a header-and-infer read would give each column of every uploaded file."""
    return up.inferred_schema(read_table(spark, folder, "upload_lines"))


def upload_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append every loadable submission to its named table (a fresh database) and report rows loaded."""
    database = up.fresh_database(spark, work_dir(spark, "uploads"), "uploads")
    return up.load_to_tables(spark, *_inputs(spark, folder), database)


def resume_upload_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load submissions once per distinct file, pausing half-way and resuming from the ledger."""
    base = work_dir(spark, "resume")
    database = up.fresh_database(spark, base, "loads")
    ledger = os.path.join(base, "ledger")
    uploads, lines = _inputs(spark, folder)
    total = uploads.count()
    up.resume_loads(spark, uploads, lines, database, ledger, max_uploads=max(1, total // 2))
    while up.resume_loads(spark, uploads, lines, database, ledger) > 0:
        pass
    return up.loaded_rows(spark, ledger)


def export_table_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the labelled clicks as a named table to header CSV parts and read them back by position."""
    base = work_dir(spark, "export")
    database = up.fresh_database(spark, base, "export")
    table = f"`{database}`.`train_clicks`"
    labelled_clicks(spark, folder).write.saveAsTable(table)
    path = os.path.join(base, "csv")
    _export(spark, table, path)
    return read_labelled_csv_keep_nulls(spark, path)


def _inferred_schema_sql() -> str:
    clean = "list_transform(string_split(regexp_replace(l.line, '\\r$', ''), ','), " \
            "lambda x: trim(regexp_replace(x, '^\"(.*)\"$', '\\1')))"
    return f"""
WITH h AS (
  SELECT upload_id,
         list_transform(string_split(CASE WHEN starts_with(t, chr(65279)) THEN t[2:] ELSE t END, ','),
                        lambda x: trim(x)) AS names
  FROM (SELECT upload_id, regexp_replace(line, '\\r$', '') AS t FROM upload_lines WHERE line_no = 1) s),
n AS (SELECT upload_id, i AS position, names[i] AS name FROM h, LATERAL range(1, len(h.names) + 1) r(i)),
d AS (SELECT l.upload_id, {clean} AS f FROM upload_lines l WHERE l.line_no >= 2),
v AS (SELECT d.upload_id, i AS position, f[i] AS v
      FROM d JOIN h ON d.upload_id = h.upload_id, LATERAL range(1, len(d.f) + 1) r(i)
      WHERE len(d.f) = len(h.names)),
t AS (SELECT upload_id, position, bool_and({_int_ok('v')}) AS all_long,
             bool_and(({_time_value('v')}) IS NOT NULL) AS all_time
      FROM v WHERE v <> '' GROUP BY upload_id, position)
SELECT n.upload_id, CAST(n.position AS BIGINT) AS position, n.name,
       CASE WHEN t.all_long THEN 'long' WHEN t.all_time THEN 'timestamp' ELSE 'string' END AS type
FROM n LEFT JOIN t ON n.upload_id = t.upload_id AND n.position = t.position
"""

# The export round trip returns the table itself.
EXPORT_TABLE_CSV_SQL = (
    "SELECT ip, app, device, os, channel, click_time, attributed_time, is_attributed FROM train_clicks"
)


def read_labelled_csv_keep_nulls(spark: SparkSession, path: str) -> DataFrame:
    """Read exported labelled CSV parts by position with the typed schema, keeping null fields."""
    df = rename_positional(scan_csv_strings(spark, path), LABELLED_SCHEMA.fieldNames())
    return df.select(
        *[
            (parse_click_time(F.col(f.name)) if f.name.endswith("_time") else F.col(f.name).try_cast("long")).alias(
                f.name
            )
            for f in LABELLED_SCHEMA.fields
        ]
    )


_TIME_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}( UTC)?$"


def _int_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '[0-9]+') AND try_cast({x} AS BIGINT) IS NOT NULL)"


def _time_value(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '{_TIME_RE}') "
            f"THEN try_strptime(regexp_replace({x}, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') END")


def _checked_sql(mode: str) -> str:
    spec = up.MODES[mode]
    pos = {c: i + 1 for i, c in enumerate(spec.columns)}
    required = [c for c in spec.columns if c not in spec.optional_times]
    missing = " OR ".join(f"f[{pos[c]}] = ''" for c in required)
    ints = " AND ".join(_int_ok(f"f[{pos[c]}]") for c in spec.integers)
    times = " OR ".join(
        [f"({_time_value(f'f[{pos[c]}]')}) IS NULL" for c in spec.times]
        + [f"(f[{pos[c]}] <> '' AND ({_time_value(f'f[{pos[c]}]')}) IS NULL)" for c in spec.optional_times]
    )
    label = f"WHEN f[{pos[spec.label]}] NOT IN ('0', '1') THEN 'bad_label'" if spec.label else ""
    typed = ", ".join(
        f"({_time_value(f'f[{pos[c]}]')}) AS {c}" if c.endswith("_time") else f"try_cast(f[{pos[c]}] AS BIGINT) AS {c}"
        for c in spec.columns
    )
    return f"""
WITH d AS (
  SELECT l.upload_id, l.line_no, l.line,
         list_transform(string_split(regexp_replace(l.line, '\\r$', ''), ','),
                        lambda x: trim(regexp_replace(x, '^"(.*)"$', '\\1'))) AS f
  FROM upload_lines l JOIN uploads u ON l.upload_id = u.upload_id
  WHERE u.mode = '{mode}' AND l.line_no >= 2)
SELECT upload_id, line_no, line,
       CASE WHEN len(f) = 1 AND f[1] = '' THEN 'blank'
            WHEN len(f) <> {spec.width} THEN 'field_count'
            WHEN {missing} THEN 'missing_value'
            WHEN NOT ({ints}) THEN 'bad_integer'
            WHEN {times} THEN 'bad_time'
            {label}
       END AS reason,
       {typed}
FROM d
"""


PARSE_LABELLED_UPLOAD_SQL = (
    f"SELECT upload_id, line_no, {', '.join(up.MODES[up.OFFLINE].columns)} "
    f"FROM ({_checked_sql(up.OFFLINE)}) j WHERE reason IS NULL"
)

PARSE_UNLABELLED_UPLOAD_SQL = (
    f"SELECT upload_id, line_no, {', '.join(up.MODES[up.ONLINE].columns)} "
    f"FROM ({_checked_sql(up.ONLINE)}) j WHERE reason IS NULL"
)

UPLOAD_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT upload_id, line_no, reason, line FROM ({_checked_sql(m)}) j WHERE reason IS NOT NULL"
    for m in [up.OFFLINE, up.ONLINE]
)

UPLOAD_HEADER_CHECK_SQL = f"""
WITH h AS (
  SELECT upload_id, CASE WHEN starts_with(t, chr(65279)) THEN t[2:] ELSE t END AS header
  FROM (SELECT upload_id, regexp_replace(line, '\\r$', '') AS t FROM upload_lines WHERE line_no = 1) s)
SELECT u.upload_id, u.mode, h.header,
       CAST(len(string_split(h.header, ',')) AS BIGINT) AS fields,
       CAST(CASE u.mode WHEN 'Offline' THEN 8 WHEN 'Online' THEN 7 END AS BIGINT) AS expected,
       CASE WHEN u.mode IS NULL THEN NULL
            ELSE coalesce(list_transform(string_split(h.header, ','), lambda x: lower(trim(x))) =
                 CASE u.mode WHEN 'Offline' THEN {list(up.MODES[up.OFFLINE].columns)}
                             WHEN 'Online' THEN {list(up.MODES[up.ONLINE].columns)} END, false) END AS names_match,
       len(string_split(h.header, ',')) = CASE u.mode WHEN 'Offline' THEN 8 WHEN 'Online' THEN 7 END AS count_ok
FROM uploads u JOIN h ON u.upload_id = h.upload_id
"""


UPLOAD_INFERRED_SCHEMA_SQL = _inferred_schema_sql()
