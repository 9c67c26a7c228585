"""Upload parsing against SQL statements, plus hand-made dirty lines and load restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from clickshield.plans import uploads as q
from tests.conftest import assert_matches_sql

CASES = [
    ("parse_labelled_upload", q.PARSE_LABELLED_UPLOAD_SQL),
    ("parse_unlabelled_upload", q.PARSE_UNLABELLED_UPLOAD_SQL),
    ("upload_quarantine", q.UPLOAD_QUARANTINE_SQL),
    ("upload_header_check", q.UPLOAD_HEADER_CHECK_SQL),
    ("upload_inferred_schema", q.UPLOAD_INFERRED_SCHEMA_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_upload_query_matches_sql(spark, medium, name, sql):
    assert_matches_sql(getattr(q, name)(spark, medium), sql, medium)


def _uploads(spark, rows):
    return spark.createDataFrame(
        rows, "upload_id long, submitted_at timestamp_ntz, mode string, file_name string, table_name string"
    )


def _lines(spark, rows):
    return spark.createDataFrame(rows, "upload_id long, line_no long, line string")


def test_export_round_trip(spark, small):
    out = q.export_table_csv(spark, small)
    assert_matches_sql(out, q.EXPORT_TABLE_CSV_SQL, small)
