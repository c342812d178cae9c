"""Test fetches that resume across multiple runs. Hosts, responses and interruptions are simulated."""

from hashlib import sha256
from itertools import count

import pytest

from tablewright.plans.backlog import fetch_until_answered
from tablewright.plans.backlog_sql import FIRST_FINAL_REPLIES
from tests.support import assert_matches_sql, write_table


def test_job_matches_reference_sql(spark, given_dir):
    assert_matches_sql(
        fetch_until_answered(spark, given_dir), given_dir, FIRST_FINAL_REPLIES
    )
