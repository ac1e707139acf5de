"""The command line lists jobs and writes a job's result to a new folder."""

import tempfile

import pytest

from cohortscope.__main__ import main
from sessions import tables_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "cohort_profile(day, keys)" in out and "word_count()" in out
