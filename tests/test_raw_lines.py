"""Raw log lines that are not exactly one JSON object, and time stamps that are no whole numbers. The lines are made up."""

from __future__ import annotations

import pytest

from martkit.sources import json_stage

GOOD = '{"sessionId":1,"ts":%s,"page":"NextSong","userId":"7"}'
LINES = {
    GOOD % "1772340000000": None,
    GOOD % "1.77234E+12": None,
    GOOD % "5.0": None,
    "  " + GOOD % "6" + " ": None,
    GOOD % "1" + ' {"a":1}': "malformed",
    GOOD % "1" + ',{"a":1}': "malformed",
    GOOD % "1" + ',"#end"': "malformed",
    GOOD % "1" + " junk": "malformed",
    GOOD % "1" + "] junk": "malformed",
    "[" + GOOD % "1" + "]": "malformed",
    '"text"': "malformed",
    "": "malformed",
    GOOD % '"1E+25"': "bad_number",
    GOOD % "1E+25": "bad_number",
    GOOD % "1.00000001": "bad_number",
}


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("lines")
    (folder / "events.json").write_text("\n".join(LINES) + "\n")
    rows = [("events.json", i, line) for i, line in enumerate((folder / "events.json").read_text().split("\n")[:-1])]
    return spark.createDataFrame(rows, "log_file string, line_no int, line string")


def test_staging_reads_nothing_from_a_line_of_two_objects(lines):
    staged = json_stage.stage_json_paths(lines, [("session", "$.sessionId", "bigint")], keep=["line"])
    for row in staged.collect():
        assert (row.session is None) == (LINES[row.line] == "malformed")
