"""A line is a record only if it is exactly one JSON object."""

import pytest

from cohortscope.plans import people

# Made-up lines, as they come out of damaged files.
BAD = ['{"id":1,"name":"a"}{"id":2,"name":"b"}', '{"id":3,"name":"c"} junk}', '{"id":4,"name":"d"},{"id":5,"name":"e"}',
       '{"id":1}],[{"id":2}', '{"id":1},"x":{"id":2}', '[{"id":6}]', "", "7"]
GOOD = ['{"id":8,"name":"g","address":{"city":"c","state":"s"}}', ' {"id":"9","name":"h"}\t', '{"id":"7\\n","name":"i"}']


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("people"))
    spark.createDataFrame([(v,) for v in BAD + GOOD], "value string").write.parquet(f"{folder}/people_raw.parquet")
    return folder


def test_only_single_objects_are_records(spark, lines):
    flat = {(r.id, r.name) for r in people.people_json_flatten(spark, lines).collect()}
    assert flat == {(8, "g"), (9, "h"), (None, "i")}
    reasons = {r.line: r.reason for r in people.people_json_quarantine(spark, lines).collect()}
    assert reasons == {v: "malformed" if v else "empty" for v in BAD} | {GOOD[2]: "id_invalid"}
    assert sum(r.people for r in people.people_by_city(spark, lines).collect()) == 2
    assert {r.field: r.records for r in people.people_json_schema(spark, lines).collect()}["id"] == 3


def test_name_search_reports_the_schema(spark, lines):
    reported = []
    found = people.json_name_search(spark, lines, prefix="", on_schema=reported.append)
    assert {r.text for r in found.collect()} == {"Name: g", "Name: h", "Name: i"}
    assert {r.field for r in reported[0].collect()} == {"id", "name", "address", "address.city", "address.state"}
