"""Field profile of the feed, against Python's JSON reader."""

import datetime as dt
import json

import pytest

from tagtally.operators.schema_profile import schema_profile
from tagtally.plans import feed_jobs
from tagtally.sources import tables
from tests.compare import norm
from tests.model import Model

NAMES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def fields(value: dict, above: str = ""):
    for key, inner in value.items():
        path = above + "/" + key.replace("~", "~0").replace("/", "~1")
        yield path, NAMES[type(inner)]
        if isinstance(inner, dict):
            yield from fields(inner, path)


def profile(lines) -> dict:
    """Lines are (arrival, object)."""
    found = {}
    for at, value in lines:
        for field in fields(value):
            n, first, last = found.get(field, (0, at, at))
            found[field] = n + 1, min(first, at), max(last, at)
    return found


def rows(df) -> dict:
    got = df.collect()
    found = {(r["path"], r["type"]): (r["lines"], norm(r["first_arrival"]), norm(r["last_arrival"])) for r in got}
    assert len(found) == len(got)
    return found


@pytest.mark.parametrize("case", ["sf01", "odd"])
def test_profile_of_the_feed(spark, request, case):
    tables_dir = request.getfixturevalue(case)
    m = Model(tables_dir)
    objects = [(m.feed[i][1], json.loads(m.feed[i][3])) for i, (kind, _) in m.checked.items() if kind in ("ok", "missing_keys")]
    assert rows(feed_jobs.feed_schema_profile(spark, tables_dir)) == profile(objects)


def test_odd_keys_and_nesting(spark):
    at = dt.datetime(2024, 5, 6)
    # Made up for the test: keys that look like parts of a schema, and objects inside arrays, which are no fields.
    values = [{"a b": {"x/y": None, "q`r~": 1.5, "": True, "c<d>, e: STRING": "7", "É": {}}, "ARRAY": [{"z": 1}, [2, {"k": {}}]], "n\nl": []},
              {"ARRAY": 10 ** 30, "OBJECT": {"OBJECT": {"OBJECT": [None]}}, "1": 1e300}, {}]
    lines = [(i, at + dt.timedelta(hours=i), None, json.dumps(v, ensure_ascii=i == 0)) for i, v in enumerate(values)]
    more = [(7, at, None, "[{}]"), (8, at, None, "{'a':1}"), (9, at, None, ""), lines[0]]
    feed = spark.createDataFrame([*lines, *more], tables.FEED_LINES_SCHEMA)
    assert rows(schema_profile(feed)) == profile([(line[1], value) for line, value in zip(lines, values)])
    assert rows(schema_profile(feed.limit(0))) == {}
