"""Which response bodies count as JSON objects."""

import json

from pyspark.sql import functions as F

from statefold.functions import responses as R


def test_whole_body_must_be_one_object(spark):
    # Made-up bodies.
    bodies = ['{"status":"OK"}', ' {"status":"OK"}\n', '{"status":"OK"} x', '{"status":"OK"},{"a":1}', '{"status":"OK"}]', '{"status":"OK"}}',
              '{"status":"NO","status":"OK"}', '{"status":"OK","a":{"b":1,"b":2}}', '{"status":"OK"', "[1]", "1", '"x"', "null", "", None, '{"status":"OK","x":"]}"}']
    df = R.with_parsed(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string"))
    got = df.select("i", R.is_json_object(F.col("body"), F.col("_v")), R.status_text(F.col("_v"))).collect()
    for i, is_object, status in got:
        try:
            value = json.loads(bodies[i] or "")
        except ValueError:
            value = None
        assert is_object == isinstance(value, dict), bodies[i]
        assert status == (value["status"] if is_object else None), bodies[i]
