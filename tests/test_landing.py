"""Landing round trips: vendor extracts, bar objects, JSON Lines landing and re-runs."""

import datetime as dt
import json
import os
from tidemark.operators import clean
from tidemark.sources import landing


def test_scale_settings_size_partitions():
    from tidemark.session import scale_settings

    conf = scale_settings(executors=1000, cores_per_executor=4, input_bytes=100 << 40)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (200 << 20)
    assert conf["spark.sql.adaptive.enabled"] == "true" and conf["spark.sql.session.timeZone"] == "UTC"
    small = scale_settings(executors=2, cores_per_executor=4, input_bytes=1 << 20)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
