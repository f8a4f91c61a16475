import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from rateflow.streaming.rating_streams import rating_sessions

RATINGS = "user_id long, item_id long, rating double, ts long"


def plain_sessions(rows, gap):
    out, users = [], defaultdict(list)
    for user, _, rating, ts in rows:
        users[user].append((ts, rating))
    for user, found in users.items():
        last = None
        for ts, rating in sorted(found):
            if last is None or ts - last >= gap:
                out.append([user, ts, ts, 0, 0.0])
            out[-1][2:] = [ts, out[-1][3] + 1, out[-1][4] + rating]
            last = ts
    return sorted(map(tuple, out))


def test_session_stream_joins_late_ratings_over_restarts(spark, scratch):
    gap, source = 100, f"{scratch}/in"
    batches = [[(1, 1, 4.0, 0), (1, 1, 2.0, 150), (2, 1, 5.0, 0)], [(1, 2, 3.0, 75)], [(2, 2, 1.0, 100), (1, 3, 1.0, 260)]]
    for k in range(len(batches)):
        spark.createDataFrame(batches[k], RATINGS).coalesce(1).write.mode("append").parquet(source)
        got = rating_sessions(spark, source, f"{scratch}/stream", gap)
        assert sorted(map(tuple, got.collect())) == plain_sessions([r for b in batches[: k + 1] for r in b], gap)
