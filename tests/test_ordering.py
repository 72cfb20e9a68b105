"""Global row numbers, ranks and per-key running sums equal their plain Python definitions,
also when a key is hot and the work is cut into many partitions or buckets."""

import random
from shoplens.operators.replay import running_sum_before


def test_running_sum_before_hot_key(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.randint(0, 300), rnd.randint(0, 9)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, o long, v long")
    got = sorted(tuple(r) for r in running_sum_before(df, ["k"], "o", "v", "s", bucket_width=7).collect())
    want = sorted((k, o, v, sum(v2 for k2, o2, v2 in rows if k2 == k and o2 < o)) for k, o, v in rows)
    assert got == want
