import operator
import random
from itertools import accumulate

from pyspark.sql import functions as F

from tests.support import assert_rows
from weighbridge.llm.expressions import prefix_scan


def test_prefix_scan_handles_block_boundaries_and_long_arrays(spark):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(i // 1000 + 9) for i in range(n)]
        for n in (0, 1, 63, 64, 65, 4095, 4096, 4097, 300_000)
    ]
    df = spark.createDataFrame(
        [(len(array), array) for array in arrays], "n int, array array<int>"
    )
    actual = df.select(
        "n",
        prefix_scan(F.col("array"), operator.add),
        prefix_scan(F.col("array"), F.greatest),
    )
    assert_rows(
        actual,
        [
            (len(a), *(list(accumulate(a, f, initial=0)) for f in (operator.add, max)))
            for a in arrays
        ],
    )
