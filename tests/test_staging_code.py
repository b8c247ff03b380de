"""Wide staged rows are computed by methods that the JVM can optimize."""

import contextlib
import io
import re

import pytest

from daybook.plans.staging import stage_prices

JVM_METHOD_LIMIT = 8000  # bytes; longer methods are only ever interpreted


@pytest.mark.parametrize("timestamped", [False, True])
def test_no_generated_method_is_too_long(spark, small_dir, timestamped):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        stage_prices(spark.read.parquet(f"{small_dir}/raw_gas_prices.parquet"), timestamped).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue())]
    assert sizes and max(sizes) <= JVM_METHOD_LIMIT


def test_only_plain_decimals_are_read(spark):
    from daybook.functions import comma_decimal

    # Made-up texts: padding, exponents, line ends and other scripts' digits are no prices.
    texts = ["1,5", "-1.5", ",5", "1,", "", "1,5\n", " 1", "1e5", "1E5", "\u0661", "1,2,3", "+-1", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d for r in frame.select("i", comma_decimal("t").alias("d")).orderBy("i").collect()]
    assert [None if d is None else float(d) for d in got] == [1.5, -1.5, 0.5, 1.0] + [None] * 9
