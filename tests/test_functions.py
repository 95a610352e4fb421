from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from smeltery.functions.money import average, line_cost
from smeltery.functions.text import normalize_text, true_condition_names, parse_number
from smeltery.functions.times import epoch_seconds, stamp
from smeltery.session import session_conf
from tests.support import create_df


def evaluate_expression(spark, expression, texts) -> dict:
    return dict(
        create_df(spark, "text string", [(text,) for text in texts])
        .select("text", expression)
        .collect()
    )


def test_normalize_text_trims_outer_whitespace_and_lowercases_each_character(spark):
    expected = {
        " \t\r\n\fAnn  LEE\f ": "ann  lee",
        "\xa0Bo\xa0": "\xa0bo\xa0",
        "\vX": "\vx",
        "ΟΔΟΣ İÉ🌿": "οδοσ ié🌿",
        " \t": "",
        None: None,
    }
    assert evaluate_expression(spark, normalize_text("text"), expected) == expected


def test_parse_number_accepts_only_ascii_digits(spark):
    valid = {"12": 12, "  007 ": 7, "0" * 30 + "5": 5}
    invalid = dict.fromkeys(
        ["", "+1", "-1", "1.0", "1\n", "\t1", "١", "SKU-1", "9" * 20, None]
    )
    assert (
        evaluate_expression(spark, parse_number("text"), valid | invalid)
        == valid | invalid
    )


def test_true_condition_names_are_sorted_and_exclude_null_conditions(spark):
    conditions = {
        "c": F.lit(True),
        "b": F.lit(None).cast("boolean"),
        "a": F.lit(True),
        "d": F.lit(False),
    }
    assert spark.range(1).select(true_condition_names(conditions)).first()[0] == "a,c"


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.03", 2, "0.02"),
        ("0.04", 3, "0.01"),
        ("199999999.97", 2, "99999999.99"),
        ("14999999999999.99", 10**15, "0.01"),
    ],
)
def test_average_rounds_half_up_exactly(spark, total, count, mean):
    df = create_df(spark, "total decimal(38,2), n bigint", [(Decimal(total), count)])
    assert df.select(average("total", "n")).first()[0] == Decimal(mean)


def test_max_line_cost_does_not_overflow(spark):
    df = create_df(
        spark,
        "quantity int, price decimal(10,2)",
        [(2**31 - 1, Decimal("99999999.99"))],
    )
    assert df.select(line_cost("quantity", "price")).first()[0] == (
        2**31 - 1
    ) * Decimal("99999999.99")


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        row = (
            spark.range(1)
            .select(stamp(timestamp).alias("moment"))
            .select("moment", epoch_seconds("moment"))
            .first()
        )
    assert tuple(row) == (timestamp, Decimal("1741487400.000001"))


def test_time_zone_aware_timestamp_is_rejected(spark):
    with pytest.raises(ValueError, match="without a zone"):
        stamp(datetime(2025, 1, 1, tzinfo=UTC))
