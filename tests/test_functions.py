from __future__ import annotations

import hashlib
from collections import Counter
from decimal import Decimal

import pytest

from lastro.functions import csv_lines, measures, risk, text
from lastro.functions.draws import KeyedRandom
from lastro.functions.hashing import row_hash, tagged_hash
from lastro.functions.sql import literal
from tests.support import table, values


@pytest.fixture
def evaluate(spark):
    return lambda expression: spark.range(1).selectExpr(expression).first()[0]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "two\nlines", "\\'", "ação", 0.1, -3, None]
)
def test_sql_literal_round_trips(evaluate, value):
    assert evaluate(literal(value)) == value


@pytest.mark.parametrize(
    ("part", "total", "wanted"),
    [(23, 160, 14.38), (1, 3, 33.33), (2, 3, 66.67), (0, 0, 0), (5, 5, 100)],
)
def test_percentage_rounds_exact_ratio(evaluate, part, total, wanted):
    assert evaluate(measures.percentage(str(part), str(total))) == wanted


@pytest.mark.parametrize(
    ("seconds", "hours", "late"),
    [
        (86417, 24.0, False),
        (86418, 24.01, True),
        (-18, -0.01, False),
        (-17, 0.0, False),
    ],
)
def test_delay_is_rounded_before_lateness_check(evaluate, seconds, hours, late):
    assert evaluate(measures.to_hours(str(seconds))) == hours
    assert evaluate(measures.is_late(measures.to_hours(str(seconds)))) is late


def test_mean_amount_avoids_double_rounding(spark):
    amounts_df = spark.range(20001).selectExpr(
        "CAST(if(id < 10000, 0.01, 0) AS DECIMAL(18, 2)) AS v"
    )
    assert values(amounts_df.selectExpr(measures.mean_amount("v"))) == [
        (Decimal("0.00"),)
    ]
    midpoint_df = table(spark, "v decimal(18,2)", ["-0.01"], ["-0.02"], [None])
    assert values(midpoint_df.selectExpr(measures.mean_amount("v"))) == [
        (Decimal("-0.02"),)
    ]


def test_hashes_include_null_sentinel_and_tag_prefix(spark):
    df = table(spark, "a string, b string", ["é", None])
    expected = tuple(
        hashlib.sha256(text.encode()).hexdigest() for text in ("é||<NULL>", "CONTA||é")
    )
    assert values(df.selectExpr(row_hash("ab"), tagged_hash("CONTA", "a"))) == [
        expected
    ]


@pytest.mark.parametrize(
    ("counts", "wanted"),
    [
        ("300", "ALTO"),
        ("110", "ALTO"),
        ("209", "MEDIO"),
        ("002", "MEDIO"),
        ("001", "BAIXO"),
    ],
)
def test_client_risk_classification(evaluate, counts, wanted):
    assert evaluate(risk.client_class(*counts)) == wanted


# These email addresses are synthetic.
@pytest.mark.parametrize(
    ("address", "wanted"),
    [
        ("a@b.c", True),
        ("a.b@c.d.e", True),
        ("a@b", False),
        ("a@b.c\n", False),
        ("a@@b.c", False),
    ],
)
def test_email_format_validation(evaluate, address, wanted):
    assert evaluate(text.is_email(literal(address))) is wanted


@pytest.mark.parametrize(
    ("line", "wanted"),
    [
        ("a", ["a"]),
        ("a,,", ["a", "", ""]),
        (' a ,"b,c"', [" a ", "b,c"]),
        (r'"say \"x,y\"",z', ['say "x,y"', "z"]),
        ('"' + "x," * 20000 + '",y', ["x," * 20000, "y"]),
    ],
    ids=["one", "empty", "comma", "inner quotes", "long"],
)
def test_parses_csv_line_into_fields(evaluate, line, wanted):
    assert evaluate(csv_lines.fields(literal(line))) == wanted
    assert evaluate(csv_lines.field_count(literal(line))) == len(wanted)


def test_sampling_respects_weights_and_is_independent_of_partitioning(spark):
    sample_expr = KeyedRandom(1, "id").weighted("topic", {"often": 9, "seldom": 1})
    rows = values(spark.range(5000).selectExpr("id", sample_expr))
    assert 400 < Counter(value for _, value in rows)["seldom"] < 600
    assert (
        values(spark.range(5000).repartition(3).selectExpr("id", sample_expr)) == rows
    )
