"""Column expressions. The malformed cells and records are made up for the tests."""

import csv
import itertools
import math
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.draws import hash_to_uniform, draw, is_in_sample
from riskframe.functions.features import derived_features
from riskframe.functions.labels import predict_label, truncate_label
from riskframe.functions.measures import all_metrics
from riskframe.functions.numbers import (
    divide_large_decimals,
    parse_decimal,
    parse_integer,
    sql_double,
    stable_mean,
)
from riskframe.functions.text import (
    csv_fields,
    csv_fields_with_breaks,
    metric_text,
    opens_quote,
    percent_text,
)
from riskframe.runtime import create_small_df
from tests import brute_force
from tests.odd_tables import (
    MALFORMED_NUMERIC_STRINGS,
    NON_NUMERIC_STRINGS,
    NUMERIC_STRINGS,
)
from tests.support import collect_column, payment_log, records


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = create_small_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return collect_column(
            df.select(column_fn(F.col("value")).alias("result")), "result"
        )

    return apply_to_values


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_parse_decimal_accepts_standard_formats(apply):
    assert apply(parse_decimal, NUMERIC_STRINGS) == [
        float(value) for value in NUMERIC_STRINGS
    ]


def test_parse_decimal_returns_null_for_invalid_input(apply):
    assert set(
        apply(parse_decimal, (None, *NON_NUMERIC_STRINGS, *MALFORMED_NUMERIC_STRINGS))
    ) == {None}


def test_parse_decimal_matches_python_on_short_strings(apply):
    values = enumerate_strings("19.e-+ d", 4)
    assert apply(parse_decimal, values) == [
        brute_force.number(value) for value in values
    ]


def test_parse_integer_accepts_only_int32_literals(apply):
    cases = {
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        " 1": None,
        "": None,
    }
    assert apply(parse_integer, cases) == list(cases.values())


def test_labels_are_truncated_toward_zero(apply):
    cases = {
        0.7: 0,
        -0.9: 0,
        1.9: 1,
        1.0: 1,
        -1.0: None,
        2.0: None,
        1e30: None,
        2.0**32: None,
        None: None,
    }
    assert apply(truncate_label, cases, "double") == list(cases.values())


def test_score_equal_to_threshold_is_not_flagged(apply):
    assert apply(
        lambda score: predict_label(score, 0.3),
        [0.3, math.nextafter(0.3, 1), None],
        "double",
    ) == [0, 1, None]


def test_csv_fields_matches_csv_reader_or_returns_null(apply):
    field_pattern = r'("([^"]|"")*"|[^",]*)'
    lines = enumerate_strings('a,"\\$', 6)[1:]
    expected = [
        (
            next(csv.reader([line]))
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", line)
            else None
        )
        for line in lines
    ]
    assert apply(csv_fields, lines) == expected


def test_csv_fields_with_breaks_matches_csv_reader_or_returns_null(apply):
    field_pattern = r'("([^"]|"")*"|[^",]*)'
    texts = [f'"\n{text}' for text in enumerate_strings('a,"', 6)]
    expected = [
        (
            next(csv.reader([text]))
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", text)
            else None
        )
        for text in texts
    ]
    assert apply(csv_fields_with_breaks, texts) == expected


def test_opens_quote_detects_start_of_valid_multiline_record(apply):
    field_pattern = r'("([^"]|"")*"|[^",]*)'
    lines = enumerate_strings('a,"', 7)[1:]
    continues_on_next_line = [
        len(list(csv.reader([line, "next"]))) == 1 for line in lines
    ]
    can_be_closed = [
        bool(re.fullmatch(f"{field_pattern}(,{field_pattern})*", f'{line}x"'))
        for line in lines
    ]
    assert apply(opens_quote, lines) == [
        a and b for a, b in zip(continues_on_next_line, can_be_closed)
    ]


def test_long_fields_do_not_cause_stack_overflow(apply):
    assert apply(csv_fields, ['"' + 'a"",' * 50_000 + '",b']) == [['a",' * 50_000, "b"]]


def test_metric_formatting_rounds_half_up(apply):
    assert apply(metric_text, [0.5, 0.0625, 0.9995, None], "double") == [
        "0.500",
        "0.063",
        "1.000",
        "",
    ]
    assert apply(percent_text, [0.0725, 1.0, None], "double") == [
        "7.25%",
        "100.00%",
        "",
    ]


def test_sql_double_preserves_full_precision(spark):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, None]
    assert list(spark.range(1).selectExpr(*map(sql_double, values)).first()) == values


def test_divide_large_decimals_is_scale_invariant(spark):
    fractions = [
        (Decimal(factor * 123_456_789), Decimal(factor * 987_654_323))
        for factor in (1, 10**15 + 37)
    ]
    df = create_small_df(
        spark,
        [*fractions, (Decimal(0), Decimal(0))],
        "above decimal(38,0), below decimal(38,0)",
    )
    expected = float(Fraction(123_456_789, 987_654_323))
    ratios_df = df.select(
        divide_large_decimals(F.col("above"), F.col("below")).alias("ratio")
    )
    assert collect_column(ratios_df, "ratio") == [expected, expected, None]


def test_stable_mean_of_constant_is_exact(spark):
    assert (
        spark.range(10, numPartitions=1).agg(stable_mean(F.lit(0.1))).first()[0] == 0.1
    )


def test_null_inputs_produce_null_differences_and_zero_flags(spark):
    payments_df = payment_log(
        spark,
        [
            {"newbalanceOrig": -0.0, "amount": 10.5},
            {"newbalanceOrig": None, "amount": None},
            {},
        ],
    )
    features_df = payments_df.withColumns(derived_features(10.0)).select(
        *derived_features(10.0)
    )
    assert [tuple(row) for row in features_df.collect()] == [
        (50.0, 10.0, 1, 1),
        (None, 10.0, 0, 0),
        (10.0, 10.0, 0, 0),
    ]


def test_all_negative_predictions_have_zero_f1_but_high_weighted_f1(spark):
    counts_df = create_small_df(
        spark, [(0, 0, 1, 99)], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    (row,) = records(counts_df.withColumns(all_metrics()))
    assert (row["precision"], row["recall"], row["f1"], row["accuracy"]) == (
        0,
        0,
        0,
        0.99,
    )
    assert row["f1_weighted"] == pytest.approx(0.99 * 198 / 199)


def test_sampling_hashes_are_uniform_and_uncorrelated_across_salts(spark):
    uniform_df = (
        spark.range(40_000)
        .toDF("row_id")
        .select(
            hash_to_uniform(draw()).alias("a"), hash_to_uniform(draw("b")).alias("b")
        )
    )
    mean, correlation = uniform_df.agg(F.avg("a"), F.corr("a", "b")).first()
    assert mean == pytest.approx(0.5, abs=0.006)
    assert correlation == pytest.approx(0, abs=0.02)


def test_sample_fraction_ranges_from_zero_to_one(apply):
    boundary_hashes = ["0" * 32, "f" * 32]
    assert apply(lambda row_hash: is_in_sample(row_hash, 0), boundary_hashes) == [
        False,
        False,
    ]
    assert apply(lambda row_hash: is_in_sample(row_hash, 1), boundary_hashes) == [
        True,
        True,
    ]
    with pytest.raises(InputError):
        is_in_sample(F.lit(""), 1.5)
