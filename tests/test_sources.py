"""Reading and writing files. Their contents, the malformed lines too, are made up for the tests."""

import csv
import io
import random

import pytest

from riskframe.errors import InputError, MissingColumnsError
from riskframe.operators import records as record_assembly
from riskframe.operators import running
from riskframe.runtime import create_small_df
from riskframe.sources.demo import TYPE_PROBABILITIES, generate_demo_payments
from riskframe.sources.readers import (
    read_payment_log,
    read_settings,
    read_training_upload,
    read_upload,
)
from riskframe.sources.writers import write_csv, write_settings, write_table
from tests.odd_tables import BYTE_ORDER_MARK, CSV_HEADER, to_csv_line
from tests.support import (
    BASE_PAYMENT,
    assert_same_rows,
    index_by_key,
    collect_column,
    read_csv_export,
    records,
)

EDGE_CASE_CELLS = [
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\ralone",
    "cr\r\nlf",
    " padded ",
    "back\\",
    "#hash",
    "NA",
]


def write_text_file(path, *lines, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(line + line_end for line in lines), encoding="utf-8", newline=""
    )
    return str(path)


def write_csv_file(path, rows, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        [rows[0], *(row.values() for row in rows)]
    )
    return write_text_file(path, buffer.getvalue(), line_end="")


def read_quarantined_records(spark, quarantine_path):
    return sorted(
        spark.read.parquet(quarantine_path)
        .select("line_no", "status", "line")
        .collect()
    )


@pytest.fixture
def quarantine(tmp_path_factory):
    return str(tmp_path_factory.mktemp("quarantine"))


@pytest.mark.parametrize(
    "start, line_end",
    [("", "\n"), (BYTE_ORDER_MARK, "\r\n")],
    ids=["plain", "spreadsheet"],
)
def test_csv_log_casts_types_and_quarantines_or_rejects_malformed_lines(
    spark, tmp_path, quarantine, start, line_end
):
    valid_line = to_csv_line(BASE_PAYMENT)
    invalid_line = to_csv_line(BASE_PAYMENT | {"amount": "1.5d"})
    path = write_text_file(
        tmp_path / "log.csv",
        start + CSV_HEADER,
        '"open',
        invalid_line,
        "",
        "cut",
        valid_line,
        line_end=line_end,
    )
    assert records(read_payment_log(spark, path, quarantine).drop("row_id")) == [
        BASE_PAYMENT
    ]
    expected_quarantined = [
        (1, "broken_quoting", '"open'),
        (2, "bad_number", invalid_line),
        (4, "field_count", "cut"),
    ]
    assert read_quarantined_records(spark, quarantine) == expected_quarantined
    with pytest.raises(
        InputError, match="3 malformed.*line 1 .*log.csv: broken_quoting"
    ):
        read_payment_log(spark, path)


@pytest.mark.parametrize(
    "quoting", [csv.QUOTE_ALL, csv.QUOTE_NONNUMERIC], ids=["all", "text"]
)
def test_csv_log_parses_quoted_fields(spark, tmp_path, quoting):
    payments = [
        BASE_PAYMENT | {"step": step, "type": "DEBIT", "nameDest": 'M "1", Ltd'}
        for step in range(100)
    ]
    log_df = read_payment_log(
        spark, write_csv_file(tmp_path / "log.csv", payments, quoting)
    )
    assert records(log_df.drop("row_id").orderBy("step")) == payments


def test_csv_log_resolves_column_order_per_file(spark, tmp_path):
    payments = [
        BASE_PAYMENT | {"step": step, "isFraud": int(step % 4 == 0)}
        for step in range(400)
    ]
    for file_index in range(3):
        columns = (
            random.Random(file_index).sample([*BASE_PAYMENT, "memo"], 12)
            if file_index
            else BASE_PAYMENT
        )
        write_csv_file(
            tmp_path / f"{file_index}.csv",
            [
                {name: row.get(name) for name in columns}
                for row in payments[file_index::3]
            ],
        )
    write_text_file(tmp_path / "empty.csv")
    assert (
        records(read_payment_log(spark, str(tmp_path)).drop("row_id").orderBy("step"))
        == payments
    )


def test_payment_row_id_is_independent_of_file_and_column_order(spark, tmp_path):
    reordered_payment = dict(reversed(BASE_PAYMENT.items()))
    standard_path = write_text_file(
        tmp_path / "usual.csv", CSV_HEADER, to_csv_line(BASE_PAYMENT)
    )
    reordered_path = write_text_file(
        tmp_path / "other.csv",
        ",".join(reordered_payment),
        to_csv_line(reordered_payment),
    )
    assert records(read_payment_log(spark, standard_path)) == records(
        read_payment_log(spark, reordered_path)
    )


def test_rejects_log_with_missing_columns(spark, tmp_path):
    write_text_file(tmp_path / "fine.csv", CSV_HEADER)
    write_text_file(tmp_path / "log.csv", CSV_HEADER.replace("nameDest", "recipient"))
    with pytest.raises(MissingColumnsError, match="log.csv: nameDest"):
        read_payment_log(spark, str(tmp_path))


def test_csv_upload_reads_fields_as_strings(spark, tmp_path):
    path = write_text_file(
        tmp_path / "upload.csv",
        f"{BYTE_ORDER_MARK}type,amount,memo",
        'NA, 1e3 ,"a,""b"""',
        "DEBIT,,NA",
    )
    assert records(read_upload(spark, path)) == [
        {"type": None, "amount": " 1e3 ", "memo": 'a,"b"'},
        {"type": "DEBIT", "amount": None, "memo": "NA"},
    ]
    assert collect_column(
        read_upload(spark, path, numbered=True).orderBy("type"), "row_id"
    ) == [0, 1]


def test_malformed_upload_records_do_not_affect_valid_records(
    spark, tmp_path, quarantine
):
    lines = [f"{n},plain" for n in range(1000)]
    lines[10], lines[20], lines[30], lines[40] = (
        '10,"unclosed',
        "20,1,204.50",
        '30,"two\nlines"',
        '40,5" disk',
    )
    write_text_file(tmp_path / "a.csv", "n,memo", *lines, '1000,"unclosed')
    write_text_file(tmp_path / "b.csv", "memo,n", 'closed",1001', '"\n",1002', "short")
    rows = index_by_key(read_upload(spark, str(tmp_path), quarantine), "n")
    assert len(rows) == 999 and [rows[n]["memo"] for n in ("30", "1002", None)] == [
        "two\nlines",
        "\n",
        "short",
    ]
    assert read_quarantined_records(spark, quarantine) == [
        (1, "broken_quoting", 'closed",1001'),
        (11, "broken_quoting", lines[10]),
        (21, "surplus_fields", lines[20]),
        (42, "broken_quoting", lines[40]),
        (1002, "broken_quoting", '1000,"unclosed'),
    ]


def test_quoted_field_exceeding_max_record_lines_drops_no_lines(
    spark, tmp_path, quarantine, monkeypatch
):
    monkeypatch.setattr(record_assembly, "MAX_RECORD_LINES", 2)
    upload_df = read_upload(
        spark, write_text_file(tmp_path / "a.csv", "memo", '"a', "b", 'c"'), quarantine
    )
    assert collect_column(upload_df, "memo") == ["b"] and [
        row.line for row in read_quarantined_records(spark, quarantine)
    ] == ['"a', 'c"']


@pytest.mark.parametrize("block_bytes", ["700", "1m"])
def test_records_and_row_ids_are_independent_of_partitioning(
    spark, configure, tmp_path, monkeypatch, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    monkeypatch.setattr(running, "POSITIONS_PER_CHUNK", 50)
    rng = random.Random(1)
    rows = [
        {name: "".join(rng.choices('a,"\n\n\r', k=rng.randint(1, 3))) for name in "xy"}
        for _ in range(400)
    ]
    write_csv_file(tmp_path / "first file+1.csv", rows[:250])
    write_csv_file(tmp_path / "second.csv", rows[250:], csv.QUOTE_ALL)
    numbered_df = read_upload(spark, str(tmp_path), numbered=True).orderBy("row_id")
    assert records(numbered_df) == [
        row | {"row_id": position} for position, row in enumerate(rows)
    ]


def test_parquet_upload_assigns_row_ids_by_position(spark, tmp_path):
    spark.range(0, 90, 1, 3).write.parquet(f"{tmp_path}/upload")
    assert (
        read_upload(spark, f"{tmp_path}/upload", numbered=True)
        .where("id = row_id")
        .count()
        == 90
    )


def test_replaces_duplicate_and_empty_column_names(spark, tmp_path):
    upload_df = read_upload(
        spark,
        write_text_file(tmp_path / "a.csv", "Amount,amount,,amount", "1,2,3,4"),
        required=["amount"],
    )
    assert records(upload_df) == [{"_c0": "1", "amount": "2", "_c2": "3", "_c3": "4"}]


def test_rejects_upload_with_cr_only_line_endings(spark, tmp_path):
    with pytest.raises(InputError, match="carriage return"):
        read_upload(
            spark, write_text_file(tmp_path / "a.csv", "n,memo", "1,x", line_end="\r")
        )


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    df = create_small_df(
        spark,
        [(cell, str(n)) for n, cell in enumerate(EDGE_CASE_CELLS)],
        "memo string, n string",
    )
    write_csv(df, str(tmp_path))
    assert sorted(read_csv_export(tmp_path), key=lambda row: row["n"]) == records(df)
    assert_same_rows(read_upload(spark, str(tmp_path)), df)


def test_settings_round_trip_is_lossless(spark, tmp_path):
    settings = {
        "mean": 0.1 + 0.2,
        "types": ["", "two\nlines", "\N{GRINNING FACE}"],
        "fill": None,
    }
    write_settings(spark, settings, str(tmp_path))
    assert read_settings(spark, str(tmp_path)) == settings


def test_write_table_overwrites_previous_output(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path))
    assert write_table(spark.range(2), str(tmp_path)).count() == 2


@pytest.mark.parametrize(
    "name",
    ["notes.txt", "data/mine.txt", ".git/HEAD", "__init__.py", "a=b/part-one.txt"],
)
@pytest.mark.parametrize("beside", ["_SUCCESS", "part-00000"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, name, beside):
    write_text_file(tmp_path / name, "keep me")
    write_text_file(tmp_path / beside)
    with pytest.raises(InputError, match="not an earlier output"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / name).exists()


def test_training_requires_upload_or_demo_data(spark):
    assert read_training_upload(spark, demo=True).count() == 1_200
    with pytest.raises(InputError, match="nothing to train on"):
        read_training_upload(spark)


def test_demo_payments_match_expected_distributions(spark):
    payments_pdf = generate_demo_payments(spark, 40_000).toPandas()
    assert payments_pdf["type"].value_counts(normalize=True).to_dict() == pytest.approx(
        TYPE_PROBABILITIES, abs=0.01
    )
    log_amounts = payments_pdf["amount"].transform("log")
    assert (log_amounts.mean(), log_amounts.std()) == pytest.approx((10.2, 1), abs=0.02)

    is_large = payments_pdf["amount"] > payments_pdf["amount"].quantile(0.82)
    is_high_risk = (
        payments_pdf["type"].isin(["TRANSFER", "CASH_OUT"])
        & is_large
        & (payments_pdf["newbalanceOrig"] == 0)
    )
    assert payments_pdf["isFraud"].groupby(
        is_high_risk
    ).mean().to_dict() == pytest.approx({False: 0.015, True: 0.65}, rel=0.15)


def test_demo_payments_are_deterministic_per_seed(spark):
    assert_same_rows(
        generate_demo_payments(spark, 50), generate_demo_payments(spark, 50)
    )
    assert collect_column(
        generate_demo_payments(spark, 50, seed=1), "amount"
    ) != collect_column(generate_demo_payments(spark, 50), "amount")
