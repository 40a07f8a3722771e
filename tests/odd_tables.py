"""Small input tables with every kind of dirt and skew. All rows, the corrupted ones too, are made up for the tests."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import MONEY_COLUMNS
from tests.support import BASE_PAYMENT

CSV_HEADER = ",".join(BASE_PAYMENT)
INPUT_COLUMNS = ("type", *MONEY_COLUMNS)
MIDNIGHT = datetime(2025, 3, 30, tzinfo=UTC)

# The last two types sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TYPES = (
    *("", " TRANSFER", "transfer", 'it\'s \\ "odd"'),
    *("\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"),
    *("\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{GRINNING FACE}"),
)
NUMERIC_STRINGS = (
    " 12.50 ",
    "+3.10",
    "1e3",
    "1E-2",
    ".5",
    "5.",
    "007",
    "-0.0",
    "-40.25",
    "1e-999",
)
NON_NUMERIC_STRINGS = (
    *(
        "",
        " ",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1.5d",
        "1f",
        "0x1F",
        "1,204.50",
        "$9",
    ),
    *("\N{ARABIC-INDIC DIGIT THREE}", "1\N{NO-BREAK SPACE}"),
)
MALFORMED_NUMERIC_STRINGS = (".", "-", "1e", "e5", "1 2", "\t1", "1\n", "1_000", "--1")
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys(("step", "isFraud", "isFlaggedFraud"), pa.int32()),
    **dict.fromkeys(MONEY_COLUMNS, pa.float64()),
    "type": pa.string(),
    "event_time": _TIMESTAMP_TYPE,
}


def write_rows(rows, path, text_cells=False):
    """Write a list of dicts to a single Parquet file, using the payment column types unless ``text_cells`` is set."""
    column_types = {} if text_cells else _COLUMN_TYPES
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                name: pa.array([row[name] for row in rows], column_types.get(name))
                for name in rows[0]
            }
        ),
        path,
    )


def write_edge_case_tables(output_dir):
    """Write each input table as three Parquet files with rows in random order, and return the output path."""
    rng = random.Random(7)
    uploads, upload_lines = _make_uploads(rng)
    tables = {
        "payment_log": _make_payment_log(rng),
        "log_lines": _make_log_lines(rng),
        "uploads": uploads,
        "upload_lines": upload_lines,
        "training_rows": _make_text_rows(
            rng, (*INPUT_COLUMNS, "isFraud"), EDGE_CASE_TYPES[:4]
        ),
        "scoring_rows": _make_text_rows(rng, INPUT_COLUMNS, EDGE_CASE_TYPES),
        "payment_feed": _make_payment_feed(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "scorecards": _make_scorecards(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_rows(
                rows[part::3],
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                name.endswith("_rows"),
            )
    return str(output_dir)


def write_high_cardinality_uploads(output_dir, n_types):
    """Write uploads with a high-cardinality ``type`` column, and return the output path."""
    rng = random.Random(8)
    payments = [
        _payment(rng) | {"type": f"kind {i % n_types}"} for i in range(n_types + 1_000)
    ]
    rows = _add_sequential_ids(
        "row_id",
        [
            {name: str(row[name]) for name in (*INPUT_COLUMNS, "isFraud")}
            for row in payments
        ],
    )
    write_rows(rows, output_dir / "training_rows.parquet", text_cells=True)
    edge_case_rows = [rows[0] | {"type": None}, rows[1] | {"type": "unseen"}]
    write_rows(
        edge_case_rows + rows[2::3_000],
        output_dir / "scoring_rows.parquet",
        text_cells=True,
    )
    return str(output_dir)


def _add_sequential_ids(id_column, rows, first=1):
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, first)]


def _payment(rng):
    """Generate a random payment. Most frauds and a few non-frauds are transfers or cash-outs that empty the account."""
    is_fraud = rng.random() < 0.15
    empties_account = rng.random() < (0.9 if is_fraud else 0.04)
    orig_balance, dest_balance = (
        round(rng.lognormvariate(10, 1.5), 2) for _ in range(2)
    )
    amount = (
        orig_balance
        if empties_account
        else round(orig_balance * rng.uniform(0, 0.8), rng.choice((2, -2)))
    )
    return BASE_PAYMENT | {
        "step": rng.randint(1, 120),
        "type": rng.choice(
            ("TRANSFER", "CASH_OUT")
            if empties_account
            else ("PAYMENT", "CASH_IN", "DEBIT", "CASH_OUT")
        ),
        "amount": amount,
        "nameOrig": f"C{rng.randint(1, 150)}",
        "oldbalanceOrg": orig_balance,
        "newbalanceOrig": round(orig_balance - amount, 2),
        "nameDest": "M1" if rng.random() < 1 / 3 else f"C{rng.randint(1, 60)}",
        "oldbalanceDest": dest_balance,
        "newbalanceDest": round(dest_balance + amount * rng.choice((0, 1, 1)), 2),
        "isFraud": int(is_fraud),
    }


def _make_edge_case_payments(rng, null_columns):
    overrides = [
        *({name: None} for name in null_columns),
        *({name: math.nan} for name in MONEY_COLUMNS),
        *({"type": name} for name in EDGE_CASE_TYPES),
        *({"nameDest": name} for name in ("", "m1", "M1 ", "M" * 1800)),
        *({"amount": amount} for amount in (0.0, -4e6, 9e8)),
        {"newbalanceOrig": -0.0},
    ]
    return [_payment(rng) | override for override in overrides]


def _make_payment_log(rng):
    rows = [_payment(rng) for _ in range(900)] + _make_edge_case_payments(
        rng, BASE_PAYMENT
    ) * 2
    rows += [
        _payment(rng) | {"step": step} for step in (-5, 0, 143, 144, 400, 2**31 - 1)
    ]
    rows += [
        BASE_PAYMENT | {"nameOrig": "C2"},
        BASE_PAYMENT,
        BASE_PAYMENT | {"oldbalanceDest": -0.0},
    ]
    return _add_sequential_ids(
        "row_id", rows + [BASE_PAYMENT] * (len(rows) // 2), first=-3
    )


def to_csv_line(payment):
    """Format a payment as a CSV line."""
    return ",".join("" if value is None else str(value) for value in payment.values())


def _make_log_lines(rng):
    base_line = to_csv_line(BASE_PAYMENT)
    files = {
        "plain.csv": [
            CSV_HEADER,
            *(to_csv_line(_payment(rng)) for _ in range(60)),
            *[base_line] * 40,
        ],
        "spellings.csv": [
            CSV_HEADER,
            *(
                to_csv_line(BASE_PAYMENT | {"amount": value})
                for value in (*NUMERIC_STRINGS, "1000.0", "0", "NaN")
            ),
            *(
                to_csv_line(BASE_PAYMENT | {"step": value})
                for value in ("+1", "-7", "2147483647", "2147483648")
            ),
            *(to_csv_line(BASE_PAYMENT | {name: None}) for name in BASE_PAYMENT),
            *(to_csv_line(BASE_PAYMENT | {"type": name}) for name in EDGE_CASE_TYPES),
        ],
        "junk.csv": [
            *(
                CSV_HEADER,
                None,
                "",
                " ",
                "," * 10,
                base_line,
                base_line[:20],
                base_line * 2,
                f"{base_line},",
                CSV_HEADER,
            ),
            BYTE_ORDER_MARK + CSV_HEADER,
            *(
                to_csv_line(BASE_PAYMENT | {"amount": value})
                for value in NON_NUMERIC_STRINGS
            ),
            *(
                to_csv_line(BASE_PAYMENT | {"isFraud": value})
                for value in ("1.0", " 1", "NaN", "9" * 20)
            ),
        ],
        "empty.csv": [CSV_HEADER],
    }
    return _add_sequential_ids(
        "line_id",
        [
            {"file_name": name, "line": line}
            for name, lines in files.items()
            for line in lines
        ],
    )


def _make_uploads(rng):
    unlabelled_header = ",".join(INPUT_COLUMNS)
    full_header = ",".join((*INPUT_COLUMNS, "isFraud"))
    edge_case_lines = [
        *(
            None,
            "",
            " ",
            "PAYMENT",
            "PAYMENT,1,2,3,4,5,1,surplus,more",
            ",,,,,,",
            '"","",NA,"None",nan,#N/A,0.7',
        ),
        *(
            '"a,b","1","say ""hi""","""",back\\slash,"5\\",2',
            'PAY"MENT,1,2,3,4,5,1',
            '"open,1,2,3,4,5,1',
        ),
        *(
            '"DEBIT"x,1,2,3,4,5,1',
            ' "DEBIT",1,2,3,4,5,1',
            "TRANSFER, 9e5 ,9e5,0,x,5",
            "DEBIT,1,2,3,4,5,-1",
        ),
    ]
    valid_lines = [
        ",".join(str(row[name]) for name in (*INPUT_COLUMNS, "isFraud"))
        for row in (_payment(rng) for _ in range(130))
    ]
    headers = (
        *(
            unlabelled_header,
            full_header,
            BYTE_ORDER_MARK + full_header,
            f"{full_header},amount",
            f",{full_header}",
            full_header.lower(),
            full_header.replace(",", ";"),
        ),
        *(
            ",".join(f'"{name}"' for name in reversed(full_header.split(","))),
            f'{full_header},"open',
            f" {full_header}",
            "",
            None,
        ),
    )
    files = [
        (purpose, header, edge_case_lines)
        for header in headers
        for purpose in ("train", "predict")
    ]
    files += [
        ("train", full_header, valid_lines),
        ("predict", full_header, valid_lines),
        ("Train", unlabelled_header, edge_case_lines),
        ("train", full_header, []),
    ]
    uploads = [
        {
            "file_name": f"batch{len(lines)}.csv",
            "purpose": purpose,
            "uploaded_at": MIDNIGHT,
            "header_line": header,
        }
        for purpose, header, lines in files
    ]
    lines = [
        {"upload_id": upload_id, "line": line}
        for upload_id, file in enumerate(files, 1)
        for line in file[2]
    ]
    return _add_sequential_ids("upload_id", uploads), _add_sequential_ids(
        "line_id", [*lines, {"upload_id": 999, "line": valid_lines[0]}]
    )


def _make_text_rows(rng, columns, edge_case_types):
    memos = (
        None,
        "",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\rlf\r\n",
        " padded ",
        "back\\",
        "#hash",
        "x" * 5000,
    )
    overrides = [{}] * 500 + [
        dict.fromkeys(INPUT_COLUMNS),
        *({"type": name} for name in (None, *edge_case_types)),
    ]
    overrides += [
        {rng.choice(MONEY_COLUMNS): value}
        for value in (
            *NUMERIC_STRINGS,
            *NON_NUMERIC_STRINGS,
            *MALFORMED_NUMERIC_STRINGS,
            *[None] * 10,
        )
    ]
    overrides += [
        {"isFraud": value}
        for value in (
            None,
            "",
            "1.0",
            "0.7",
            "1.9",
            "-0.9",
            "-1",
            "2",
            "yes",
            "1e30",
            " 1 ",
        )
    ]
    rows = [
        {name: str(value) for name, value in _payment(rng).items()} | override
        for override in overrides
    ]
    projected_rows = [
        {name: row[name] for name in columns} | {"memo": rng.choice(memos)}
        for row in rows
    ]
    return _add_sequential_ids("row_id", projected_rows + projected_rows[:20])


def _make_payment_feed(rng):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    delays = (
        microsecond,
        microsecond,
        microsecond,
        hour / 2,
        hour,
        hour + microsecond,
        60 * hour,
        -hour,
    )
    events = []
    for payment in [_payment(rng) for _ in range(200)] + _make_edge_case_payments(
        rng, (*INPUT_COLUMNS, *["isFraud"] * 20)
    ):
        event_time = (
            MIDNIGHT
            + rng.randint(-2, 50) * hour
            + rng.choice((0 * hour, -microsecond, hour / 3))
        )
        payload = {
            name: value
            for name, value in payment.items()
            if name not in ("step", "isFlaggedFraud")
        }
        events.append(
            {
                "event_time": event_time,
                "arrived_at": event_time + rng.choice(delays),
                **payload,
            }
        )
    events += [
        events[0]
        | {"event_time": None, "type": "UNTIMED", "amount": math.nan, "isFraud": None},
        events[1] | {"event_time": datetime(1969, 12, 31, 23, 30, tzinfo=UTC)},
    ]
    events = _add_sequential_ids("event_id", events)
    return events + events[-30:] + events[:1] * (len(events) // 2)


def _make_holdout_scores(rng):
    case_columns = ("type", "amount", "isFraud")
    payments = [_payment(rng) for _ in range(300)] + _make_edge_case_payments(
        rng, case_columns
    )
    cases = _add_sequential_ids(
        "case_id",
        [{name: payment[name] for name in case_columns} for payment in payments],
    )
    base_scores = {
        case["case_id"]: rng.betavariate(4 if case["isFraud"] else 1, 3)
        for case in cases
    }
    edge_case_scores = (
        0.0,
        -0.0,
        0.3,
        math.nextafter(0.3, 1),
        0.5,
        0.07,
        0.29,
        0.57,
        1.0,
        5e-324,
        None,
        math.nan,
    )
    models = {
        "smooth": lambda case: base_scores[case["case_id"]],
        "Smooth copy": lambda case: base_scores[case["case_id"]],
        "crowded": lambda case: base_scores[case["case_id"]] * 1e-9,
        "coarse": lambda case: round(base_scores[case["case_id"]], 1),
        "edges": lambda case: rng.choice(edge_case_scores),
        "": lambda case: 0.5,
        "no frauds": lambda case: None if case["isFraud"] else rng.random(),
        "only frauds": lambda case: rng.random() if case["isFraud"] else math.nan,
        "silent": lambda case: None,
    }
    rows = [
        {**case, "model": name, "score": score_fn(case)}
        for name, score_fn in models.items()
        for case in cases
    ]
    return rows + [row for row in rows if row["case_id"] % 7 == 0]


def _make_scorecards(rng):
    numeric_features = (*MONEY_COLUMNS, "balanceOrig_diff", "balanceDest_diff")
    flags = (
        "is_zero_balance",
        "is_large_amount",
        "cash_in",
        "cash_out",
        "debit",
        "payment",
        "transfer",
    )
    return [
        {
            "model_id": model_id,
            "model_name": name,
            "threshold": 0.3,
            "fill_type": fill_type,
            "large_cut": 3e4,
        }
        | {
            "intercept": -1.0,
            **{f"fill_{feature}": rng.uniform(0, 9e4) for feature in numeric_features},
        }
        | {f"w_{feature}": rng.uniform(-1e-5, 1e-5) for feature in numeric_features}
        | {f"w_{flag}": rng.uniform(-1, 2) for flag in flags}
        for model_id, name, fill_type in (
            (3, "card", "PAYMENT"),
            (10, "card", "TRANSFER"),
            (2, "old", "unknown"),
        )
    ]
