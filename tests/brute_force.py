"""Brute-force reference implementations of the library's computations, on lists of dictionaries."""

import hashlib
import math
import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np

MONEY_COLUMNS = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)


def is_missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def count_frauds(rows):
    return sum(row["isFraud"] for row in rows)


def draw(row, purpose=""):
    return hashlib.md5(f"{row['row_id']}:42{purpose}".encode()).hexdigest()


def clean(rows):
    unique_rows = {}
    for row in sorted(rows, key=lambda row: row["row_id"]):
        if not any(map(is_missing, row.values())):
            unique_rows.setdefault(
                tuple(value for name, value in row.items() if name != "row_id"), row
            )
    return list(unique_rows.values())


def undersample(rows, below="0ccccccc"):
    return [row for row in rows if row["isFraud"] or draw(row) < below]


def split_by_fraction(rows):
    train = [row for row in rows if draw(row, ":split") >= "33333333"]
    return train, [row for row in rows if draw(row, ":split") < "33333333"]


def stratified_split(rows):
    train, test = [], []
    for class_rows in group_by(rows, "isFraud").values():
        class_rows.sort(key=lambda row: draw(row, ":split"))
        test_size = round(len(class_rows) / 5)
        test += class_rows[:test_size]
        train += class_rows[test_size:]
    return train, test


def number(text):
    if text is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def labelled(raw_rows):
    parsed_rows = [
        row | {name: number(row[name]) for name in (*MONEY_COLUMNS, "isFraud")}
        for row in raw_rows
    ]
    labelled_rows = [
        row | {"isFraud": int(row["isFraud"])}
        for row in parsed_rows
        if row["isFraud"] is not None
    ]
    return [row for row in labelled_rows if row["isFraud"] in (0, 1)]


def build_feature_matrix(rows, train):
    """Return the feature matrix with NaN for missing values, flagging amounts above the mean of ``train``."""
    mean = statistics.fmean(row["amount"] for row in train if row["amount"] is not None)
    money = np.array(
        [[row[name] for name in MONEY_COLUMNS] for row in rows], dtype=float
    )
    amount, payer_before, payer_after, recipient_before, recipient_after = money.T
    derived = (
        payer_before - payer_after,
        recipient_after - recipient_before,
        payer_after == 0,
        amount > mean,
    )
    return np.column_stack([money, *derived])


def preprocess(rows, train):
    """Return imputed, standardised features and one-hot encoded types, with all steps fitted on ``train``."""
    train_features, raw_features = build_feature_matrix(
        train, train
    ), build_feature_matrix(rows, train)
    medians = np.nanmedian(train_features, axis=0)
    train_features, imputed = (
        np.where(np.isnan(matrix), medians, matrix)
        for matrix in (train_features, raw_features)
    )
    counts = Counter(row["type"] for row in train if row["type"] is not None)
    mode = min(counts, key=lambda name: (-counts[name], name))
    one_hot_types = [
        [
            name == (mode if row["type"] is None else row["type"])
            for name in sorted(counts)
        ]
        for row in rows
    ]
    return np.column_stack(
        [
            (imputed - train_features.mean(axis=0)) / train_features.std(axis=0),
            one_hot_types,
        ]
    )


def labels(rows):
    return np.array([row["isFraud"] for row in rows])


def sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def logit(probabilities):
    return np.log(probabilities) - np.log1p(np.negative(probabilities))


def balanced_log_loss(log_odds, y_true):
    losses = np.logaddexp(0, np.where(y_true == 1, -log_odds, log_odds))
    return np.mean([losses[y_true == label].mean() for label in set(y_true)])


def fit_logistic(features, y_true, c):
    """Minimise the class-balanced, L2-regularised log loss by Newton's method; return a log-odds predictor."""
    design = np.column_stack([features, np.ones(len(y_true))])
    weights = 1 / (2 * np.bincount(y_true)[y_true])
    penalty = np.append(np.full(features.shape[1], 1 / (c * len(y_true))), 0)

    def objective(beta):
        return balanced_log_loss(design @ beta, y_true) + penalty @ beta**2 / 2

    beta = np.zeros(design.shape[1])
    for _ in range(60):
        p = sigmoid(design @ beta)
        gradient = design.T @ (weights * (p - y_true)) + penalty * beta
        hessian = (design.T * (weights * p * (1 - p))) @ design + np.diag(penalty)
        step = np.linalg.lstsq(hessian, gradient, rcond=1e-14)[0]
        beta = min((beta - step / 2**halvings for halvings in range(8)), key=objective)
    return lambda matrix: matrix @ beta[:-1] + beta[-1]


def filter_valid_scores(rows):
    return [
        row
        for row in rows
        if row["isFraud"] is not None and not is_missing(row["score"])
    ]


def confusion_counts(rows):
    counts = Counter((row["isFraud"], row["fraud_prediction"]) for row in rows)
    return {
        "tp": counts[1, 1],
        "fp": counts[0, 1],
        "fn": counts[1, 0],
        "tn": counts[0, 0],
    }


def roc_auc(rows, score_column="fraud_probability"):
    """Compute ROC AUC by comparing the scores of every fraud/non-fraud pair."""
    positives, negatives = (
        np.array([row[score_column] for row in rows if row["isFraud"] == label])
        for label in (1, 0)
    )
    if not (len(positives) and len(negatives)):
        return None
    return float((np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2)


def kernel_density(values, grid, total_count):
    values = np.array(values)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    sums = np.array(
        [np.exp(-(((x - values) / bandwidth) ** 2) / 2).sum() for x in grid]
    )
    return bandwidth, sums / (total_count * bandwidth * math.sqrt(2 * math.pi))


def quantiles(values, probabilities):
    """Compute linearly interpolated quantiles using exact fractions, so only the final result is rounded."""
    sorted_values = [Fraction(value) for value in sorted(values)]
    positions = (
        Fraction(str(probability)) * (len(values) - 1) for probability in probabilities
    )
    return [
        float(
            sorted_values[math.floor(p)] * (1 - p % 1)
            + sorted_values[math.ceil(p)] * (p % 1)
        )
        for p in positions
    ]


def is_near_quantile(estimate, values, probability, relative_error=0.001):
    """Return whether the estimate's rank is within ``relative_error * len(values) + 1`` of the target rank."""
    below = sum(value < estimate for value in values)
    above = sum(value > estimate for value in values)
    return (
        min(values) <= estimate <= max(values)
        and below <= (probability + relative_error) * len(values) + 1
        and above <= (1 - probability + relative_error) * len(values) + 1
    )
