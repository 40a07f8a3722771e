"""Features derived from a payment's monetary columns.

They are defined in SQL so that an exported pipeline can embed the same formulas.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.numbers import sql_double
from riskframe.schema import MONEY_FEATURES

# ``{0}`` is a placeholder for the column name prefix. A flag is 0 when its condition evaluates to null.
_BALANCE_FORMULAS = {
    "balanceOrig_diff": "{0}oldbalanceOrg - {0}newbalanceOrig",
    "balanceDest_diff": "{0}newbalanceDest - {0}oldbalanceDest",
    "is_zero_balance": "if({0}newbalanceOrig = 0, 1, 0)",
}
_LONG_TAILED_FORMULAS = {
    **{name: "{0}" + name for name in MONEY_FEATURES},
    "payer_gap": "rint({0}amount - abs({0}balanceOrig_diff))",
    "recipient_gap": "rint({0}amount - abs({0}balanceDest_diff))",
}
_RECONCILIATION_FORMULAS = {
    **{
        f"log_{name}": f"signum({expr}) * log1p(abs({expr}))"
        for name, expr in _LONG_TAILED_FORMULAS.items()
    },
    "takes_whole_balance": "if({0}amount > 0 AND {0}amount = {0}oldbalanceOrg, 1, 0)",
}
RECONCILIATION_FEATURES = tuple(_RECONCILIATION_FORMULAS)


def build_feature_formulas(
    mean_amount: float | None, reconcile: bool = False, prefix: str = ""
) -> list[dict[str, str]]:
    """Return the feature SQL by stage. ``reconcile`` adds a stage with log-scaled amounts and balance discrepancies."""
    derived = _BALANCE_FORMULAS | {
        "is_large_amount": f"if({{0}}amount > {sql_double(mean_amount)}, 1, 0)"
    }
    stages = [derived, _RECONCILIATION_FORMULAS] if reconcile else [derived]
    return [
        {name: formula.format(prefix) for name, formula in stage.items()}
        for stage in stages
    ]


def formulas_to_columns(formulas: Mapping[str, str]) -> dict[str, Column]:
    """Convert SQL formulas to column expressions over unprefixed column names."""
    return {name: F.expr(formula.format("")) for name, formula in formulas.items()}


def balance_features() -> dict[str, Column]:
    """Return the payer's balance decrease, the recipient's balance increase and the payer's zero-balance flag."""
    return formulas_to_columns(_BALANCE_FORMULAS)


def derived_features(mean_amount: float | None) -> dict[str, Column]:
    """Return the balance features and ``is_large_amount``.

    The mean is a fitted value rather than the mean of the current batch, so a payment gets the same flag
    whether it is processed alone or in any batch.
    """
    return formulas_to_columns(build_feature_formulas(mean_amount)[0])
