"""The model DAG: every warehouse table with its inputs and data tests."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame

from tallyhouse.gold import cash_flow, dimensions, net_worth, plan, savings
from tallyhouse.quality.data_tests import DataTest, not_null, unique
from tallyhouse.silver import budget, ledger, sensors, time_tracking
from tallyhouse.sources import schemas
from tallyhouse.sources.plan_sheet import PLAN_IDS, with_date_headers
from tallyhouse.sources.schemas import BronzeTable


class BuildInput(Enum):
    """Inputs that the build itself supplies."""

    SESSION = auto()
    AS_OF = auto()
    PLAN_SHEET = auto()


@dataclass(frozen=True)
class Model:
    """A table built by applying ``transform`` to ``inputs``. String inputs name upstream models."""

    layer: str
    name: str
    transform: Callable[..., DataFrame]
    inputs: tuple[BronzeTable | BuildInput | str, ...]
    tests: tuple[DataTest, ...] = ()

    @property
    def parents(self) -> list[str]:
        """The names of the models that this model depends on directly."""
        return [name for name in self.inputs if isinstance(name, str)]


def _silver_model(name: str, transform: Callable, *inputs: BronzeTable | str) -> Model:
    return Model("silver", name, transform, inputs)


def _gold_model(
    name: str, transform: Callable, *inputs: BuildInput | str, tests: tuple
) -> Model:
    return Model("gold", name, transform, inputs, tests)


_BOOKING_INPUTS = (
    "silver_transactions",
    "silver_categories",
    "silver_budgets",
    "silver_payees",
)
_BOOKING_TESTS = not_null("budget", "date", "amount", "category_id")

# Listed in topological order: each model comes after its dependencies.
_MODELS = (
    Model(
        "seeds",
        "budget_plan",
        with_date_headers,
        (BuildInput.PLAN_SHEET,),
        not_null(*PLAN_IDS),
    ),
    _silver_model("silver_budgets", budget.budgets, schemas.BUDGETS),
    _silver_model(
        "silver_category_groups", budget.category_groups, schemas.CATEGORY_GROUPS
    ),
    _silver_model(
        "silver_categories",
        budget.categories,
        schemas.CATEGORIES,
        "silver_category_groups",
    ),
    _silver_model("silver_budget_accounts", budget.accounts, schemas.BUDGET_ACCOUNTS),
    _silver_model("silver_payees", budget.payees, schemas.PAYEES),
    _silver_model(
        "silver_transactions",
        budget.transactions,
        schemas.TRANSACTIONS,
        "silver_budget_accounts",
        "silver_payees",
        "silver_categories",
    ),
    _silver_model("silver_budget_months", budget.months, schemas.MONTHS),
    _silver_model(
        "silver_category_months",
        budget.category_months,
        schemas.CATEGORY_MONTHS,
        "silver_category_groups",
    ),
    _silver_model("silver_budget_targets", budget.budget_targets, "budget_plan"),
    _silver_model("silver_ledger_accounts", ledger.accounts, schemas.LEDGER_ACCOUNTS),
    _silver_model("silver_ledger_customers", ledger.customers, schemas.CUSTOMERS),
    _silver_model("silver_invoices", ledger.invoices, schemas.INVOICES),
    _silver_model("silver_payments", ledger.payments, schemas.PAYMENTS),
    _silver_model("silver_activities", time_tracking.activities, schemas.ACTIVITIES),
    _silver_model(
        "silver_time_entries", time_tracking.time_entries, schemas.TIME_ENTRIES
    ),
    _silver_model("silver_sensor_states", sensors.states, schemas.SENSOR_STATES),
    _gold_model(
        "gold_income", cash_flow.income, *_BOOKING_INPUTS, tests=_BOOKING_TESTS
    ),
    _gold_model(
        "gold_expenses", cash_flow.expenses, *_BOOKING_INPUTS, tests=_BOOKING_TESTS
    ),
    _gold_model(
        "gold_net_worth",
        net_worth.net_worth,
        "silver_transactions",
        "silver_budget_accounts",
        "silver_budgets",
        BuildInput.AS_OF,
        tests=not_null("account", "budget", "year_month", "balance"),
    ),
    _gold_model(
        "gold_savings_balance",
        savings.savings_balance,
        "silver_category_months",
        "silver_budgets",
        tests=not_null("category_name", "budget_month", "amount", "amount_delta"),
    ),
    _gold_model(
        "gold_budget",
        plan.planned_amounts,
        "silver_budget_targets",
        "silver_categories",
        "silver_budgets",
        tests=not_null("budget_month", "budget_amount", "budget_id", "category_id"),
    ),
    _gold_model(
        "gold_plans",
        dimensions.plans,
        "silver_budgets",
        tests=not_null("plan_id") + unique("plan_id"),
    ),
    _gold_model(
        "gold_categories",
        dimensions.categories,
        "silver_categories",
        tests=not_null("category_id"),
    ),
    _gold_model(
        "gold_category_groups",
        dimensions.category_groups,
        "silver_category_groups",
        tests=not_null("category_group_id"),
    ),
    _gold_model(
        "gold_payees", dimensions.payees, "silver_payees", tests=not_null("payee_id")
    ),
    _gold_model(
        "gold_dates",
        dimensions.dates,
        BuildInput.SESSION,
        BuildInput.AS_OF,
        tests=not_null("date") + unique("date"),
    ),
)
MODELS = {model.name: model for model in _MODELS}

# Large fact tables are partitioned by month on these columns.
PARTITION_DATE_COLUMNS = {
    "silver_transactions": "transaction_date",
    "silver_sensor_states": "last_updated_at",
    "gold_income": "date",
    "gold_expenses": "date",
}
