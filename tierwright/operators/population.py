"""Which accounts a run covers: the worklist, or the accounts of a mail plan."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY, UNIT_KEY, Kpi
from tierwright.functions.accounts import (
    is_active,
    is_open_unit,
    normalize_account_number,
)
from tierwright.functions.columns import holds
from tierwright.functions.cycles import is_newcomer_cycle, is_review_due
from tierwright.operators.skew import HotKeys, fits_broadcast, join_lookup
from tierwright.operators.snapshot import has_row, pivot_stored_kpis, with_stored_kpis
from tierwright.scratch import materialize

# Live sales are matched on the number exactly as the ledgers pad it; the KPI tables hold it trimmed.
LEDGER_ACCOUNT_KEY = ["ledger_number", "dataset"]


def normalize_accounts(rows: DataFrame) -> DataFrame:
    """Trim `accountnumber` and keep the padded form as `ledger_number`."""
    return rows.withColumns(
        {
            "ledger_number": col("accountnumber"),
            "accountnumber": normalize_account_number("accountnumber"),
        }
    )


def per_worklist_row(rule: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Protect a rule that answers every row of a worklist, its first argument, from floods of copies.

    If an account is queued more often than one task should handle, the rule runs once per account and its
    answers are handed out to the rows afterwards.
    """

    @wraps(rule)
    def protected(worklist: DataFrame, *inputs, **options) -> DataFrame:
        if fits_broadcast(worklist) or not HotKeys(worklist, ACCOUNT_NUMBER_FIRST_KEY):
            return rule(worklist, *inputs, **options)
        answers = materialize(
            rule(worklist.distinct(), *inputs, **options), rule.__name__
        )
        rows = normalize_accounts(worklist).select(*ACCOUNT_NUMBER_FIRST_KEY)
        return join_lookup(rows, answers, ACCOUNT_NUMBER_FIRST_KEY).select(
            *answers.columns
        )

    return protected


def accounts_in_units(accounts: DataFrame, org_units: DataFrame) -> DataFrame:
    """The accounts whose org unit exists, with the unit's key, `status` and `mailplan`."""
    placed = normalize_accounts(accounts).withColumnsRenamed(
        {"grouplevel": "unitlevel", "groupcode": "levelcode"}
    )
    return placed.join(org_units.select(*UNIT_KEY, "status", "mailplan"), UNIT_KEY)


def mailplan_accounts(
    accounts: DataFrame, org_units: DataFrame, *mailplans: str
) -> DataFrame:
    """The accounts, removed or not, of the open units that close their campaigns under these mail plans."""
    return accounts_in_units(
        accounts, org_units.filter(is_open_unit() & col("mailplan").isin(*mailplans))
    )


def newcomer_accounts(worklist: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The worklist rows of accounts whose stored cycle is a newcomer cycle."""
    newcomers = pivot_stored_kpis(snapshot, Kpi.CURRENT_CYCLE).filter(
        is_newcomer_cycle("current_cycle")
    )
    return normalize_accounts(worklist).join(
        newcomers, ACCOUNT_NUMBER_FIRST_KEY, "left_semi"
    )


def mailplan_population(
    accounts: DataFrame, org_units: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Every mail plan's accounts, flagged with what decides how a close will treat them.

    An account without `has_cycle_rows` is skipped by the first-time rule until the live refresh has run.
    """
    planned = accounts_in_units(
        accounts, org_units.filter(is_open_unit() & isnotnull("mailplan"))
    )
    return with_stored_kpis(
        planned, snapshot, Kpi.CURRENT_CYCLE, Kpi.PREVIOUS_CYCLE
    ).select(
        *ACCOUNT_KEY,
        "mailplan",
        holds(is_active()).alias("active"),
        holds(is_newcomer_cycle("current_cycle")).alias("newcomer"),
        holds(is_review_due(at_quarter_end=False)).alias("due_mid_quarter"),
        holds(is_review_due(at_quarter_end=True)).alias("due_quarter_end"),
        (has_row(Kpi.CURRENT_CYCLE) & has_row(Kpi.PREVIOUS_CYCLE)).alias(
            "has_cycle_rows"
        ),
    )
