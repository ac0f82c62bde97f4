"""Validation and deduplication of manual KPI edits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from tierwright.domain import HISTORY_KEY, SNAPSHOT_KEY
from tierwright.functions import campaigns
from tierwright.functions.accounts import normalize_account_number
from tierwright.functions.columns import holds
from tierwright.operators.merge import latest_per_key

# The latest edit time takes precedence regardless of arrival order; the edit ID breaks ties.
EDIT_VERSION = ["edited_at", "edit_id"]


def _judged(edits: DataFrame) -> DataFrame:
    reason = (
        when(isnull(normalize_account_number("accountnumber")), "no_account")
        .when(isnull("kpi_cd"), "no_code")
        .when(~holds(campaigns.is_valid("campaign")), "bad_campaign")
    )
    return edits.withColumn("reject_reason", reason)


def usable_edits(edits: DataFrame) -> DataFrame:
    """Return edits that have an account, a KPI code and a valid campaign, with the account number trimmed."""
    valid_edits = _judged(edits).filter(isnull("reject_reason")).drop("reject_reason")
    return valid_edits.withColumn(
        "accountnumber", normalize_account_number("accountnumber")
    )


def rejected_edits(edits: DataFrame) -> DataFrame:
    """Return deduplicated invalid edits with their original values and a `reject_reason`."""
    return _judged(edits).filter("reject_reason IS NOT NULL").distinct()


def snapshot_changes(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit per account and KPI."""
    return latest_per_key(usable_edits(edits), SNAPSHOT_KEY, EDIT_VERSION)


def history_changes(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit per account, KPI and campaign, with its numeric value as `kpi_value`."""
    latest_edits = latest_per_key(usable_edits(edits), HISTORY_KEY, EDIT_VERSION)
    return latest_edits.withColumnRenamed("kpi_val_nr", "kpi_value")
