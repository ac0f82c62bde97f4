"""Roll accounts over from an ended campaign to the next. This must run before their review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY, Campaign
from tierwright.functions.columns import holds
from tierwright.functions.money import to_money, coalesce_zero, total
from tierwright.operators.population import LEDGER_ACCOUNT_KEY, normalize_accounts
from tierwright.operators.skew import join_lookup

# In this module, `closing_accounts` contains both the trimmed account number and the `ledger_number`.


def _with_closing_flag(
    df: DataFrame, closing_accounts: DataFrame, join_key: list[str]
) -> DataFrame:
    """Add a boolean `closes` column, preserving the original account numbers."""
    joined = join_lookup(
        normalize_accounts(df),
        closing_accounts.select(*join_key, lit(True).alias("closes")),
        join_key,
        "left",
    )
    return joined.withColumns(
        {"accountnumber": col("ledger_number"), "closes": holds("closes")}
    )


def increment_tenure(accounts: DataFrame, closing_accounts: DataFrame) -> DataFrame:
    """Return the account master with tenure incremented by one campaign for the closing accounts."""
    tenure = col("loatoassign") + col("closes").cast("int")
    return (
        _with_closing_flag(accounts, closing_accounts, ACCOUNT_NUMBER_FIRST_KEY)
        .withColumn("loatoassign", tenure)
        .select(*accounts.columns)
    )


def advance_worklist(
    worklist: DataFrame, closing_accounts: DataFrame, campaign: Campaign
) -> DataFrame:
    """Advance the closing accounts' worklist rows from this campaign to the next."""
    should_advance = col("closes") & (col("currcamp") == str(campaign))
    new_values = {
        "loatoassign": col("loatoassign") + 1,
        "lastcampend": str(campaign),
        "currcamp": str(campaign + 1),
    }
    updates = {
        name: when(should_advance, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return (
        _with_closing_flag(worklist, closing_accounts, ACCOUNT_NUMBER_FIRST_KEY)
        .withColumns(updates)
        .select(*worklist.columns)
    )


def rebook_sales(
    campaign_sales: DataFrame,
    invoices: DataFrame,
    closing_accounts: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Replace each closing account's booked sales for the campaign with the sum of its invoices."""
    is_closing_campaign = col("campaign").eqNullSafe(str(campaign))
    non_closing_sales = _with_closing_flag(
        campaign_sales.filter(is_closing_campaign), closing_accounts, LEDGER_ACCOUNT_KEY
    ).filter("NOT closes")
    invoice_totals = (
        invoices.filter(col("purpose") == str(campaign))
        .groupBy(
            col("invoiceaccount").alias("ledger_number"),
            "dataset",
            col("purpose").alias("campaign"),
        )
        .agg(total("awardsales").alias("awardsales"))
        .join(closing_accounts, LEDGER_ACCOUNT_KEY, "left_semi")
        .withColumnRenamed("ledger_number", "accountnumber")
    )
    columns = campaign_sales.columns
    return (
        campaign_sales.filter(~is_closing_campaign)
        .union(non_closing_sales.select(*columns))
        .union(invoice_totals.select(*columns))
    )


def rollover_state(
    accounts: DataFrame,
    worklist: DataFrame,
    campaign_sales: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Return each account's tenure, booked sales for the campaign and worklist state."""
    booked_totals = (
        campaign_sales.filter(col("campaign") == str(campaign))
        .groupBy(col("accountnumber").alias("ledger_number"), "dataset")
        .agg(count("*").alias("booked_rows"), total("awardsales").alias("booked_sales"))
    )
    queue = normalize_accounts(worklist).selectExpr(
        *ACCOUNT_KEY, "loatoassign AS queued_tenure", "currcamp", "lastcampend"
    )
    joined = normalize_accounts(accounts).join(
        booked_totals, LEDGER_ACCOUNT_KEY, "left"
    )
    return joined.join(queue.distinct(), ACCOUNT_NUMBER_FIRST_KEY, "left").select(
        *ACCOUNT_KEY,
        "loatoassign",
        coalesce_zero("booked_rows").alias("booked_rows"),
        to_money(coalesce_zero("booked_sales")).alias("booked_sales"),
        *queue.columns[len(ACCOUNT_KEY) :],
    )
