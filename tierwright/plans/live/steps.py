"""Intermediate steps of the live KPI calculations, for tracing how an account's values were derived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from tierwright.defaults import RUN_DATE
from tierwright.domain import ACCOUNT_KEY, LIVE_KPIS, Kpi
from tierwright.functions import campaigns, cycles, ladder
from tierwright.functions.money import coalesce_zero
from tierwright.operators import live, population, sales, settings
from tierwright.operators.journal import with_campaign_attributes
from tierwright.operators.snapshot import has_row, unpivot_to_snapshot, with_stored_kpis
from tierwright.plans.live.jobs import account_scorecard
from tierwright.sources.tables import read_table, read_tables


def _read_queue_and_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    worklist, *other_tables = read_tables(spark, data_dir, "worklist", *table_names)
    return [live.prepare_queue(worklist), *other_tables]


def normalize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked sales with both the normalized account number used by the KPI tables and the padded original."""
    df = population.normalize_accounts(read_table(spark, data_dir, "campaign_sales"))
    return df.select(*ACCOUNT_KEY, "ledger_number", "campaign", "awardsales")


def campaign_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each queued account's open campaign within its quarter and year."""
    (queue,) = _read_queue_and_tables(spark, data_dir)
    return with_campaign_attributes(
        queue.select(*ACCOUNT_KEY, "campaign"), "campaign"
    ).drop("campaign_index")


def campaign_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued account's previous, next and tenure-start campaigns, relative to its open campaign."""
    (queue,) = _read_queue_and_tables(spark, data_dir)
    return queue.select(
        *ACCOUNT_KEY,
        "campaign",
        campaigns.shift("campaign", -1).alias("previous_campaign"),
        campaigns.shift("campaign", 1).alias("next_campaign"),
        campaigns.shift("campaign", -col("loatoassign")).alias("tenure_start"),
    )


def appointment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued account's appointment month, which identifies its newcomer cycle."""
    (queue,) = _read_queue_and_tables(spark, data_dir)
    return queue.select(
        *ACCOUNT_KEY,
        "purpose",
        campaigns.month(campaigns.index("purpose")).alias("appointment_month"),
    )


def kpi_lookup(
    spark: SparkSession, data_dir: str, code: str = Kpi.CURRENT_CYCLE.value
) -> DataFrame:
    """Look up one stored KPI for each queued account, and flag whether its snapshot row exists."""
    queue, snapshot = _read_queue_and_tables(spark, data_dir, "kpi_snapshot")
    kpi = Kpi(code)
    df = with_stored_kpis(queue, snapshot, kpi)
    return df.select(
        *ACCOUNT_KEY,
        col(kpi.column).alias("stored_value"),
        has_row(kpi).alias("is_stored"),
    )


def kpi_rows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Unpivot the scorecard into the snapshot rows that a refresh would write."""
    return unpivot_to_snapshot(account_scorecard(spark, data_dir, run_date), LIVE_KPIS)


def inactivity_cutoff(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each queued account's last recorded invoice time and the cutoff at or before which it implies dormancy."""
    df = settings.with_inactivity_cutoff(
        *_read_queue_and_tables(spark, data_dir, "market_params"), run_date
    )
    return df.select(*ACCOUNT_KEY, "lastinvoice", "cutoff")


def recent_invoice_flag(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag whether each queued account has a purchase in the journal after the inactivity cutoff."""
    df = sales.with_recent_purchase(
        *_read_queue_and_tables(spark, data_dir, "invoices", "market_params"), run_date
    )
    return df.select(*ACCOUNT_KEY, "bought_recently")


def sales_window_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of closed campaigns that counts toward each queued account's current cycle."""
    queue, snapshot = _read_queue_and_tables(spark, data_dir, "kpi_snapshot")
    window_start = cycles.sales_window_start("current_cycle")
    df = with_stored_kpis(queue, snapshot, Kpi.CURRENT_CYCLE)
    return df.select(*ACCOUNT_KEY, window_start.alias("window_start"), "lastcampend")


def closed_sales_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portion of each queued account's achieved sales that comes from closed campaigns."""
    queue, snapshot, campaign_sales = _read_queue_and_tables(
        spark, data_dir, "kpi_snapshot", "campaign_sales"
    )
    df = with_stored_kpis(queue, snapshot, Kpi.CURRENT_CYCLE)
    return live.with_closed_sales(df, queue, campaign_sales).select(
        *ACCOUNT_KEY, "closed_sales"
    )


def open_campaign_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portion of each queued account's achieved sales that comes from the open campaign's invoices."""
    queue, invoices = _read_queue_and_tables(spark, data_dir, "invoices")
    df = live.with_open_sales(queue, queue, invoices)
    return df.select(
        *ACCOUNT_KEY,
        "campaign",
        coalesce_zero("open_invoices").alias("open_invoices"),
        "open_sales",
    )


def _read_quarter_sales_with_rungs(spark: SparkSession, data_dir: str) -> DataFrame:
    campaign_sales, tier_ladder = read_tables(
        spark, data_dir, "campaign_sales", "tier_ladder"
    )
    return settings.with_quarter_rungs(
        sales.sales_per_quarter(campaign_sales), tier_ladder
    )


def ladder_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier each account qualifies for per quarter, based on its booked sales."""
    tier = ladder.assign_tier("amount").alias("tier")
    return _read_quarter_sales_with_rungs(spark, data_dir).select(
        *ACCOUNT_KEY, "period", "amount", tier
    )


def ladder_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest tier threshold above each account's booked sales per quarter."""
    next_threshold = ladder.next_threshold("amount").alias("next_threshold")
    return _read_quarter_sales_with_rungs(spark, data_dir).select(
        *ACCOUNT_KEY, "period", "amount", next_threshold
    )


def campaign_end_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end date of each queued account's open campaign, and the following day."""
    df = settings.with_campaign_end(
        *_read_queue_and_tables(spark, data_dir, "campaign_calendar"), "campaign"
    )
    return df.select(
        *ACCOUNT_KEY, "campaign", "enddate", date_add("enddate", 1).alias("day_after")
    )
