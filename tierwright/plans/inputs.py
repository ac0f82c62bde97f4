"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from tierwright.operators.orders import accepted
from tierwright.operators.population import mailplan_accounts
from tierwright.sources.outputs import TYPED_ORDERS
from tierwright.sources.store import Store
from tierwright.sources.tables import read_table, read_tables


def read_accepted_orders(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Read valid order records. If `data_dir` is an `order_ingest` output, use its typed orders to avoid reparsing."""
    store = Store(spark, data_dir, market=market)
    if store.holds(TYPED_ORDERS):
        return store.read(TYPED_ORDERS)
    return accepted(read_table(spark, data_dir, "shop_orders", market))


def read_close_inputs(
    spark: SparkSession,
    data_dir: str,
    mailplan: str,
    market: str | None,
    *table_names: str
) -> list[DataFrame]:
    """Return the mail plan's accounts, followed by the requested tables."""
    accounts, org_units, *tables = read_tables(
        spark, data_dir, "accounts", "org_units", *table_names, market=market
    )
    return [mailplan_accounts(accounts, org_units, mailplan), *tables]
