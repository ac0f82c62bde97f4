"""Referential integrity and configuration checks for source data that makes KPI rules skip or misclassify accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY, Kpi
from tierwright.functions.accounts import normalize_account_number
from tierwright.operators.merge import union_all
from tierwright.operators.population import normalize_accounts
from tierwright.operators.settings import with_inactivity_limit
from tierwright.operators.skew import join_lookup
from tierwright.operators.snapshot import filter_kpis
from tierwright.schemas import SOURCE_TABLES
from tierwright.scratch import materialize

# Table -> (account number column, orphan check name, padding check name). An orphan matches no account; a padding
# mismatch matches only after trimming. Padding is checked only in the tables used to look up live sales.
_ACCOUNT_FOREIGN_KEYS = {
    "worklist": ("accountnumber", "worklist_orphan", None),
    "invoices": ("invoiceaccount", "invoice_orphan", "invoice_padding"),
    "campaign_sales": ("accountnumber", "sales_orphan", "sales_padding"),
    "kpi_snapshot": ("accountnumber", "snapshot_orphan", None),
}

AUDITED_TABLES = (
    "accounts",
    *_ACCOUNT_FOREIGN_KEYS,
    "org_units",
    "tier_ladder",
    "market_params",
)


def run_integrity_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per source row (as JSON) and failed check. `tables` must contain all `AUDITED_TABLES`."""
    return union_all(
        [*_check_account_references(tables), *_check_reference_data(tables)]
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    return findings.groupBy("dataset", "check_name").agg(
        count("*").alias("failing_rows")
    )


def _build_findings(df: DataFrame, table: str, check: str | Column) -> DataFrame:
    source_row = to_json(struct(*SOURCE_TABLES[table].names))
    return df.select(
        "dataset",
        lit(check).alias("check_name"),
        lit(table).alias("source_table"),
        source_row.alias("source_row"),
    )


def _check_account_references(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Validate each distinct account number once, then join the invalid ones back to their source rows."""
    join_keys = ["dataset", "number"]
    keyed_tables = {
        name: tables[name].withColumn("number", coalesce(column, lit("")))
        for name, (column, _, _) in _ACCOUNT_FOREIGN_KEYS.items()
    }
    account_master = normalize_accounts(tables["accounts"]).select(
        *ACCOUNT_KEY, "ledger_number"
    )
    mismatched_keys = (
        union_all([df.select(*join_keys) for df in keyed_tables.values()])
        .distinct()
        .withColumn("accountnumber", normalize_account_number("number"))
        .join(account_master, ACCOUNT_NUMBER_FIRST_KEY, "left")
        .filter(~equal_null("number", "ledger_number"))
        .select(*join_keys, isnull("ledger_number").alias("is_orphan"))
    )
    mismatched_keys = materialize(mismatched_keys, "suspect-numbers")
    findings = []
    for name, (_, orphan_check, padding_check) in _ACCOUNT_FOREIGN_KEYS.items():
        invalid_keys = (
            mismatched_keys if padding_check else mismatched_keys.filter("is_orphan")
        )
        df = join_lookup(keyed_tables[name], invalid_keys, join_keys)
        findings.append(
            _build_findings(
                df, name, when(col("is_orphan"), orphan_check).otherwise(padding_check)
            )
        )
    return findings


def _check_reference_data(tables: dict[str, DataFrame]) -> list[DataFrame]:
    accounts = tables["accounts"]
    tiers = tables["tier_ladder"]
    units = tables["org_units"].selectExpr(
        "dataset", "unitlevel AS grouplevel", "levelcode AS groupcode"
    )
    missing_unit = accounts.join(units, units.columns, "left_anti")

    cycles = filter_kpis(tables["kpi_snapshot"], Kpi.CURRENT_CYCLE).filter(
        "kpi_val_nr IS NOT NULL"
    )
    with_cycle = cycles.selectExpr("dataset", "accountnumber AS number")
    keyed_accounts = accounts.withColumn(
        "number", normalize_account_number("accountnumber")
    )
    missing_cycle = keyed_accounts.join(with_cycle, with_cycle.columns, "left_anti")
    missing_tiers = cycles.withColumn("cycle_id", col("kpi_val_nr")).join(
        tiers, ["dataset", "cycle_id"], "left_anti"
    )

    window = (
        Window.partitionBy("dataset", "cycle_id")
        .orderBy("rep_segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_increasing = tiers.withColumn(
        "below", F.max("sales_threshold").over(window)
    ).filter("sales_threshold <= below")
    missing_limit = with_inactivity_limit(
        tables["worklist"], tables["market_params"]
    ).filter(isnull("limit_days"))
    return [
        _build_findings(missing_unit, "accounts", "unknown_unit"),
        _build_findings(missing_cycle, "accounts", "no_stored_cycle"),
        _build_findings(missing_tiers, "kpi_snapshot", "no_ladder"),
        _build_findings(non_increasing, "tier_ladder", "ladder_not_rising"),
        _build_findings(missing_limit, "worklist", "no_inactivity_limit"),
    ]
