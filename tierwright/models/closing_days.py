"""Infer each account's actual campaign close dates from invoices, since the calendar only has the earliest date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    datediff,
    explode,
    lit,
    max_by,
    struct,
)

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY
from tierwright.functions import campaigns
from tierwright.operators.population import normalize_accounts
from tierwright.operators.settings import with_campaign_end
from tierwright.scratch import materialize

# No unit closes a campaign later than this many days after the calendar's end date.
MAX_DELAY_DAYS = 31

_SCHEDULE_KEY = ["dataset", "schedule"]


def closing_delays(
    purchases: DataFrame, accounts: DataFrame, org_units: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Estimate each account's `delay`: the days from a campaign's calendar end date until its unit closes it.

    Purchases are booked to the ended campaign until the close date, and to the next one afterwards. The estimate is
    the cutoff that best separates the two groups, or 0 without evidence. Units on the same mail plan close together,
    so their purchases are pooled. `purchases` must have `day` and `campaign_index` columns.
    """
    mail_plans = org_units.selectExpr(
        "dataset", "unitlevel AS grouplevel", "levelcode AS groupcode", "mailplan"
    )
    unit_schedule = concat_ws(" ", lit("unit"), "grouplevel", "groupcode")
    schedules = normalize_accounts(accounts).join(
        mail_plans, mail_plans.columns[:-1], "left"
    )
    schedules = schedules.select(
        *ACCOUNT_KEY,
        coalesce(concat(lit("plan "), "mailplan"), unit_schedule).alias("schedule")
    )

    # Compare each purchase with the end dates of both its own campaign and the previous one.
    exploded = purchases.withColumn("moved_on", explode(array(lit(0), lit(1))))
    votes = (
        with_campaign_end(
            exploded, calendar, campaigns.label(col("campaign_index") - col("moved_on"))
        )
        .withColumn("delay", datediff("day", "enddate"))
        .filter(col("delay").between(1, MAX_DELAY_DAYS))
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY, "delay")
        .agg(F.sum(1 - 2 * col("moved_on")).alias("votes"))
    )
    schedule_delays = (
        votes.join(schedules, ACCOUNT_NUMBER_FIRST_KEY)
        .groupBy(*_SCHEDULE_KEY, "delay")
        .agg(F.sum("votes").alias("votes"))
        .withColumn(
            "lead",
            F.sum("votes").over(Window.partitionBy(*_SCHEDULE_KEY).orderBy("delay")),
        )
        .filter("lead > 0")
        .groupBy(*_SCHEDULE_KEY)
        .agg(max_by("delay", struct("lead", -col("delay"))).alias("delay"))
    )
    account_delays = schedules.join(
        materialize(schedule_delays, "closing-delays"), _SCHEDULE_KEY, "left"
    )
    return account_delays.select(*ACCOUNT_KEY, coalesce("delay", lit(0)).alias("delay"))
