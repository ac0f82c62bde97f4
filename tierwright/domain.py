"""Key columns, KPI codes and campaign calendar arithmetic for run parameters."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import StrEnum

# Account numbers and unit codes are not unique across markets, so every key includes the market (`dataset`).
ACCOUNT_KEY = ["dataset", "accountnumber"]
# The same key, reordered for grouping and joins. Spark sorts fastest with a high-cardinality leading column.
ACCOUNT_NUMBER_FIRST_KEY = ["accountnumber", "dataset"]
UNIT_KEY = ["dataset", "unitlevel", "levelcode"]
SNAPSHOT_KEY = [*ACCOUNT_KEY, "kpi_cd"]
HISTORY_KEY = [*SNAPSHOT_KEY, "campaign"]
ORDER_KEY = ["marketCode", "sourceOrderId"]

CAMPAIGN_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"


class Kpi(StrEnum):
    """KPI codes as stored in the snapshot and history tables."""

    CURRENT_CYCLE = "CURR_CYCL_ID_NR"
    PREVIOUS_CYCLE = "PRV_CYCL_ID_NR"
    ACHIEVED_SALES = "ACHVD_SLS_AMT"
    ACHIEVED_TIER = "ACHVD_SGMT_LVL_CD"
    NEXT_TIER_GAP = "NXT_LVL_SLS_AMT"
    NEXT_TIER_DATE = "NEW_SGMT_LVL_DT"
    QUALIFIED_SALES = "QLFD_SLS_AMT"
    OFFICIAL_TIER = "SEGMENT"
    FIRST_TIME_TIER = "FT_SGMT_LVL_CD"

    @property
    def column(self) -> str:
        """Name of the column that holds this KPI in a wide account row."""
        return self.name.lower()

    @property
    def is_text(self) -> bool:
        return self is Kpi.NEXT_TIER_DATE


# Live KPIs track day-to-day sales; review KPIs are computed at campaign close.
REVIEW_KPIS = (Kpi.QUALIFIED_SALES, Kpi.OFFICIAL_TIER, Kpi.FIRST_TIME_TIER)
LIVE_KPIS = tuple(kpi for kpi in Kpi if kpi not in REVIEW_KPIS)


@dataclass(frozen=True, order=True)
class Campaign:
    """One of a year's twelve sales periods, indexed from January of year 0."""

    index: int

    @classmethod
    def parse(cls, campaign: str | Campaign) -> Campaign:
        if isinstance(campaign, Campaign):
            return campaign
        if not isinstance(campaign, str) or not re.fullmatch(
            CAMPAIGN_PATTERN, campaign
        ):
            raise ValueError(f"{campaign!r} is not a campaign; expected YYYY-MM")
        year, month = map(int, campaign.split("-"))
        return cls(year * 12 + month - 1)

    def __str__(self) -> str:
        return f"{self.index // 12:04d}-{self.index % 12 + 1:02d}"

    def __add__(self, offset: int) -> Campaign:
        return Campaign(self.index + offset)

    def __sub__(self, offset: int) -> Campaign:
        return Campaign(self.index - offset)

    @property
    def quarter(self) -> int:
        return self.index % 12 // 3 + 1

    @property
    def ends_quarter(self) -> bool:
        return self.index % 3 == 2


def parse_quarter_end(campaign: str | Campaign) -> Campaign:
    """Parse a campaign that identifies a quarter, validating that it is the quarter's last campaign."""
    parsed = Campaign.parse(campaign)
    if not parsed.ends_quarter:
        raise ValueError(f"{parsed} is not the last campaign of a quarter")
    return parsed


# Tiers assigned before this campaign came from a legacy model and never count as reached.
MODEL_START = Campaign.parse("2021-03")
