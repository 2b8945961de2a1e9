"""Report configuration: data week, products, thresholds and email addresses."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from fieldrx.functions.periods import Period, months_ending

LEVELS = ("region", "district", "territory")
LEVEL_CODES = {
    "region": "reg_number",
    "district": "dist_number",
    "territory": "terr_number",
}

# Names and codes of the fallback area (no match in the ZIP alignment) and the national area.
UNASSIGNED = "*Unassigned"
UNASSIGNED_CODE = "0"
NATION = "National"
NATION_CODE = "10000"

# Label for a rollup total across all values of a column.
ALL = "ALL"

PRODUCT_CLASSES = {
    "rapid": ("RA1", "RA2", "RA3", "RA4", "RA5", "RA6"),
    "long": ("LA1", "LA2", "LA3"),
    "oral": ("OR1", "OR2", "OR3", "OR4"),
    "cgm": ("CG1", "CG2"),
}


@dataclass(frozen=True)
class MailSettings:
    """Email addresses and message text that do not come from a roster or template."""

    sender: str = "reports@example.com"
    region_to: tuple[str, ...] = ("sales.head@example.com",)
    region_cc: tuple[str, ...] = ("analytics@example.com", "sales.ops@example.com")
    national_to: tuple[str, ...] = ("national.leads@example.com",)
    test_to: tuple[str, ...] = ("qa.one@example.com", "qa.two@example.com")
    call_plan_subject: str = "PCP Rx Report"
    call_plan_body: str = (
        "Attached is the recent prescribing of your primary-care targets."
    )


@dataclass(frozen=True)
class Settings:
    """Report scope and business rules. Derive variants with ``dataclasses.replace``.

    Attributes:
        data_week: Last day of the reporting week. All weeks end on the same weekday.
        report_months: ``yyyyMM`` labels of the month columns. Defaults to the last twelve months.
        market_products: The basket against which the focus product's share is measured.
        new_writer_weeks: Lookback window. A writer is new if it contains no earlier active week.
        trend_band_percent: A trend is flat if the weekly average changes by less than this.
        territory_rank_limit: Exclusive upper bound on the ranks listed on territory sheets.
        top_rank: Inclusive rank cutoff for a territory's top prescribers.
        restricted_weekly_scripts: A restricted prescriber outside the top ranks is listed only if
            their average weekly focus scripts exceed this threshold.
        list_all_restricted: List restricted prescribers, masked, regardless of rank or volume.
        strict_privacy: Also mask restricted prescribers' share, trends and call plan metrics,
            and exclude these prescribers from the new-writer sheets.
        gapless_ranks: Rank only visible prescribers on the writer lists, so that gaps in the
            ranking cannot reveal a masked prescriber's position.
        unplaced_region: Region shown on writer sheets for prescribers with no ZIP alignment match.
        trial_region, trial_district: The areas that a trial run covers.
    """

    data_week: date = date(2024, 6, 14)
    report_months: tuple[str, ...] | None = None

    focus_product: str = "RA1"
    market_products: tuple[str, ...] = PRODUCT_CLASSES["rapid"]
    retired_products: tuple[str, ...] = ("OLD1",)
    product_classes: dict[str, tuple[str, ...]] = field(
        default_factory=PRODUCT_CLASSES.copy
    )

    year_weeks: int = 52
    quarter_weeks: int = 13
    new_writer_weeks: int = 104
    trend_band_percent: int = 3

    territory_rank_limit: int = 10_000
    top_rank: int = 10
    restricted_weekly_scripts: int = 1
    list_all_restricted: bool = False
    strict_privacy: bool = False
    gapless_ranks: bool = False

    file_prefix: str = "Writers"
    focus_label: str = "Focus"
    unplaced_region: str = UNASSIGNED
    trial_region: str = "Eastmark"
    trial_district: str = "Harbor Metro"
    mail: MailSettings = MailSettings()

    def __post_init__(self) -> None:
        if self.focus_product not in self.market_products:
            raise ValueError(
                f"the market basket lacks the focus product {self.focus_product!r}"
            )
        if not 0 < self.quarter_weeks < self.year_weeks:
            raise ValueError(
                "the quarter must be at least a week long and shorter than the year"
            )

    @property
    def week(self) -> Period:
        return Period.weeks_ending(self.data_week, 1)

    @property
    def quarter(self) -> Period:
        return Period.weeks_ending(self.data_week, self.quarter_weeks)

    @property
    def year(self) -> Period:
        return Period.weeks_ending(self.data_week, self.year_weeks)

    @property
    def months(self) -> dict[str, Period]:
        """The report months keyed by label, oldest first and truncated at the data week."""
        labels = self.report_months
        if labels is None:
            labels = months_ending(self.data_week, 12)
        return {
            label: Period.month(label).until(self.data_week) for label in sorted(labels)
        }

    @property
    def month_columns(self) -> list[str]:
        return [f"focus_{label}" for label in self.months]

    @property
    def rival_products(self) -> tuple[str, ...]:
        return tuple(
            code for code in self.market_products if code != self.focus_product
        )

    @property
    def classified_products(self) -> tuple[str, ...]:
        return tuple(code for codes in self.product_classes.values() for code in codes)

    def weeks_earlier(self, weeks: int) -> Settings:
        """Return a copy with ``data_week`` shifted back by ``weeks`` and default report months."""
        return replace(
            self, data_week=self.data_week - timedelta(weeks=weeks), report_months=None
        )


DEFAULTS = Settings()
