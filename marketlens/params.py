"""Domain parameters of the market model.

Every literal that decides which rows count (states, land-use codes, zoning
prefixes, date windows, thresholds, feature lists) lives here, in one frozen
object, so a job can be rerun for another region or period without code edits.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The four states the company sells in.
TARGET_STATES = ("OR", "WA", "ID", "MT")

# Assessor land-use codes that count as residential supply.
RESIDENTIAL_LAND_USES = (
    "Agricultural / Rural (General)",
    "Duplex (2 units, any combination)",
    "Residential (General) (Single)",
    "Residential-Vacant Land",
    "Single Family Residential",
    "Single Family Residential (Assumed)",
    "Single Family Residential w/ADU",
    "Townhouse (Residential)",
    "Triplex (3 units, any combination)",
    "Vacant Land - Unspecified Improvement",
    "Vacant Land (General)",
)

# Residential zoning prefixes: the first two characters of the zoning code
# after removing hyphens. Case and blanks count ('E ' and 'A ' end in a blank).
RESIDENTIAL_ZONING_PREFIXES = (
    "UR", "TR", "TC", "SZ", "SR", "SF", "RU", "RS", "RR", "RP", "RL", "RD", "RC",
    "RA", "R7", "R5", "R2", "R1", "MX", "MU", "LM", "LD", "FR", "ER", "EF", "EC",
    "E6", "E4", "E3", "E2", "AR", "AG", "AF", "AC", "A1", "A", "E ", "A ",
)

# County overrides for places whose county name is wrong in the place lookup:
# (lower-cased place name, state) -> county.
COUNTY_OVERRIDES = (
    ("halvering", "OR", "Lintel"),
    ("mossbury", "OR", "Quarrow"),
    ("sarnet", "OR", "Vellum"),
)

# Assessor city spellings mapped to the market spelling (both lower-cased).
PARCEL_CITY_FIXES = (("fort d avril", "fort d'avril"),)

# The six interpretable features of the linear model.
LINEAR_FEATURES = (
    "percsublot",
    "percprodbuilder",
    "popgrowth2010",
    "medfamincome",
    "builder_presence",
    "homecity",
)


@dataclass(frozen=True)
class MarketParams:
    """Parameters of the market feature and target jobs."""

    states: tuple[str, ...] = TARGET_STATES
    city_level: str = "City"
    county_suffix: str = " County"
    county_overrides: tuple[tuple[str, str, str], ...] = COUNTY_OVERRIDES
    parcel_city_fixes: tuple[tuple[str, str], ...] = PARCEL_CITY_FIXES
    residential_land_uses: tuple[str, ...] = RESIDENTIAL_LAND_USES
    zoning_prefixes: tuple[str, ...] = RESIDENTIAL_ZONING_PREFIXES
    small_lot_sqft: float = 10890.0
    permit_start: dt.date = dt.date(2022, 8, 1)
    permit_end: dt.date = dt.date(2025, 8, 1)
    permit_status: str = "Approved"
    permit_class: str = "Residential"
    permit_type: str = "Single Family Residence"
    price_key_prefix: str = "geoId/"
    price_past_date: dt.date = dt.date(2019, 7, 31)
    price_now_date: dt.date = dt.date(2025, 7, 31)
    # Sales target.
    cancelled_status: str = "Cancelled"
    sale_type_pattern: str = "Residential|Regular"
    min_closed: dt.datetime = dt.datetime(2000, 1, 1)
    min_sales: int = 6
    # Training table.
    home_city: str = "brennock"
    permit_fill: tuple[str, ...] = ("totalpermits", "prodbuilderpermits", "percprodbuilder")
    performer_threshold: int = 20
    snapshot_cutoff: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 59, 999999)
    # Years whose sales the yearly forecast predicts; its fits learn from first_fit_year on.
    forecast_years: tuple[int, ...] = (2022, 2023, 2024, 2025)
    first_fit_year: int = 2021
    # The last forecast year isn't over yet, so its sales aren't compared.
    open_year: int | None = 2025
    # Folder of published model tables; runs load them from there instead of building them from the inputs.
    model_tables: str | None = None


@dataclass(frozen=True)
class ModelParams:
    """Parameters of the split and the models."""

    seed: int = 100
    test_share: float = 0.15
    linear_features: tuple[str, ...] = LINEAR_FEATURES
    num_trees: int = 200
    max_depth: int = 30
    max_bins: int = 64
    min_instances_per_node: int = 1
    permutation_repeats: int = 10
    # memory (MB) shared by the tasks that grow trees; None takes an eighth of
    # the JVM heap the session names. It does not change a tree, only how early
    # its rows are dealt out to tasks that finish its parts.
    fit_memory_mb: int | None = None
    extra: dict = field(default_factory=dict)


DEFAULT_MARKET = MarketParams()
DEFAULT_MODEL = ModelParams()
