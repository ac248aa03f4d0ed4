"""Explicit schemas of the input tables.

Inputs are read with these schemas rather than inferred ones, so a file with a
missing or retyped column fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()
TS, DATE = T.TimestampNTZType(), T.DateType()

PLACES = _schema(("geoid", S), ("geoname", S), ("countyname", S), ("state", S), ("geolevel", S))

HOME_SALES = _schema(
    ("sale_id", L), ("status", S), ("type", S), ("city", S), ("state", S),
    ("closed_date", TS), ("recorded_at", TS), ("sale_price", D))

NEARBY_AREAS = _schema(("city", S), ("state", S), ("city_alt", S))

PARCELS = _schema(
    ("parcel_id", L), ("city", S), ("stateorprovince", S), ("standardizedlandusecode", S),
    ("zoning", S), ("assessedlandvalue", D), ("marketvalueland", D), ("totalmarketvalue", D),
    ("taxamount", D), ("assessedimprovementvalue", D), ("marketvalueimprovement", D),
    ("lotsizeacres", D), ("lotsizesquarefeet", D))

PERMITS = _schema(
    ("permit_id", L), ("city_geoid", S), ("builder", S), ("permitstatus", S), ("class", S),
    ("type", S), ("state", S), ("permitdate", DATE), ("received_at", TS))

PRICE_REPORTS = _schema(("geoid_sk", S), ("reportdate", DATE), ("medianhomeprice", D))

DEMOGRAPHICS = _schema(
    ("geoid", S), ("geolevel", S), ("state", S), ("householdsize", D), ("housingunits", D),
    ("housingunits_occupied", D), ("population", D), ("population2010", D),
    ("population_5yrprojected", D), ("mfi", D))

# Household attribute groups, in file order.
HOUSEHOLD_ATTRIBUTES: tuple[tuple[str, T.DataType], ...] = (
    ("dwellingtype", S), ("householdrank", L), ("numberofadults", D),
    ("generationsinhousehold", L), ("youngadultinhousehold", S), ("senioradultinhousehold", S),
    ("maritalstatus", S), ("singleparent", S), ("childrenpresent", S), ("collegegraduate", S),
    ("christianfamilies", S), ("businessowner", S), ("soho", S), ("petowner", S),
    ("boatowner", S), ("rvowner", S), ("networth", D), ("networthrange", S), ("millionaire", S),
    ("unsecuredcreditcapacity", D), ("unsecuredcreditcapacityrange", S),
    ("discretionaryincome", D), ("discretionaryincomerange", S), ("donorcapacity", D),
    ("donorcapacityrange", S), ("investmentpropertiesowned", L),
    ("estimatedareacreditrating", S), ("homevalue", D), ("homevaluerange", S),
    ("medianhomevalue", D), ("medianhomevaluerange", S), ("recenthomebuyer", S),
    ("newhomeownerflag", S), ("homeassessedvalue", S), ("donorcharitable", S),
    ("valuehunter", S), ("homeimprovementdiy", S), ("apparelmensbigtall", S),
    ("grandchildren", S), ("educationonline", S), ("photography", S), ("collectoravid", S),
)

HOUSEHOLDS = _schema(("household_id", L), ("city", S), ("state", S), *HOUSEHOLD_ATTRIBUTES)

BUILDER_PRESENCE = _schema(("state", S), ("county", S), ("city", S), ("hhpresence", D))

BUILDERS = _schema(("builder", S), ("production", B))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "places": PLACES,
    "home_sales": HOME_SALES,
    "nearby_areas": NEARBY_AREAS,
    "parcels": PARCELS,
    "permits": PERMITS,
    "price_reports": PRICE_REPORTS,
    "demographics": DEMOGRAPHICS,
    "households": HOUSEHOLDS,
    "builder_presence": BUILDER_PRESENCE,
    "builders": BUILDERS,
}
