"""Yearly property panel: snapshots of lagged values, stacked training rows and
year-by-year ageing of feature rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Per-property facts that do not change by year, in panel order.
STATIC_COLUMNS = [
    "YEAR_BUILT", "BIG_IMPROVEMENT_YEAR", "LATITUDE", "LONGITUDE", "MIN_DISTANCE_LIBRARY_METERS",
    "COMMUNITY_CENTRE_DISTANCE_METERS", "CLOSEST_DOG_PARK_METERS", "CLOSEST_HOMELESS_SHELTER",
    "CLOSEST_PUBLIC_ART", "CLOSEST_RAPID_TRANSIST", "CLOSEST_BUS_STOPS", "SCHOOL_DISTANCE",
    "PARK_DISTANCE", "PARK_AREA_HECTARES", "CULTURAL_SPACE_YEAR", "CULTURAL_SPACE_DISTANCE",
]
FIRST_YEAR, LAST_YEAR = 2006, 2024
TARGETS = ["IMPROVEMENT_VALUE", "LAND_VALUE"]


def improvement(year: int) -> str:
    return f"CURRENT_IMPROVEMENT_VALUE_{year}"


def land(year: int) -> str:
    return f"CURRENT_LAND_VALUE_{year}"


def occupancy(year: int) -> str:
    return f"Count_Per_Year_{year}"


def lag_columns(lookback: int) -> list[str]:
    """``k_YEAR_AGO_IMPROVEMENT_VALUE`` and ``k_YEAR_AGO_LAND_VALUE``, oldest first."""
    out = []
    for k in range(lookback, 0, -1):
        out += [f"{k}_YEAR_AGO_IMPROVEMENT_VALUE", f"{k}_YEAR_AGO_LAND_VALUE"]
    return out


def feature_columns(lookback: int = 5, static_cols: Sequence[str] = STATIC_COLUMNS) -> list[str]:
    """Model inputs: ``YEAR``, the static columns, the lags and ``OCCUPANCY``."""
    return ["YEAR", *static_cols, *lag_columns(lookback), "OCCUPANCY"]


def panel_schema(first: int = FIRST_YEAR, last: int = LAST_YEAR,
                 static_cols: Sequence[str] = STATIC_COLUMNS) -> T.StructType:
    """The wide panel layout: id, static doubles, then value, value, count per year."""
    fields = [T.StructField("property_id", T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in static_cols]
    for y in range(first, last + 1):
        fields += [T.StructField(improvement(y), T.DoubleType()), T.StructField(land(y), T.DoubleType()),
                   T.StructField(occupancy(y), T.LongType())]
    return T.StructType(fields)


def _check_year(panel: DataFrame, year: int, lookback: int) -> None:
    if lookback < 0:
        raise ValueError("lookback must be at least 0")
    needed = [improvement(year), land(year), occupancy(year - 1)]
    for k in range(1, lookback + 1):
        needed += [improvement(year - k), land(year - k)]
    missing = [c for c in needed if c not in panel.columns]
    if missing:
        raise ValueError(f"year {year} with lookback {lookback} needs missing columns: {missing[:4]}")


def _snapshot_columns(year: int, lookback: int, static_cols: Sequence[str]) -> dict[str, Column]:
    cols: dict[str, Column] = {"property_id": F.col("property_id"), "YEAR": F.lit(year).cast("int")}
    cols.update({c: F.col(c) for c in static_cols})
    for k in range(lookback, 0, -1):
        cols[f"{k}_YEAR_AGO_IMPROVEMENT_VALUE"] = F.col(improvement(year - k))
        cols[f"{k}_YEAR_AGO_LAND_VALUE"] = F.col(land(year - k))
    cols["OCCUPANCY"] = F.col(occupancy(year - 1)).cast("bigint")
    cols["IMPROVEMENT_VALUE"] = F.col(improvement(year))
    cols["LAND_VALUE"] = F.col(land(year))
    return cols


def complete_rows(panel: DataFrame) -> DataFrame:
    """Properties with no null in any column."""
    return panel.na.drop(how="any")


def year_snapshot(panel: DataFrame, year: int, lookback: int = 5,
                  static_cols: Sequence[str] = STATIC_COLUMNS) -> DataFrame:
    """One feature-and-label row per property for ``year``; an error if a needed
    year column is missing. A single projection: no shuffle."""
    _check_year(panel, year, lookback)
    cols = _snapshot_columns(year, lookback, static_cols)
    return panel.select(*[c.alias(n) for n, c in cols.items()])


def stack_years(panel: DataFrame, years: Sequence[int] = (2013, 2017, 2024), lookback: int = 5,
                static_cols: Sequence[str] = STATIC_COLUMNS) -> DataFrame:
    """The snapshots of several years as one table, produced in a single scan of the
    panel: each row emits one struct per year, which is then exploded."""
    for y in years:
        _check_year(panel, y, lookback)
    names = list(_snapshot_columns(years[0], lookback, static_cols))
    structs = [F.struct(*[c.alias(n) for n, c in _snapshot_columns(y, lookback, static_cols).items()])
               for y in years]
    return panel.select(F.inline(F.array(*structs))).select(*names)


def advance_year(rows: DataFrame, lookback: int = 5, static_cols: Sequence[str] = STATIC_COLUMNS,
                 current: Sequence[str] = TARGETS) -> DataFrame:
    """Ages feature rows by one year: lag k+1 takes lag k, lag 1 takes the row's
    current values, ``YEAR`` goes up by one and occupancy is held. The labels are
    not returned."""
    out: dict[str, Column] = {"property_id": F.col("property_id"), "YEAR": (F.col("YEAR") + 1).cast("int")}
    out.update({c: F.col(c) for c in static_cols})
    imp, lnd = current
    for k in range(lookback, 0, -1):
        if k == 1:
            out["1_YEAR_AGO_IMPROVEMENT_VALUE"] = F.col(imp)
            out["1_YEAR_AGO_LAND_VALUE"] = F.col(lnd)
        else:
            out[f"{k}_YEAR_AGO_IMPROVEMENT_VALUE"] = F.col(f"{k - 1}_YEAR_AGO_IMPROVEMENT_VALUE")
            out[f"{k}_YEAR_AGO_LAND_VALUE"] = F.col(f"{k - 1}_YEAR_AGO_LAND_VALUE")
    out["OCCUPANCY"] = F.col("OCCUPANCY")
    return rows.select(*[c.alias(n) for n, c in out.items()])


def gap_feature_columns(static_cols: Sequence[str] = STATIC_COLUMNS) -> list[str]:
    """What :func:`yearly_values` tells about a year besides its values; never null."""
    near = [f"{side}_{name}" for name in TARGETS for side in ("EARLIER", "YEARS_SINCE", "LATER", "YEARS_UNTIL")]
    return ["YEAR", *static_cols, "OCCUPANCY", *near, *[f"SAME_YEAR_{name}" for name in TARGETS]]


def yearly_values(panel: DataFrame, static_cols: Sequence[str] = STATIC_COLUMNS, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per property and year: both values, null where unknown, and features that incomplete rows have too.

    A value's neighbours are the nearest known ones before and after its year. A
    property without one of them gets the other, and -1 stands for what isn't known at all.
    """
    years = range(first, last + 1)
    known = [F.filter(F.array(*[F.struct(F.lit(y).alias("year"), F.col(column(y)).alias("value")) for y in years]),
                      lambda v: v["value"].isNotNull()) for column in (improvement, land)]
    counts = F.array(*[F.col(occupancy(y)).cast("double") for y in years])
    rows = panel.select("property_id", *[F.coalesce(c, F.lit(-1.0)).alias(c) for c in static_cols], counts.alias("counts"),
                        *[values.alias(name) for name, values in zip(TARGETS, known, strict=True)],
                        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("YEAR"))
    out = {"OCCUPANCY": F.coalesce(F.get("counts", F.col("YEAR") - first), F.lit(-1.0))}
    for name, other in zip(TARGETS, TARGETS[::-1], strict=True):
        before = F.try_element_at(F.filter(name, lambda v: v["year"] < F.col("YEAR")), F.lit(-1))
        after = F.try_element_at(F.filter(name, lambda v: v["year"] > F.col("YEAR")), F.lit(1))
        out |= {f"EARLIER_{name}": F.coalesce(before["value"], after["value"], F.lit(-1.0)),
                f"YEARS_SINCE_{name}": F.coalesce(F.col("YEAR") - before["year"], F.lit(-1)),
                f"LATER_{name}": F.coalesce(after["value"], before["value"], F.lit(-1.0)),
                f"YEARS_UNTIL_{name}": F.coalesce(after["year"] - F.col("YEAR"), F.lit(-1))}
        same = F.try_element_at(F.filter(other, lambda v: v["year"] == F.col("YEAR")), F.lit(1))["value"]
        out[f"SAME_YEAR_{other}"] = F.coalesce(same, F.lit(-1.0))
        out[f"{other}_NOW"] = same
    return (rows.withColumns(out).drop("counts", *TARGETS).withColumnsRenamed({f"{name}_NOW": name for name in TARGETS})
            .select("property_id", *gap_feature_columns(static_cols), *TARGETS))
