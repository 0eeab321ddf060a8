"""Feature stages written as SQL, so they are saved and reloaded with a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer

from tessera.functions.colour import WHITE_D65, XYZ_FROM_RGB
from tessera.operators.weather import PREVIOUS_DAY_STATEMENT


def _lin(c: str) -> str:
    return f"CASE WHEN {c} > 0.04045D THEN pow(({c} + 0.055D) / 1.055D, 2.4D) ELSE {c} / 12.92D END"


def _f(t: str) -> str:
    return f"CASE WHEN {t} > 0.008856D THEN pow({t}, 1.0D / 3.0D) ELSE 7.787D * {t} + 16.0D / 116.0D END"


def lab_statement(passthrough: Sequence[str] = (), r: str = "R", g: str = "G", b: str = "B", scale: float = 255.0) -> str:
    """SQL adding ``labL, labA, labB`` to sRGB channels of 0 to ``scale`` (same formula as
    :func:`tessera.functions.colour.lab_columns`). Every input column is kept
    unless ``passthrough`` names the ones to keep."""
    chans = {k: f"CAST({c} AS DOUBLE) / {float(scale)!r}D" for k, c in (("r", r), ("g", g), ("b", b))}
    lin = {k: _lin(f"({v})") for k, v in chans.items()}
    rows = []
    for row in XYZ_FROM_RGB:
        rows.append(f"({row[0]!r}D * lr + {row[1]!r}D * lg + {row[2]!r}D * lb)")
    inner = (f"SELECT *, {rows[0]} / {WHITE_D65[0]!r}D AS _x, {rows[1]} AS _y, "
             f"{rows[2]} / {WHITE_D65[2]!r}D AS _z FROM (SELECT *, {lin['r']} AS lr, {lin['g']} AS lg, "
             f"{lin['b']} AS lb FROM __THIS__) AS lin")
    keep = ", ".join([*passthrough, r, g, b]) if passthrough else "* EXCEPT (lr, lg, lb, _x, _y, _z)"
    return (f"SELECT {keep}, 116.0D * {_f('_y')} - 16.0D AS labL, "
            f"500.0D * ({_f('_x')} - {_f('_y')}) AS labA, 200.0D * ({_f('_y')} - {_f('_z')}) AS labB "
            f"FROM ({inner}) AS xyz")


def hsv_statement(passthrough: Sequence[str] = (), r: str = "R", g: str = "G", b: str = "B", scale: float = 255.0) -> str:
    """SQL adding ``H, S, V`` to channels of 0 to ``scale`` (extremes via greatest/least)."""
    keep = ", ".join([*passthrough, r, g, b]) if passthrough else "* EXCEPT (_r, _g, _b, _v, _d)"
    complete = "_r IS NOT NULL AND _g IS NOT NULL AND _b IS NOT NULL"
    inner = (f"SELECT *, CASE WHEN {complete} THEN greatest(_r, _g, _b) END AS _v, "
             f"CASE WHEN {complete} THEN greatest(_r, _g, _b) - least(_r, _g, _b) END AS _d "
             f"FROM (SELECT *, CAST({r} AS DOUBLE) / {float(scale)!r}D AS _r, CAST({g} AS DOUBLE) / {float(scale)!r}D AS _g, "
             f"CAST({b} AS DOUBLE) / {float(scale)!r}D AS _b FROM __THIS__) AS s")
    h6 = ("CASE WHEN _r > _g AND _r > _b THEN (_g - _b) / _d "
          "WHEN _g > _b THEN 2.0D + (_b - _r) / _d ELSE 4.0D + (_r - _g) / _d END")
    return (f"SELECT {keep}, CASE WHEN _d = 0 THEN 0.0D WHEN ({h6}) < 0 THEN ({h6}) / 6.0D + 1.0D "
            f"ELSE ({h6}) / 6.0D END AS H, CASE WHEN _d = 0 THEN 0.0D ELSE _d / _v END AS S, _v AS V "
            f"FROM ({inner}) AS hsv")


DAY_OF_YEAR_STATEMENT = "SELECT *, dayofyear(date) AS day FROM __THIS__"


def sql_feature_stage(kind: str, passthrough: Sequence[str] = (), scale: float = 255.0) -> SQLTransformer:
    """A ``SQLTransformer`` for ``lab``, ``hsv``, ``day`` or ``previous_day`` features; colour channels run from 0 to ``scale``."""
    statements = {
        "lab": lambda: lab_statement(passthrough, scale=scale),
        "hsv": lambda: hsv_statement(passthrough, scale=scale),
        "day": lambda: DAY_OF_YEAR_STATEMENT,
        "previous_day": lambda: PREVIOUS_DAY_STATEMENT,
    }
    if kind not in statements:
        raise ValueError(f"unknown feature stage {kind!r}")
    return SQLTransformer(statement=statements[kind]())
