"""Colour-space expressions: sRGB to CIELAB (D65) and HSV, and CIELAB back to sRGB."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# sRGB (linear) to CIE XYZ matrix, rows X, Y, Z.
XYZ_FROM_RGB = [
    [0.412453, 0.357580, 0.180423],
    [0.212671, 0.715160, 0.072169],
    [0.019334, 0.119193, 0.950227],
]
# D65 reference white (X, Y, Z).
WHITE_D65 = (0.95047, 1.0, 1.08883)

# The colour words and their display colours (R, G, B).
PALETTE = {
    "red": (255, 0, 0),
    "orange": (255, 114, 0),
    "yellow": (255, 255, 0),
    "green": (0, 230, 0),
    "blue": (0, 0, 255),
    "purple": (187, 0, 187),
    "brown": (117, 60, 0),
    "pink": (255, 187, 187),
    "black": (0, 0, 0),
    "grey": (150, 150, 150),
    "white": (255, 255, 255),
}


def _lin(c: Column) -> Column:
    return F.when(c > 0.04045, F.pow((c + 0.055) / 1.055, 2.4)).otherwise(c / 12.92)


def _f(t: Column) -> Column:
    return F.when(t > 0.008856, F.pow(t, 1.0 / 3.0)).otherwise(7.787 * t + 16.0 / 116.0)


def lab_columns(r: Column, g: Column, b: Column, scale: float = 255.0) -> tuple[Column, Column, Column]:
    """``(L, a, b)`` of sRGB channels given on ``0..scale``; null in, null out."""
    lr, lg, lb = (_lin(c.cast("double") / scale) for c in (r, g, b))
    (m00, m01, m02), (m10, m11, m12), (m20, m21, m22) = XYZ_FROM_RGB
    x = (m00 * lr + m01 * lg + m02 * lb) / WHITE_D65[0]
    y = m10 * lr + m11 * lg + m12 * lb
    z = (m20 * lr + m21 * lg + m22 * lb) / WHITE_D65[2]
    fx, fy, fz = _f(x), _f(y), _f(z)
    return 116.0 * fy - 16.0, 500.0 * (fx - fy), 200.0 * (fy - fz)


def rgb_to_lab(df: DataFrame, r: str = "R", g: str = "G", b: str = "B",
               input_bytes: bool = True) -> DataFrame:
    """Adds ``labL, labA, labB``. Channels are 0-255, or 0-1 with ``input_bytes=False``."""
    lab = lab_columns(F.col(r), F.col(g), F.col(b), 255.0 if input_bytes else 1.0)
    return df.withColumns({"labL": lab[0], "labA": lab[1], "labB": lab[2]})


def hsv_columns(r: Column, g: Column, b: Column, scale: float = 255.0) -> tuple[Column, Column, Column]:
    """``(H, S, V)``, each in 0..1; null in, null out."""
    rr, gg, bb = (c.cast("double") / scale for c in (r, g, b))
    v = F.greatest(rr, gg, bb)
    d = v - F.least(rr, gg, bb)
    any_null = rr.isNull() | gg.isNull() | bb.isNull()
    h6 = (F.when((rr > gg) & (rr > bb), (gg - bb) / d)
          .when(gg > bb, 2.0 + (bb - rr) / d)
          .otherwise(4.0 + (rr - gg) / d))
    h = h6 / 6.0
    h = F.when(h < 0, h + 1.0).otherwise(h)
    hue = F.when(any_null, F.lit(None)).when(d == 0, 0.0).otherwise(h)
    sat = F.when(any_null, F.lit(None)).when(d == 0, 0.0).otherwise(d / v)
    val = F.when(any_null, F.lit(None)).otherwise(v)
    return hue.cast("double"), sat.cast("double"), val.cast("double")


def rgb_to_hsv(df: DataFrame, r: str = "R", g: str = "G", b: str = "B",
               input_bytes: bool = True) -> DataFrame:
    """Adds ``H, S, V``. Channels are 0-255, or 0-1 with ``input_bytes=False``."""
    hsv = hsv_columns(F.col(r), F.col(g), F.col(b), 255.0 if input_bytes else 1.0)
    return df.withColumns({"H": hsv[0], "S": hsv[1], "V": hsv[2]})


def _rgb_from_xyz() -> list[list[float]]:
    """Inverse of :data:`XYZ_FROM_RGB` (3x3, by cofactors)."""
    m = XYZ_FROM_RGB
    det = (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
           - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
           + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))
    cof = [[(m[(j + 1) % 3][(i + 1) % 3] * m[(j + 2) % 3][(i + 2) % 3]
             - m[(j + 1) % 3][(i + 2) % 3] * m[(j + 2) % 3][(i + 1) % 3]) / det
            for j in range(3)] for i in range(3)]
    return cof


def lab_to_rgb_columns(lum: Column, a: Column, b: Column) -> tuple[Column, Column, Column]:
    """sRGB channels in 0..1 (clipped) from CIELAB under D65."""
    fy = (lum + 16.0) / 116.0
    fx = a / 500.0 + fy
    fz = F.greatest(fy - b / 200.0, F.lit(0.0))

    def finv(f: Column) -> Column:
        return F.when(f > 0.2068966, F.pow(f, 3.0)).otherwise((f - 16.0 / 116.0) / 7.787)

    x, y, z = finv(fx) * WHITE_D65[0], finv(fy) * WHITE_D65[1], finv(fz) * WHITE_D65[2]
    return tuple(_srgb(row[0] * x + row[1] * y + row[2] * z) for row in _rgb_from_xyz())


def _srgb(lin: Column) -> Column:
    srgb = F.when(lin > 0.0031308, 1.055 * F.pow(lin, 1.0 / 2.4) - 0.055).otherwise(12.92 * lin)
    return F.least(F.greatest(srgb, F.lit(0.0)), F.lit(1.0))


def lab_to_rgb(df: DataFrame, lum: str = "L", a: str = "a", b: str = "b") -> DataFrame:
    """Adds 0..1 sRGB ``R, G, B`` (clipped) for CIELAB columns, in staged projections
    so that each intermediate value is computed once per row."""
    fy = (F.col(lum) + 16.0) / 116.0
    staged = df.withColumns({"_fy": fy, "_fx": F.col(a) / 500.0 + fy,
                             "_fz": F.greatest(fy - F.col(b) / 200.0, F.lit(0.0))})

    def finv(f: Column) -> Column:
        return F.when(f > 0.2068966, F.pow(f, 3.0)).otherwise((f - 16.0 / 116.0) / 7.787)

    staged = staged.withColumns({"_x": finv(F.col("_fx")) * WHITE_D65[0], "_y": finv(F.col("_fy")) * WHITE_D65[1],
                                 "_z": finv(F.col("_fz")) * WHITE_D65[2]})
    inv = _rgb_from_xyz()
    lin = {name: row[0] * F.col("_x") + row[1] * F.col("_y") + row[2] * F.col("_z")
           for name, row in zip(("_lr", "_lg", "_lb"), inv)}
    staged = staged.withColumns(lin)
    out = staged.withColumns({"R": _srgb(F.col("_lr")), "G": _srgb(F.col("_lg")), "B": _srgb(F.col("_lb"))})
    return out.drop("_fy", "_fx", "_fz", "_x", "_y", "_z", "_lr", "_lg", "_lb")
