"""Colour-word classifiers, label indexing and the LAB prediction grid."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.colour import PALETTE, lab_to_rgb
from tessera.ml.stages import sql_feature_stage
from tessera.session import checkpoint

FEATURES = {"rgb": ["R", "G", "B"], "lab": ["labL", "labA", "labB"], "hsv": ["H", "S", "V"]}


def label_index(df: DataFrame, col: str = "word") -> DataFrame:
    """``word, n, label``: label = 0-based rank by count, ties by word (code points).

    The counts are one row per distinct label, so the final ranking runs on a
    small table.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(col).cast("binary"))
    return counts.select(col, "n", (F.row_number().over(w) - 1).cast("double").alias("label"))


def index_labels(df: DataFrame, col: str = "word", out: str = "label"):
    """A fitted ``StringIndexer`` (most frequent first, ties alphabetical) and its inverse."""
    indexer = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc").fit(df)
    inverse = IndexToString(inputCol="prediction", outputCol=f"predicted_{col}", labels=indexer.labels)
    return indexer, inverse


def assemble_features(cols: list[str], out: str = "features", handle_invalid: str = "skip") -> VectorAssembler:
    """Packs numeric columns into one vector; rows with a missing value are skipped."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid=handle_invalid)


def fit_colour_classifier(train: DataFrame, features: str = "rgb", hidden: int = 30,
                          max_iter: int = 100, seed: int = 42, scale: float = 255.0) -> PipelineModel:
    """A feed-forward network from R, G, B (``rgb``), their LAB coordinates (``lab``) or
    hue, saturation and value (``hsv``) to a colour word. The conversion, for channels
    of 0 to ``scale``, is saved as the model's first stage.

    Layers: 3 inputs, ``hidden``, and one output per word seen in training.
    """
    n_words = train.select("word").distinct().count()
    stages = []
    if features not in FEATURES:
        raise ValueError(f"unknown features {features!r}")
    if features != "rgb":
        stages.append(sql_feature_stage(features, scale=scale))
    indexer = StringIndexer(inputCol="word", outputCol="label", stringOrderType="frequencyDesc",
                            handleInvalid="keep")
    stages += [assemble_features(FEATURES[features]), indexer,
               MultilayerPerceptronClassifier(layers=[3, hidden, n_words], maxIter=max_iter, seed=seed,
                                              labelCol="label", featuresCol="features")]
    model = Pipeline(stages=stages).fit(train)
    labels = [s for s in model.stages if hasattr(s, "labels")][0].labels
    return PipelineModel(stages=[*model.stages,
                                 IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)])


def lab_grid(spark: SparkSession, lum: float = 70.0, resolution: int = 256) -> DataFrame:
    """``row, col, R, G, B``: a slice of LAB space at luminance ``lum`` as fractional
    0-255 sRGB (clipped). ``a`` runs with the column and ``b`` with the row, both
    from -100 to 100 inclusive."""
    cells = spark.range(resolution * resolution)
    step = 200.0 / (resolution - 1)
    row = (F.col("id") / resolution).cast("int")
    col = (F.col("id") % resolution).cast("int")
    a = F.lit(-100.0) + col.cast("double") * step
    b = F.lit(-100.0) + row.cast("double") * step
    lab = cells.select(row.alias("row"), col.alias("col"), F.lit(float(lum)).alias("L"),
                       a.alias("a"), b.alias("b"))
    rgb = lab_to_rgb(lab)
    return rgb.select("row", "col", (F.col("R") * 255.0).alias("R"), (F.col("G") * 255.0).alias("G"),
                      (F.col("B") * 255.0).alias("B"))


def palette_table(spark: SparkSession) -> DataFrame:
    """``word, disp_R, disp_G, disp_B``: the fixed display colour of each word."""
    return spark.createDataFrame([(w, *rgb) for w, rgb in PALETTE.items()],
                                 "word string, disp_R int, disp_G int, disp_B int")


def prediction_grid(spark: SparkSession, model: PipelineModel, lum: float = 70.0,
                    resolution: int = 256) -> DataFrame:
    """``row, col, word, disp_R, disp_G, disp_B`` for every grid cell; the palette
    (11 rows) is broadcast to the scored grid."""
    # The grid is materialised first: scoring then reads plain columns instead of
    # re-deriving every cell's colour inside the model's expressions.
    grid = lab_grid(spark, lum, resolution).transform(checkpoint)
    scored = model.transform(grid).select("row", "col", F.col("predicted").alias("word"))
    return scored.join(F.broadcast(palette_table(spark)), "word").select(
        "row", "col", "word", "disp_R", "disp_G", "disp_B")
