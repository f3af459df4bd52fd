"""Probability that a decision is taken by a single judge.

A logistic regression over one-hot area, chamber, appeal-type group, calendar
month, year and reporting judge, trained with Spark MLlib on the gold table.
Scoring is cross-fitted: decisions are dealt into ``FOLDS`` folds by a seeded
hash of their id (repeatable, independent of partitioning), and each fold is
scored by a model trained on the other folds. Every decision thus gets a
held-out probability, returned with its true flag.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.session import cut_lineage

CATEGORICAL = ("area", "orgao_julgador", "grupo_classe", "mes_do_ano", "ano", "relator")
FOLDS = 3
SEED = 42


def _category(col) -> F.Column:
    """Category text; null and '' become 'NA' (MLlib needs non-empty level names)."""
    return F.coalesce(F.nullif(col.cast("string"), F.lit("")), F.lit("NA"))


def features(gold: DataFrame) -> DataFrame:
    """Model inputs: categorical text features, label and split."""
    month = F.col("data_movimento")
    fold = F.pmod(F.xxhash64(F.lit(SEED), F.col("id_documento")), F.lit(FOLDS)).cast("int")
    return gold.select(
        "id_documento",
        _category(F.col("area")).alias("area"),
        _category(F.col("orgao_julgador")).alias("orgao_julgador"),
        _category(F.col("grupo_classe")).alias("grupo_classe"),
        _category(F.month(month)).alias("mes_do_ano"),
        _category(F.year(month)).alias("ano"),
        _category(F.col("cod_relator")).alias("relator"),
        F.col("flag_monocratica").cast("double").alias("label"),
        fold.alias("dobra"),
    )


def pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_i" for c in CATEGORICAL],
        outputCols=[f"{c}_v" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0, standardization=False)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def score_held_out(gold: DataFrame) -> DataFrame:
    """(id_documento, area, flag_monocratica, probabilidade) for every decision,
    each scored by the model that did not see its fold."""
    data = cut_lineage(features(gold))  # every fold's fit and scoring reads it
    scored = []
    for k in range(FOLDS):
        model = pipeline().fit(data.where(F.col("dobra") != k))
        scored.append(model.transform(data.where(F.col("dobra") == k)))
    out = scored[0]
    for part in scored[1:]:
        out = out.unionByName(part)
    return out.select(
        "id_documento",
        "area",
        F.col("label").cast("int").alias("flag_monocratica"),
        vector_to_array("probability")[1].alias("probabilidade"),
    )
