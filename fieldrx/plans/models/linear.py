"""Linear models trained with MLlib and scored with native Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.sinks.tables import write_table

# MLlib adds partial sums in task completion order. Rounding the weights removes the resulting
# floating-point noise, so scores are deterministic.
WEIGHT_DIGITS = 5


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept, a weight per feature column and an offset per specialty."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    specialties: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        label: Column,
        features: Sequence[str],
        by_specialty: bool = False,
    ) -> LinearModel:
        """Fit ``estimator`` on ``df``, one-hot encoding specialty if ``by_specialty`` is set."""
        df = df.withColumn("label", label.cast("double"))
        input_cols = [*features]
        specialties = []
        if by_specialty:
            indexer_params = {"handleInvalid": "keep", "stringOrderType": "alphabetAsc"}
            # Add a prefix because a specialty may be an empty string, which MLlib rejects as a name.
            df = df.withColumn("name", F.concat(F.lit("_"), "specialty"))
            indexer = StringIndexer(
                inputCol="name", outputCol="code", **indexer_params
            ).fit(df)
            specialties = [name[1:] for name in indexer.labelsArray[0]]
        if specialties:
            # Null specialties get the last index, which the encoder drops.
            df = indexer.transform(df)
            df = OneHotEncoder(inputCol="code", outputCol="flags").fit(df).transform(df)
            input_cols.append("flags")
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(df)
        model = estimator.fit(assembled.select("label", "features"))
        weights = [
            round(float(weight), WEIGHT_DIGITS)
            for weight in model.coefficients.toArray()
        ]
        return cls(
            round(model.intercept, WEIGHT_DIGITS),
            dict(zip(features, weights)),
            dict(zip(specialties, weights[len(features) :])),
        )

    def predict(self) -> Column:
        terms = (f"{weight}D * {name}" for name, weight in sorted(self.weights.items()))
        offsets = F.from_json(
            F.lit(json.dumps(self.specialties)), "map<string, double>"
        )
        offset = F.coalesce(F.try_element_at(offsets, F.col("specialty")), F.lit(0.0))
        return F.expr(" + ".join([f"{self.intercept}D", *terms])) + offset

    def save(self, spark: SparkSession, path: str) -> None:
        terms = [
            ("intercept", "", self.intercept),
            *(("feature", *term) for term in self.weights.items()),
            *(("specialty", *term) for term in self.specialties.items()),
        ]
        table = pa.table(list(zip(*terms)), ["kind", "name", "weight"])
        write_table(spark.createDataFrame(table).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        terms = {"intercept": {}, "feature": {}, "specialty": {}}
        for kind, name, weight in spark.read.parquet(path).collect():
            terms[kind][name] = weight
        return cls(terms["intercept"][""], terms["feature"], terms["specialty"])
