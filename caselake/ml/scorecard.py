"""Recovery scoring with a predefined scorecard instead of a trained model."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.numbers import logistic
from caselake.ml.features import feature_array, recovered_label
from caselake.records import INFECTION_SOURCE


@dataclass(frozen=True)
class Scorecard:
    """A points-based logistic model. Integer weights prevent rounding errors from breaking ties."""

    base_points: float
    age_points: float
    sex_points: float
    contagion_points: float
    sex_numbers: Mapping[str, int]
    contagion_numbers: Mapping[str, int]
    points_per_log_odds: float = 1000

    @classmethod
    def from_json(cls, text: str) -> "Scorecard":
        return cls(**json.loads(text))

    def score(self, trusted_df: DataFrame) -> DataFrame:
        """Add the label, `features_json`, `points`, `probability` and `prediction`.

        The last four are null for rows with an unmapped sex or infection source.
        """
        sex_index = _encode_category("sexo", self.sex_numbers)
        source_index = _encode_category(INFECTION_SOURCE, self.contagion_numbers)
        points = (
            self.base_points
            + self.age_points * F.col("edad")
            + self.sex_points * sex_index
            + self.contagion_points * source_index
        )
        return trusted_df.select(
            "*",
            recovered_label(),
            F.to_json(feature_array("edad", sex_index, source_index)).alias(
                "features_json"
            ),
            points.alias("points"),
            logistic(points / self.points_per_log_odds).alias("probability"),
            (points > 0).cast("double").alias("prediction"),
        )


STANDARD_SCORECARD = Scorecard(
    base_points=2500,
    age_points=-43,
    sex_points=-210,
    contagion_points=-95,
    sex_numbers={"F": 0, "M": 1},
    contagion_numbers={
        "Comunitaria": 0,
        "Relacionado": 1,
        "En estudio": 2,
        "Importado": 3,
    },
)


def _encode_category(column: str, label_to_index: Mapping[str, int]) -> Column:
    matches = (
        F.when(F.col(column) == label, index) for label, index in label_to_index.items()
    )
    return F.coalesce(*matches, F.lit(None).cast("int"))
