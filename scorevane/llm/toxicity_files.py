"""Save and load toxicity models, so new documents can be scored without retraining."""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scorevane.llm.label_model import LabelModel
from scorevane.llm.toxicity import ToxicityModel
from scorevane.llm.voters import Voter
from scorevane.operators.layout import create_small_df
from scorevane.sources import files

REPORT_SCHEMA = "voter STRING, toxic BOOLEAN, coverage DOUBLE, accuracy DOUBLE, depends_on STRING, correlation DOUBLE"


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the weights, voters and label model to a single JSON file."""
    files.write_text(
        spark,
        path,
        json.dumps(asdict(model), ensure_ascii=False, default=np.ndarray.tolist),
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_toxicity_model``. Its scores are identical to the original's."""
    payload = json.loads(files.read_text(spark, path))
    params = payload["label_model"]
    prior = params.pop("prior")
    labelled = {int(ballot): value for ballot, value in params.pop("labelled").items()}
    label_model = LabelModel(
        prior,
        labelled=labelled,
        **{name: np.array(values) for name, values in params.items()}
    )
    return ToxicityModel(
        payload["weights"],
        payload["intercept"],
        [Voter(**fields) for fields in payload["voters"]],
        label_model,
    )


def build_voter_report(spark: SparkSession, model: ToxicityModel) -> DataFrame:
    """Return the label model's estimates per voter, to help decide which lexicons and patterns to keep.

    ``depends_on`` names the voter it is largely redundant with, and ``correlation`` is the correlation between the
    two. Both are null for an independent voter.
    """
    label_model, rows = model.label_model, []
    for i, (voter, parent) in enumerate(zip(model.voters, label_model.parents)):
        dependency = (
            (model.voters[parent].name, label_model.correlation[i, parent])
            if parent >= 0
            else (None, None)
        )
        rows.append(
            (
                voter.name,
                voter.toxic,
                label_model.coverage[i],
                label_model.accuracy[i],
                *dependency,
            )
        )
    return create_small_df(spark, rows, REPORT_SCHEMA)
