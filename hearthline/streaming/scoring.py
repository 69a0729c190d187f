"""Streaming risk scoring of modelling table rows with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthline.models.features import ROW_KEYS
from hearthline.models.risk_model import RiskModel
from hearthline.sources.outputs import Outputs
from hearthline.sources.versions import resolve_current_path
from hearthline.streaming.runner import run_stream


def score_stream(
    stream: DataFrame,
    model_path: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append a risk score for each incoming row to ``scores``, and return that table.

    Scoring is stateless, so Spark's built-in file sink is enough for exactly-once output.
    """
    spark = stream.sparkSession
    outputs = Outputs(spark, output_dir, "stream_risk_scoring")
    model = RiskModel.load(spark, resolve_current_path(spark, model_path))
    scores = model.score(stream).select(*ROW_KEYS, "probability", "prediction")
    run_stream(
        scores.writeStream.format("parquet").option("path", outputs.path("scores")),
        outputs,
        interval,
    )
    return spark.read.schema(scores.schema).parquet(outputs.path("scores"))
