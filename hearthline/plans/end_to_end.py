"""End-to-end pipeline: read the source tables, build the modelling file, train a model and score each tenancy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline import __version__
from hearthline.models.base import prediction
from hearthline.models.features import FEATURES
from hearthline.models.risk_model import RiskModel, split_labelled_rows
from hearthline.models.trees import WIDE_BOOSTING, Boosting
from hearthline.plans.ledger import arrears_features, build_ledger_history
from hearthline.plans.modelling_file import build_modelling_rows_from_view
from hearthline.plans.wide_view import WIDE_VIEW_TABLES, wide_view
from hearthline.sources.files import compute_fingerprint
from hearthline.sources.outputs import Outputs
from hearthline.sources.tables import read_tables, table_path

SOURCE_TABLES = (*WIDE_VIEW_TABLES, "rent_ledger")
# Here the label is the status in the ledger's last month, so the current streak length would leak it.
LEAKAGE_FREE_FEATURES = tuple(
    name for name in FEATURES if name != "current_arrears_length"
)


def aggregate_tenancy_risk(scored: DataFrame) -> DataFrame:
    """Aggregate scored modelling rows per tenancy, taking the maximum probability."""
    tenancies = split_labelled_rows(scored).groupBy("tenancy_ref", "label", "split")
    return tenancies.agg(
        F.count("*").alias("n_rows"), F.max("probability").alias("probability")
    ).select("tenancy_ref", "n_rows", "label", "split", "probability", prediction())


def arrears_risk_end_to_end(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    features: Sequence[str] = LEAKAGE_FREE_FEATURES,
    learner: Boosting = WIDE_BOOSTING,
) -> DataFrame:
    """Build the modelling file from the source tables, train a model and return a risk score per tenancy.

    Stores ``wide_view``, ``arrears_features``, ``modelling_file`` and ``model``, and writes ``scores`` as CSV.
    A rerun with the same ``output_dir`` resumes from the first stage that has not completed for the
    current source files and settings.
    """
    tables = read_tables(spark, source_dir, *SOURCE_TABLES)
    writer = Outputs(spark, output_dir, "arrears_risk_end_to_end")
    source_paths = [table_path(source_dir, name) for name in SOURCE_TABLES]
    fingerprint = compute_fingerprint(
        spark, source_paths, list(features), learner, __version__
    )
    ledger = tables["rent_ledger"]
    view = writer.table_once("wide_view", fingerprint, lambda: wide_view(tables))
    arrears_df = writer.table_once(
        "arrears_features",
        fingerprint,
        lambda: arrears_features(build_ledger_history(ledger)),
    )
    modelling_df = writer.table_once(
        "modelling_file",
        fingerprint,
        lambda: build_modelling_rows_from_view(view, arrears_df),
    )
    model_dir = writer.once(
        "model",
        fingerprint,
        lambda path: RiskModel.fit(modelling_df, learner, features).save(spark, path),
    )
    return writer.export(
        "scores",
        aggregate_tenancy_risk(RiskModel.load(spark, model_dir).score(modelling_df)),
    )
