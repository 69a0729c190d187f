"""Train/test splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.ordering import with_running_sums

SPLIT_SEED = 1234
TEST_FRACTION = 0.3
NUM_FOLDS = 10
HASH_BUCKETS = 1_000_000


def assign_split(
    key: str, test_share: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Assign 'train' or 'test' from a hash of the key, so the split is independent of other rows and the cluster."""
    if not 0 <= test_share <= 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not at {test_share}"
        )
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(HASH_BUCKETS))
    return F.when(bucket < test_share * HASH_BUCKETS, "test").otherwise("train")


def with_stratified_folds(
    df: DataFrame, order_col: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``fold``, splitting each ``label`` into equal parts ordered by the unique numeric column ``order_col``."""
    if folds < 2:
        raise ValueError(f"at least two folds are needed, not {folds}")
    numbered = with_running_sums(
        df.withColumn("count", F.lit(1)), order_col, ["count"], by=["label"]
    )
    fold = F.expr(f"int((running_count - 1) * {folds} div total_count)")
    return numbered.select(*df.columns, fold.alias("fold"))
