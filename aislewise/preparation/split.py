"""Train/test splitting of users, and class weights to correct for class imbalance."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    left,
    lit,
    try_divide,
    when,
)

from aislewise.errors import InputError
from aislewise.functions.text import quote_identifier, relabel, seeded_hash
from aislewise.operators.ordering import with_running_totals
from aislewise.schemas import LABEL, USER, require_columns
from aislewise.session import get_heavy_key_threshold

SPLIT = "split"
SEED = 42
TEST_FRACTION = 0.2

_HASH_PREFIX_LENGTH = 4
_NULL_CLASS = -1


def assign_split(
    users: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    stratify: bool = True,
    label: str = LABEL,
) -> DataFrame:
    """Add a `split` column: `test` for `test_share` of each class, rounded to the nearest user, and `train` otherwise.

    Test users have the lowest seeded hashes of the user ID, so the split is deterministic and independent of row order.
    The table is neither sorted nor shuffled: each row's hash is compared with a cutoff hash computed for its class.

    The classes are the values 0 and 1 of `label`. When stratifying, any other value raises `InputError`.
    """
    require_columns(users, [USER, label], "user table")
    label_value = (
        col(quote_identifier(label)).try_cast("double") if stratify else lit(0)
    )
    stratum = when(label_value.isin(0, 1), label_value.cast("int")).otherwise(
        _NULL_CLASS
    )
    user_hash = seeded_hash(col(USER), seed)
    cutoffs = _find_test_hash_cutoffs(
        users.select(stratum.alias("stratum"), user_hash.alias("draw")),
        Fraction(str(test_share)),
    )
    is_test = user_hash <= relabel(stratum, cutoffs) if cutoffs else lit(False)
    return users.withColumn(SPLIT, when(is_test, "test").otherwise("train"))


def _find_test_hash_cutoffs(
    hashes_df: DataFrame, test_fraction: Fraction
) -> dict[int, str]:
    """Return each class's largest test hash. Hashes are uniform, so bucketing by prefix leaves only 1/65,536 to rank."""
    prefix = left("draw", lit(_HASH_PREFIX_LENGTH))
    bucket_counts_df = hashes_df.groupBy("stratum", prefix.alias("prefix")).count()
    test_count_sql = f"(2 * {test_fraction.numerator} * count_total + {test_fraction.denominator}) div (2 * {test_fraction.denominator})"
    boundary_buckets = (
        with_running_totals(
            bucket_counts_df, ["stratum"], ["prefix"], ["count"], spread=False
        )
        .withColumn("wanted", expr(f"if(stratum = {_NULL_CLASS}, 1, {test_count_sql})"))
        .selectExpr(
            "stratum",
            "prefix",
            "count AS size",
            "wanted - (count_running - count) AS place",
        )
        .filter("place BETWEEN 1 AND size")
        .collect()
    )
    if any(row.stratum == _NULL_CLASS for row in boundary_buckets):
        raise InputError("Some users have a label other than 0 and 1.")
    if not boundary_buckets:
        return {}

    stratum = col("stratum")
    candidates_df = hashes_df.filter(
        prefix
        == relabel(stratum, {row.stratum: row.prefix for row in boundary_buckets})
    )
    has_heavy_bucket = max(
        row.size for row in boundary_buckets
    ) > get_heavy_key_threshold(hashes_df.sparkSession)
    hash_counts_df = candidates_df.groupBy("stratum", "draw").count()
    ranked_df = with_running_totals(
        hash_counts_df, ["stratum"], ["draw"], ["count"], spread=has_heavy_bucket
    )
    reaches_cutoff = col("count_running") >= relabel(
        stratum, {row.stratum: row.place for row in boundary_buckets}
    )
    return dict(
        ranked_df.filter(reaches_cutoff).groupBy("stratum").agg(F.min("draw")).collect()
    )


def filter_train_users(users: DataFrame) -> DataFrame:
    """Return the users in the training split, the only ones that may be used for fitting."""
    return users.filter(col(SPLIT) == "train")


def filter_test_users(users: DataFrame) -> DataFrame:
    """Return the users in the held-out test split."""
    return users.filter(col(SPLIT) == "test")


def summarize_split(users: DataFrame) -> DataFrame:
    """Return the user count, feature count and buyer share of each split."""
    features = [name for name in users.columns if name not in (USER, LABEL, SPLIT)]
    return users.groupBy(SPLIT).agg(
        count("*").alias("users"),
        lit(len(features)).alias("features"),
        avg(LABEL).alias("buyer_share"),
    )


@dataclass(frozen=True)
class ClassCounts:
    """Buyer and non-buyer counts in the training set, and the two class weighting schemes derived from them."""

    buyers: int
    others: int

    @classmethod
    def of(cls, train_df: DataFrame) -> "ClassCounts":
        """Count the training users in each class. All labels must be 0 or 1."""
        label = col(LABEL)
        num_users, num_buyers, num_non_buyers = train_df.agg(
            count("*"), count_if(label == 1), count_if(label == 0)
        ).first()
        if num_buyers + num_non_buyers != num_users:
            raise InputError(
                f"{num_users - num_buyers - num_non_buyers} users have a label other than 0 and 1."
            )
        return cls(num_buyers, num_non_buyers)

    @property
    def users(self) -> int:
        """Total number of training users."""
        return self.buyers + self.others

    @property
    def buyer_weight(self) -> float:
        """Ratio of non-buyers to buyers."""
        return self.others / max(self.buyers, 1)

    def ratio_weight(self) -> Column:
        """Return a weight column with `buyer_weight` for buyers and 1 for non-buyers."""
        return when(col(LABEL) == 1, self.buyer_weight).otherwise(1.0)

    def balanced_weight(self) -> Column:
        """Return a weight column that averages 1 and gives both classes the same total weight."""
        class_size = when(col(LABEL) == 1, self.buyers).otherwise(self.others)
        return try_divide(lit(self.users / 2), class_size)


def compute_class_weights(users: DataFrame) -> DataFrame:
    """Return each class's train and test user counts, share of the training set, and ratio and balanced weights."""
    counts = ClassCounts.of(filter_train_users(users))
    return (
        users.groupBy(LABEL)
        .agg(
            *[
                count_if(col(SPLIT) == split).alias(f"{split}_users")
                for split in ("train", "test")
            ]
        )
        .withColumns(
            {
                "train_share": try_divide("train_users", lit(counts.users)),
                "ratio_weight": counts.ratio_weight(),
                "balanced_weight": counts.balanced_weight(),
            }
        )
    )
