"""Encode categorical features of any cardinality using a vocabulary fitted on the training set."""

from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    lit,
    when,
)

from aislewise.functions.text import quote_identifier
from aislewise.operators.ordering import with_row_number
from aislewise.operators.skew import LookupTable
from aislewise.schemas import UNKNOWN, USER

ORDINAL_CODE = "ordinal_code"
VOCABULARY_CODE = "vocabulary_code"
UNSEEN_CODE = -1

_VALUE = "_value"
_CODE = "_code"


@dataclass(frozen=True)
class Vocabulary:
    """The distinct training values of a column, cast to string, and the fill value for nulls.

    `entries` has one row for each of the `size` values: `value`, its `first_user` and its 0-based `ordinal_code`,
    assigned in code point order.
    """

    column: str
    fill: str
    size: int
    entries: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        column: str,
        fill: Literal["unknown", "mode"] = "unknown",
    ) -> "Vocabulary":
        """Fit the vocabulary, imputing nulls with `unknown` or with the mode (the smallest value on ties)."""
        values_df = train_df.select(
            USER, col(quote_identifier(column)).cast("string").alias("value")
        )
        fill_value = _most_frequent_value(values_df) if fill == "mode" else UNKNOWN
        first_seen_df = (
            values_df.fillna({"value": fill_value})
            .groupBy("value")
            .agg(F.min(USER).alias("first_user"))
        )
        entries_df = with_row_number(first_seen_df, ["value"], ORDINAL_CODE).withColumn(
            ORDINAL_CODE, col(ORDINAL_CODE) - 1
        )
        return cls(column, fill_value, entries_df.count(), entries_df)

    def with_ordinal_code(
        self, df: DataFrame, output_column: str = ORDINAL_CODE
    ) -> DataFrame:
        """Add the value's 0-based index in code point order, or -1 for an unseen value."""
        return self._with_code(df, self._ordinal_codes, output_column, UNSEEN_CODE)

    def with_vocabulary_code(
        self, df: DataFrame, output_column: str = VOCABULARY_CODE
    ) -> DataFrame:
        """Add the value's 1-based index in order of first appearance, or 0 for an unseen value."""
        ranked_df = with_row_number(
            self.entries, ["first_user", "value"], VOCABULARY_CODE
        )
        return self._with_code(
            df, _build_code_lookup(ranked_df, VOCABULARY_CODE), output_column, 0
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Impute nulls in the column and add the ordinal and vocabulary codes."""
        return self.with_vocabulary_code(
            self.with_ordinal_code(df.withColumn(self.column, self._filled()))
        )

    def one_hot(self) -> Column:
        """One-hot encode the existing `ordinal_code` column in code point order. Unseen values are all zeros."""
        code = col(ORDINAL_CODE)
        leading_zeros = array_repeat(lit(0), code)
        trailing_zeros = array_repeat(lit(0), self.size - 1 - code)
        return when(code == UNSEEN_CODE, trailing_zeros).otherwise(
            concat(leading_zeros, array(lit(1)), trailing_zeros)
        )

    @cached_property
    def _ordinal_codes(self) -> LookupTable:
        return _build_code_lookup(self.entries, ORDINAL_CODE)

    def _filled(self) -> Column:
        return coalesce(
            col(quote_identifier(self.column)).cast("string"), lit(self.fill)
        )

    def _with_code(
        self,
        df: DataFrame,
        code_lookup: LookupTable,
        output_column: str,
        unseen_code: int,
    ) -> DataFrame:
        joined_df = code_lookup.attach_to(df.withColumn(_VALUE, self._filled()))
        return joined_df.withColumn(
            output_column, coalesce(col(_CODE).cast("int"), lit(unseen_code))
        ).drop(_VALUE, _CODE)


def _build_code_lookup(entries_df: DataFrame, code_column: str) -> LookupTable:
    return LookupTable(
        entries_df.select("value", code_column).toDF(_VALUE, _CODE), [_VALUE]
    )


def _most_frequent_value(values_df: DataFrame) -> str:
    mode_row = (
        values_df.filter("value IS NOT NULL")
        .groupBy("value")
        .count()
        .orderBy(desc("count"), "value")
        .first()
    )
    return mode_row.value if mode_row else UNKNOWN
