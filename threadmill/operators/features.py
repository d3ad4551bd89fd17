"""Features and preprocessing for the engagement models, fitted on training data and applicable to any dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.literals import look_up
from threadmill.functions.numbers import as_flag
from threadmill.operators.dictionary import with_dictionary_entries
from threadmill.operators.quantiles import group_quantiles
from threadmill.operators.taxonomy import FINAL_FLAGS, SUMMARY_FLAGS
from threadmill.session import run_concurrently
from threadmill.sources.scratch import materialize
from threadmill.sources.store import TableStore

TARGET = "high_engagement"
# Minimum row count for a category to get its own one-hot slot.
MIN_SLOT_ROWS = 20


@dataclass(frozen=True)
class FeatureSet:
    """Feature column names, grouped by preprocessing type."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    binary: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical, *self.binary]

    def without(self, *names: str) -> FeatureSet:
        return FeatureSet(
            *[
                [name for name in group if name not in names]
                for group in asdict(self).values()
            ]
        )

    def present_in(self, rows: DataFrame) -> FeatureSet:
        """Return the subset of features that exist as columns in ``rows``."""
        return self.without(*set(self.columns) - set(rows.columns))


# Inputs to the full model. The content-only model excludes the timing and thread position features.
ALL_FEATURES = FeatureSet(
    numeric=(
        "comment_length_words",
        "comment_length_chars",
        "comment_hours_after_post",
        "comment_order_within_post",
        "depth",
        "sentiment_compound",
        "sentiment_neg",
        "sentiment_neu",
        "sentiment_pos",
        "impact_severity",
    ),
    categorical=(
        "subreddit",
        "primary_disruption_category",
        "comment_primary_disruption_category",
        "occupation_bucket",
        "occupation_bucket_source",
        "topic_id",
        "topic_label",
        "topic_group",
        "sentiment_label",
        "label_source",
    ),
    binary=(*FINAL_FLAGS, *SUMMARY_FLAGS, "is_submitter"),
)
FEATURE_SETS = {
    "full": ALL_FEATURES,
    "content_only": ALL_FEATURES.without(
        "comment_hours_after_post", "comment_order_within_post", "depth"
    ),
}


def select_features(comments: DataFrame) -> DataFrame:
    """Select the comment id, available features and target, converting ``is_submitter`` to 0 or 1."""
    if "is_submitter" in comments.columns:
        value = F.col("is_submitter")
        is_boolean = dict(comments.dtypes)["is_submitter"] == "boolean"
        is_true = value if is_boolean else value.cast("string").isin("True", "1")
        comments = comments.withColumn("is_submitter", as_flag(is_true))
    return comments.selectExpr(
        "comment_id", *ALL_FEATURES.present_in(comments).columns, TARGET
    )


class ScalingStats(NamedTuple):
    """Imputation and scaling statistics for a numeric feature; ``deviation`` is 0 if the feature is constant."""

    median: float
    mean: float
    deviation: float

    def apply(self, column: str) -> Column:
        """Impute nulls with the median and standardise the column."""
        return (
            (F.coalesce(column, F.lit(self.median)) - self.mean) / self.deviation
            if self.deviation
            else F.lit(0.0)
        )


@dataclass(frozen=True)
class NumericScaler:
    """Imputes nulls with the median, then scales to mean 0 and population variance 1."""

    scales: dict[str, ScalingStats]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> NumericScaler:
        """Fit on a materialized table in two scans, one for the exact medians and one for the moments."""
        values = _unpivot_features(rows, features, "double")
        medians = dict.fromkeys(features, 0.0)
        medians.update(
            group_quantiles(values, ["feature"], "value", 0.5, "median").collect()
        )
        imputed = [
            F.coalesce(F.col(name).cast("double"), F.lit(medians[name]))
            for name in features
        ]
        stddevs = [
            F.when(F.min(col) < F.max(col), F.stddev_pop(col)).otherwise(0.0)
            for col in imputed
        ]
        means = [F.coalesce(F.avg(col), F.lit(0.0)) for col in imputed]
        moments = rows.agg(F.array(*means), F.array(*stddevs)).first()
        return cls(
            {
                name: ScalingStats(medians[name], mean, stddev)
                for name, mean, stddev in zip(features, *moments)
            }
        )

    def columns(self, prefix: str = "") -> dict[str, Column]:
        """Return the scaled feature expressions keyed by output name, for use with ``withColumns``."""
        return {prefix + name: stats.apply(name) for name, stats in self.scales.items()}

    def save(self, store: TableStore) -> None:
        store.write_json(
            "numeric_scales",
            {name: stats._asdict() for name, stats in self.scales.items()},
        )

    @classmethod
    def load(cls, store: TableStore) -> NumericScaler:
        return cls(
            {
                name: ScalingStats(**stats)
                for name, stats in store.read_json("numeric_scales").items()
            }
        )


@dataclass(frozen=True)
class CategoricalEncoder:
    """Assigns a one-hot slot to each frequent category and one shared slot to each feature's infrequent categories.

    ``fills`` holds the imputation value for each feature. The ``slots`` table maps every ``feature``
    and ``value`` seen during fitting to its ``slot``.
    """

    fills: dict[str, str]
    slots: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], min_rows: int = MIN_SLOT_ROWS
    ) -> CategoricalEncoder:
        """Fit from value counts computed in a single pass; nulls are imputed with the mode and count towards it."""
        counts = (
            _unpivot_features(rows, features, "string")
            .groupBy("feature", "value")
            .agg(F.count("*").alias("n"))
        )
        counts = materialize(counts, "category-counts")
        summary = counts.groupBy("feature").agg(
            F.expr("min(if(value IS NULL, NULL, (-n, value))).value AS fill"),
            F.expr("sum(if(value IS NULL, n, 0)) AS nulls"),
        )
        null_stats = {
            row.feature: {"fill": row.fill, "nulls": row.nulls}
            for row in summary.dropna().collect()
        }
        stats = look_up(
            null_stats, "struct<fill: string, nulls: bigint>", F.col("feature")
        )
        imputed_count = F.col("n") + F.when(
            F.col("value") == stats.fill, stats.nulls
        ).otherwise(0)
        slot = F.concat_ws(
            "_",
            "feature",
            F.when(imputed_count >= min_rows, F.col("value")).otherwise("infrequent"),
        )
        return cls(
            {name: null_stats[name]["fill"] for name in features if name in null_stats},
            counts.filter("value IS NOT NULL").select(
                "feature", "value", slot.alias("slot")
            ),
        )

    def slot_names(self) -> list[str]:
        """Collect all slot names, ordered by feature. Their number is bounded by the model, which Spark ML holds in memory."""
        slot_rows = self.slots.select("feature", "slot").distinct().collect()
        feature_order = list(self.fills)
        slot_rows.sort(key=lambda row: (feature_order.index(row.feature), row.slot))
        return list(dict.fromkeys(row.slot for row in slot_rows))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``active_slots`` with the row's slot for each feature. Categories unseen during fitting are skipped."""
        keys = [
            F.concat(
                F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit(fill))
            )
            for name, fill in self.fills.items()
        ]
        dictionary = self.slots.selectExpr(
            "concat(feature, '=', value) AS word", "slot AS entry"
        )
        keyed = rows.withColumn("_keys", F.array(*keys).cast("array<string>"))
        encoded = with_dictionary_entries(keyed, "_keys", dictionary, "active_slots")
        return encoded.withColumn("active_slots", F.array_compact("active_slots")).drop(
            "_keys"
        )

    def save(self, store: TableStore) -> None:
        store.write_json("category_fills", self.fills)
        store.write("category_slots", self.slots)

    @classmethod
    def load(cls, store: TableStore) -> CategoricalEncoder:
        return cls(store.read_json("category_fills"), store.read("category_slots"))


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Imputes, scales, encodes and assembles feature columns into a model input vector."""

    scaler: NumericScaler
    encoder: CategoricalEncoder
    slots: list[str]
    binary: Sequence[str]

    @classmethod
    def fit(cls, rows: DataFrame, features: FeatureSet) -> FeaturePreprocessor:
        """Fit the scaler and the encoder on a materialized training table."""
        scaler, encoder = run_concurrently(
            rows.sparkSession,
            [
                lambda: NumericScaler.fit(rows, features.numeric),
                lambda: CategoricalEncoder.fit(rows, features.categorical),
            ],
        )
        return cls(scaler, encoder, encoder.slot_names(), features.binary)

    @property
    def input_names(self) -> list[str]:
        """Feature names in input vector order."""
        return [*self.scaler.scales, *self.slots, *self.binary]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        scaled = self.scaler.columns("_scaled_")
        flags = {f"_set_{name}": F.expr(f"coalesce({name}, 0)") for name in self.binary}
        prepared = rows.withColumns(scaled | flags)
        indicators = []
        if self.slots:
            indicators = ["_indicators"]
            vectorizer = CountVectorizerModel.from_vocabulary(
                self.slots, "active_slots", *indicators, binary=True
            )
            prepared = vectorizer.transform(self.encoder.transform(prepared))
        assembler = VectorAssembler(
            inputCols=[*scaled, *indicators, *flags], outputCol="features"
        )
        return assembler.transform(prepared).selectExpr(*rows.columns, "features")

    def save(self, store: TableStore) -> None:
        self.scaler.save(store)
        self.encoder.save(store)
        store.write_json("inputs", {"slots": self.slots, "binary": self.binary})

    @classmethod
    def load(cls, store: TableStore) -> FeaturePreprocessor:
        return cls(
            NumericScaler.load(store),
            CategoricalEncoder.load(store),
            **store.read_json("inputs"),
        )


def _unpivot_features(rows: DataFrame, features: Sequence[str], kind: str) -> DataFrame:
    """Unpivot the feature columns into ``feature`` and ``value`` rows, casting the values to type ``kind``."""
    pairs = ", ".join(
        f"('{name}' AS feature, CAST({name} AS {kind}) AS value)" for name in features
    )
    return rows.selectExpr(
        f"inline(CAST(array({pairs}) AS array<struct<feature: string, value: {kind}>>))"
    )
