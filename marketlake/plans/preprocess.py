"""Training splits and preprocessing fitted on training rows only.

Statistics (medians, modes, means, deviations, category frequencies) are
grouped aggregates over the training rows and are applied to every row as
plain column expressions, so the preprocessing runs inside the same plan as
the model that consumes it. Category slots come from a frequency table
whose size is bounded by the category, state and payment-type domains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import with_position
from marketlake.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

SPLIT_CUTOFF = "2018-05-01"
MIN_SLOT_COUNT = 50
INFREQUENT = "infrequent"


def temporal_split(features: DataFrame, cutoff: str = SPLIT_CUTOFF, date_col: str = "date_key") -> DataFrame:
    """Add ``split``: 'train' for purchases before the cutoff, else 'test'."""
    before = F.col(date_col) < F.lit(cutoff).cast("date")
    return features.withColumn("split", F.when(before, F.lit("train")).otherwise(F.lit("test")))


def training_positions(train: DataFrame, date_col: str = "date_key") -> DataFrame:
    """Number training rows 1..n by date, ties by order_id (a global order without one partition)."""
    return with_position(train, [F.col(date_col), F.col("order_id")], "position")


def validation_tail(train: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Role 'fit' for the first floor((1 - fraction) n) positions, 'validate' for the rest."""
    numbered = training_positions(train)
    n = train.agg(F.count(F.lit(1))).scalar()
    cut = F.floor(n * F.lit(1.0 - fraction))
    return numbered.withColumn("role", F.when(F.col("position") <= cut, F.lit("fit")).otherwise(F.lit("validate")))


def expanding_folds(train: DataFrame, k: int = 3) -> DataFrame:
    """Fold f validates block f of the last k blocks of floor(n/(k+1)) rows, trained on all earlier rows."""
    numbered = training_positions(train)
    n = train.agg(F.count(F.lit(1))).scalar()
    b = F.floor(n / F.lit(k + 1))
    folds = numbered.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    lo = n - (F.lit(k) - F.col("fold") + 1) * b + 1
    hi = n - (F.lit(k) - F.col("fold")) * b
    role = (F.when(F.col("position") < lo, F.lit("train"))
            .when(F.col("position") <= hi, F.lit("validate")))
    return folds.withColumn("role", role).where(F.col("role").isNotNull())


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Row weight n / (2 * count of the row's label), so each class weighs n / 2 in total."""
    n = train.agg(F.count(F.lit(1))).scalar()
    positives = train.agg(F.count_if(F.col(label) == 1)).scalar()
    negatives = train.agg(F.count_if(F.col(label) == 0)).scalar()
    weight = F.when(F.col(label) == 1, n / (2 * positives)).otherwise(n / (2 * negatives))
    return train.withColumn("weight", weight.cast("double"))


@dataclass
class Preprocessor:
    """Impute, standardise and one-hot encode, with every statistic learned from training rows."""

    numeric: Sequence[str] = NUMERIC_FEATURES
    categorical: Sequence[str] = CATEGORICAL_FEATURES
    min_count: int = MIN_SLOT_COUNT

    def fit(self, train: DataFrame) -> "FittedPreprocessor":
        """Learn the statistics and the encoder of the model's ``features`` vector."""
        fitted = self.learn(train)
        fitted.fit_encoder(train)
        return fitted

    def learn(self, train: DataFrame) -> "FittedPreprocessor":
        """Learn the statistics only."""
        num = [F.col(c).cast("double") for c in self.numeric]
        stats_row = train.agg(
            *[F.median(c).alias(f"med_{n}") for c, n in zip(num, self.numeric)],
            *[F.mode(F.col(c), deterministic=True).alias(f"mode_{c}") for c in self.categorical],
        ).first()
        medians = {n: stats_row[f"med_{n}"] for n in self.numeric}
        modes = {c: stats_row[f"mode_{c}"] for c in self.categorical}
        imputed = _impute(train, self.numeric, self.categorical, medians, modes)
        moments = imputed.agg(*[F.avg(n).alias(f"mu_{n}") for n in self.numeric],
                              *[F.stddev_pop(n).alias(f"sd_{n}") for n in self.numeric]).first()
        means = {n: moments[f"mu_{n}"] for n in self.numeric}
        sds = {n: moments[f"sd_{n}"] for n in self.numeric}
        freq = (imputed.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in self.categorical])).alias("e"))
            .groupBy("e.feature", "e.value").agg(F.count(F.lit(1)).alias("n")).collect())
        slots = {c: {} for c in self.categorical}
        for r in freq:
            if r["value"] is not None:
                slots[r["feature"]][r["value"]] = r["value"] if r["n"] >= self.min_count else INFREQUENT
        return FittedPreprocessor(list(self.numeric), list(self.categorical), medians, modes, means, sds, slots)


def _impute(df, numeric, categorical, medians, modes) -> DataFrame:
    return df.withColumns({
        **{n: F.coalesce(F.col(n).cast("double"), F.lit(medians[n]).cast("double")) for n in numeric},
        **{c: F.coalesce(F.col(c), F.lit(modes[c]).cast("string")) for c in categorical},
    })


@dataclass
class FittedPreprocessor:
    """Learned statistics; ``transform`` adds the model's ``features`` vector."""

    numeric: list
    categorical: list
    medians: dict
    modes: dict
    means: dict
    sds: dict
    slots: dict
    encoder: object = None

    def impute(self, df: DataFrame) -> DataFrame:
        return _impute(df, self.numeric, self.categorical, self.medians, self.modes)

    def standardize(self, df: DataFrame) -> DataFrame:
        out = {}
        for n in self.numeric:
            centred = F.col(n) - F.lit(self.means[n])
            sd = self.sds[n]
            out[n] = centred / F.lit(sd) if sd else centred
        return df.withColumns(out)

    def slot_columns(self, df: DataFrame) -> DataFrame:
        """Map each categorical value to its slot; values never seen in training map to NULL."""
        out = {}
        for c in self.categorical:
            mapping = self.slots[c]
            if mapping:
                lookup = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
                out[f"slot_{c}"] = F.when(F.col(c).isNotNull(), F.try_element_at(lookup, F.col(c)))
            else:
                out[f"slot_{c}"] = F.lit(None).cast("string")
        return df.withColumns(out)

    def slot_names_of(self, category: str) -> list[str]:
        return sorted(set(self.slots[category].values()))

    def slot_numbers(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The ``keep`` columns, and as ``in_<column>`` scaled numbers and the number of each slot (0: none)."""
        staged = self.slot_columns(self.standardize(self.impute(df)))
        numbers = []
        for c in self.categorical:
            pairs = [x for i, name in enumerate(self.slot_names_of(c), 1) for x in (F.lit(name), F.lit(i))]
            slot = F.col(f"slot_{c}")
            known = F.when(slot.isNotNull(), F.try_element_at(F.create_map(*pairs), slot)) if pairs else F.lit(None)
            numbers.append(F.coalesce(known.cast("int"), F.lit(0)).alias(f"in_{c}"))
        return staged.select(*keep, *[F.col(c).alias(f"in_{c}") for c in self.numeric], *numbers)

    def fit_encoder(self, train: DataFrame) -> None:
        staged = self.slot_columns(self.impute(train))
        indexers = [StringIndexer(inputCol=f"slot_{c}", outputCol=f"idx_{c}", handleInvalid="keep",
                                  stringOrderType="alphabetAsc").fit(staged) for c in self.categorical]
        for ix in indexers:
            staged = ix.transform(staged)
        # dropLast removes only the extra slot that unseen values fall into: they become all zeros
        ohe = OneHotEncoder(inputCols=[f"idx_{c}" for c in self.categorical],
                            outputCols=[f"ohe_{c}" for c in self.categorical], dropLast=True).fit(staged)
        self.encoder = (indexers, ohe)

    def transform(self, df: DataFrame) -> DataFrame:
        staged = self.slot_columns(self.standardize(self.impute(df)))
        indexers, ohe = self.encoder
        for ix in indexers:
            staged = ix.transform(staged)
        staged = ohe.transform(staged)
        assembler = VectorAssembler(inputCols=list(self.numeric) + [f"ohe_{c}" for c in self.categorical],
                                    outputCol="features", handleInvalid="keep")
        return assembler.transform(staged)

    def slot_names(self) -> list[str]:
        indexers, _ = self.encoder
        return [f"{c}={label}" for c, ix in zip(self.categorical, indexers) for label in ix.labels]
