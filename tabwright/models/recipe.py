"""Recipes: column rules that turn a raw table into standardised numeric features.

Fitting a :class:`Recipe` computes medians, modes, flags and vocabularies and produces an
:class:`Encoder`, which together with a scaler forms a :class:`Preparation`. Fitting takes a few
scans regardless of the column count, each reading only the columns it needs. The transform is a
single projection, so it also works on streaming DataFrames.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabwright.functions import sql
from tabwright.models.compact import build_scaled_sum_sql, select_compact
from tabwright.models.linear import LinearModel, probability
from tabwright.models.matrix import summarize
from tabwright.models.pca import Projection, Reduction
from tabwright.models.rules import (
    MEDIAN,
    MODE,
    Feature,
    Flag,
    FittedStatistics,
    MultiHot,
    Number,
    OneHot,
    Rule,
    parsed_column_name,
    rule_from_dict,
    rule_to_dict,
)
from tabwright.models.summary import Summary
from tabwright.operators import categories
from tabwright.operators.categories import FlagCounts
from tabwright.operators.columns import melt, require_columns, select_columns
from tabwright.operators.medians import Median, exact_medians, out_of_fold_medians
from tabwright.operators.outliers import OutlierReplacer
from tabwright.operators.scaling import Scaler
from tabwright.runtime import cached, run_concurrently


@dataclass(frozen=True)
class Recipe:
    """Column rules for a table with row key ``key``. Columns without a rule are ignored.

    If ``outlier_sigmas`` is set, values more than that many standard deviations from the feature
    mean are replaced with the feature median, after imputation and before scaling.
    """

    key: str
    rules: Sequence[Rule]
    outlier_sigmas: float | None = None

    def __post_init__(self) -> None:
        name_counts = Counter([self.key, *(rule.name for rule in self.rules)])
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(
                f"the recipe uses the name {', '.join(duplicates)} more than once"
            )

    @property
    def inputs(self) -> list[str]:
        """The required input columns."""
        return list(dict.fromkeys([self.key, *(rule.column for rule in self.rules)]))

    def fit(self, df: DataFrame) -> Preparation:
        """Fit both the encoder and the scaler on ``df``."""
        encoded = self.learn(df).summarize(df)
        return Preparation(encoded.encoder, encoded.scaler())

    def learn(self, df: DataFrame) -> Encoder:
        """Fit the feature list and imputation values on ``df``."""
        require_columns(df, self.inputs)
        vocab_tasks = self._level_searches(df) | {
            rule.name: partial(
                categories.collect_first_tokens, df, rule.column, self.key, rule.first
            )
            for rule in self._open_lists
        }
        medians, flag_counts, *vocabs = run_concurrently(
            df.sparkSession,
            lambda: exact_medians(*self._median_inputs(df)),
            lambda: categories.count_flags(df, self._flag_columns),
            *vocab_tasks.values(),
        )
        stats = self._conclude(
            medians, flag_counts, dict(zip(vocab_tasks, vocabs, strict=True))
        )
        return self._encoder(df, stats)

    def relearn(self, df: DataFrame, previous: FittedStatistics) -> Encoder:
        """Refit the imputation values on ``df``, keeping the feature list from ``previous``."""
        require_columns(df, self.inputs)
        medians, flag_counts = run_concurrently(
            df.sparkSession,
            lambda: exact_medians(*self._median_inputs(df)),
            lambda: categories.count_flags(df, self._flag_columns),
        )
        stats = self._conclude(medians, flag_counts, previous.vocabulary)
        flags = [
            rule
            for rule in self._rules(Flag)
            if rule.column
            in (previous.flags if rule.otherwise == "drop" else stats.flags)
        ]
        # A previously fitted flag may now contain values other than t/f, even as its mode.
        mixed_cols = [
            r.column for r in flags if r.fill == MODE and flag_counts[r.column].n_other
        ]
        modes = {**stats.modes, **categories.collect_modes(df, mixed_cols)}
        return self._encoder(
            df, replace(stats, flags=[rule.column for rule in flags], modes=modes)
        )

    def learn_outside_folds(
        self, df: DataFrame, fold_col: str, folds: int
    ) -> list[Encoder]:
        """Fit one encoder per fold on the remaining folds. All folds share the same few scans.

        One-hot levels come from the full table. A level that appears in only one fold is constant
        in the others and scales to 0, exactly like an unseen level.
        """
        if self.outlier_sigmas is not None:
            raise ValueError("outlier replacement cannot be learned per fold")
        require_columns(df, [*self.inputs, fold_col])
        level_tasks = self._level_searches(df)
        token_tasks = {
            rule.name: partial(
                categories.first_tokens_outside_folds,
                *(df, rule.column, self.key, rule.first, fold_col, folds),
            )
            for rule in self._open_lists
        }
        medians, flag_counts, *vocabs = run_concurrently(
            df.sparkSession,
            lambda: out_of_fold_medians(
                *self._median_inputs(df, [fold_col]), fold_col, folds
            ),
            lambda: categories.count_flags_out_of_fold(
                df, self._flag_columns, fold_col, folds
            ),
            *level_tasks.values(),
            *token_tasks.values(),
        )
        results = dict(zip([*level_tasks, *token_tasks], vocabs, strict=True))
        encoders = []
        for fold in range(folds):
            vocabulary = results | {name: results[name][fold] for name in token_tasks}
            stats = self._conclude(medians[fold], flag_counts[fold], vocabulary)
            encoders.append(Encoder(self, stats))
        return encoders

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the parsed columns that the feature SQL expressions reference."""
        require_columns(df, self.inputs)
        return _add_parsed_columns(df, self.rules)

    def parse_numbers(
        self, df: DataFrame, keep: Sequence[str] = ()
    ) -> tuple[DataFrame, Recipe]:
        """Replace text columns with their parsed numbers; return the table and a recipe for it.

        The returned pair produces the same features from a table that is much cheaper to shuffle.
        """
        recipe = replace(self, rules=[_to_parsed_rule(rule) for rule in self.rules])
        return select_columns(self.parse(df), [*recipe.inputs, *keep]), recipe

    def to_dict(self) -> dict[str, Any]:
        """Serialise the recipe to a JSON-compatible dict."""
        return asdict(self) | {"rules": [rule_to_dict(rule) for rule in self.rules]}

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Recipe:
        """Deserialise a recipe from the output of :meth:`to_dict`."""
        return cls(
            **{**data, "rules": [rule_from_dict(rule) for rule in data["rules"]]}
        )

    def _rules(self, rule_type: type[Rule]) -> list[Rule]:
        return [rule for rule in self.rules if isinstance(rule, rule_type)]

    @property
    def _flag_columns(self) -> list[str]:
        return [rule.column for rule in self._rules(Flag)]

    @property
    def _open_lists(self) -> list[MultiHot]:
        return [rule for rule in self._rules(MultiHot) if rule.tokens is None]

    def _level_searches(self, df: DataFrame) -> dict[str, partial]:
        return {
            rule.name: partial(
                categories.collect_levels, df, rule.column, rule.max_levels
            )
            for rule in self._rules(OneHot)
        }

    def _median_inputs(
        self, df: DataFrame, keep: Sequence[str] = ()
    ) -> tuple[DataFrame, list[str]]:
        """Return the pre-imputation values and the names of the median-imputed features."""
        rules = [rule for rule in self._rules(Number) if rule.fill == MEDIAN]
        exprs = [
            f"{rule.unfilled().expression} AS {sql.name(rule.name)}" for rule in rules
        ]
        return _add_parsed_columns(df, rules).selectExpr(*keep, *exprs), [
            rule.name for rule in rules
        ]

    def _conclude(
        self,
        medians: Mapping[str, Median],
        flag_counts: Mapping[str, FlagCounts],
        vocabulary: Mapping[str, Sequence[str]],
    ) -> FittedStatistics:
        modes = {column: counts.majority for column, counts in flag_counts.items()}
        flags = [
            rule.column
            for rule in self._rules(Flag)
            if flag_counts[rule.column].is_flag(rule.fill_text(modes[rule.column]))
        ]
        median_values = {name: median.value for name, median in medians.items()}
        return FittedStatistics(median_values, modes, flags, vocabulary)

    def _encoder(self, df: DataFrame, stats: FittedStatistics) -> Encoder:
        encoder = Encoder(self, stats)
        if self.outlier_sigmas is None:
            return encoder
        with cached(encoder.transform(df)) as imputed_df:
            outliers = OutlierReplacer.fit(
                imputed_df, encoder.columns, self.outlier_sigmas
            )
        return replace(encoder, outliers=outliers)


@dataclass(frozen=True)
class Encoder:
    """Transforms raw rows into imputed, unscaled features."""

    recipe: Recipe
    learned: FittedStatistics
    outliers: OutlierReplacer | None = None

    @cached_property
    def features(self) -> dict[str, Feature]:
        """The features, keyed by output column name.

        Feature names can contain arbitrary text from the data and may differ only in case. Column
        names therefore replace non-word characters and get a numeric suffix on collision.
        """
        features = {}
        used_names = {self.recipe.key.casefold()}
        for rule in self.recipe.rules:
            for feature in rule.features(self.learned):
                column = base_name = re.sub(r"\W", "_", feature.name)
                suffix = 1
                while column.casefold() in used_names:
                    suffix += 1
                    column = f"{base_name}_{suffix}"
                used_names.add(column.casefold())
                features[column] = feature
        return features

    @property
    def columns(self) -> list[str]:
        return list(self.features)

    @property
    def names(self) -> dict[str, str]:
        """A mapping from output column name to original feature name."""
        return {column: feature.name for column, feature in self.features.items()}

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the key, the encoded features and the ``keep`` columns."""
        require_columns(df, keep)
        imputed_df = self.recipe.parse(df).selectExpr(
            sql.name(self.recipe.key),
            *[
                f"{feat.expression} AS {sql.name(column)}"
                for column, feat in self.features.items()
            ],
            *map(sql.name, keep),
        )
        return self.outliers.transform(imputed_df) if self.outliers else imputed_df

    def compact(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Like :meth:`transform`, but in the :mod:`tabwright.models.compact` format."""
        if self.outliers:
            # Outliers are replaced per indicator, so a one-hot group no longer maps to one level.
            return self.transform(df, keep)
        require_columns(df, keep)
        return select_compact(
            self.recipe.parse(df), self.features, [self.recipe.key, *keep]
        )

    def relearn(self, df: DataFrame) -> Encoder:
        """Return an encoder with the same features and imputation values refitted on ``df``."""
        return self.recipe.relearn(df, self.learned)

    def summarize(self, df: DataFrame, label: str | None = None) -> EncodingResult:
        """Encode the raw table ``df`` and summarise its features in a single scan."""
        features_df = self.compact(df, keep=[label] if label else [])
        return EncodingResult(self, summarize(features_df, self.columns, label))

    def to_long(self, features_df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Unpivot ``columns`` into rows of key, original ``feature`` name and ``value``."""
        value_exprs = {
            self.features[column].name: sql.name(column) for column in columns
        }
        return melt(features_df, value_exprs, keep=[self.recipe.key], name="feature")


@dataclass(frozen=True)
class EncodingResult:
    """An encoder and the summary statistics of the table it encoded."""

    encoder: Encoder
    summary: Summary

    def scaler(self) -> Scaler:
        """Build the scaler that standardises this table's features."""
        unscaled = [
            column for column, feat in self.encoder.features.items() if not feat.scaled
        ]
        return Scaler.standard(self.summary.available).leaving(unscaled)

    def projection(self, reduction: Reduction | None = None) -> Projection:
        """Build the projection from this table's features to model inputs."""
        if reduction is None:
            return Projection.only_scaling(self.scaler())
        return reduction.fit(self.summary.complete)

    def report(self) -> dict[str, Any]:
        """Return the feature table's shape and remaining null counts as a JSON-compatible dict."""
        names = self.encoder.names
        return {
            "rows": self.summary.rows,
            "features": len(names),
            "rows_with_null_feature": self.summary.rows - self.summary.complete.count,
            "null_features": {
                names[column]: count for column, count in self.summary.gaps.items()
            },
        }

    def null_features(self, df: DataFrame) -> DataFrame:
        """Return the key and ``feature`` name of each null that remains after encoding ``df``.

        ``df`` must be the raw table that was summarised. Only features known to contain nulls are
        read.
        """
        columns = list(self.summary.gaps)
        has_null = " OR ".join(
            ["false", *(f"{sql.name(column)} IS NULL" for column in columns)]
        )
        long_df = self.encoder.to_long(
            self.encoder.transform(df).filter(has_null), columns
        )
        return long_df.filter("value IS NULL").drop("value")


@dataclass(frozen=True)
class Preparation:
    """A fitted recipe that transforms raw rows into standardised features."""

    encoder: Encoder
    scaler: Scaler

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the key, the standardised features and the ``keep`` columns."""
        return self.scaler.transform(self.encoder.transform(df, keep))

    def predict(
        self, df: DataFrame, models: Mapping[str, LinearModel], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the key, the ``keep`` columns and one prediction column per named model."""
        features_df = self.encoder.compact(df, keep)
        margins = [
            f"{build_scaled_sum_sql(features_df, self.scaler, model.weights, model.intercept or 0.0)} "
            f"AS {sql.name(name)}"
            for name, model in models.items()
        ]
        scored_df = features_df.selectExpr(
            *map(sql.name, [self.encoder.recipe.key, *keep]), *margins
        )
        logistic_names = [
            name for name, model in models.items() if model.kind == "logistic"
        ]
        return scored_df.withColumns(
            {name: probability(col(sql.name(name))) for name in logistic_names}
        )

    def to_dict(self) -> dict[str, Any]:
        """Serialise the recipe and its fitted state to a JSON-compatible dict."""
        encoder = self.encoder
        return {
            "recipe": encoder.recipe.to_dict(),
            "features": encoder.names,
            "learned": asdict(encoder.learned),
            "outliers": encoder.outliers and asdict(encoder.outliers),
            "scaler": asdict(self.scaler),
        }

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Preparation:
        """Deserialise a fitted recipe from the output of :meth:`to_dict`."""
        encoder = Encoder(
            Recipe.from_dict(data["recipe"]),
            FittedStatistics(**data["learned"]),
            data["outliers"] and OutlierReplacer(**data["outliers"]),
        )
        return cls(encoder, Scaler(**data["scaler"]))


def _add_parsed_columns(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    parsed_cols = {name: expr for rule in rules for name, expr in rule.parsed().items()}
    return df.withColumns(parsed_cols) if parsed_cols else df


def _to_parsed_rule(rule: Rule) -> Rule:
    if not isinstance(rule, Number) or rule.parse is None:
        return rule
    return Number(parsed_column_name(rule), rule.fill, rule.fallback, rename=rule.name)
