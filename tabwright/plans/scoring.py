"""Scoring jobs that predict the probability that each unlabelled listing is expensive."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.functions import clip, predict_class, sigmoid
from tabwright.models import stored
from tabwright.models.classifier import Classifier, TrainingSet
from tabwright.models.linear import MARGIN_LIMIT
from tabwright.models.logistic import GradientDescent, Newton, Solution, Solver
from tabwright.models.pca import Reduction
from tabwright.models.recipe import EncodingResult, Preparation, Recipe
from tabwright.models.rules import MultiHot
from tabwright.models.selection import select_top_tokens
from tabwright.plans.recipes import COMPACT, ONEHOT, SCORED
from tabwright.plans.reporting import JobResult, finalize_job
from tabwright.plans.training import run_fit
from tabwright.runtime import (
    cached,
    run_concurrently,
    new_scratch_path,
    get_scratch_root,
)
from tabwright.sources.csv import write_csv
from tabwright.sources.files import require_disjoint_paths, require_safe_to_overwrite
from tabwright.sources.listings import (
    KEY,
    LABEL,
    SCORING_CSV,
    TRAINING_CSV,
    load_table,
    read_listings,
    table_path,
)
from tabwright.sources.raw_csv import load_csv, restore_files
from tabwright.sources.saved import load_classifier
from tabwright.sources.tables import write_table


@dataclass(frozen=True)
class ScoringJob:
    """Preprocess training and scoring listings, fit a logistic model and write ``id,expensive``.

    The feature list always comes from the training data. With ``own_statistics``, the scoring data
    is imputed and scaled using its own medians, modes, means and standard deviations, which
    compensates for distribution shift between the tables. Without it, a listing's score does not
    depend on the other listings in the batch.
    """

    recipe: Recipe = SCORED
    solver: Solver = GradientDescent()
    reduction: Reduction | None = None
    own_statistics: bool = True
    single_file: bool = False

    def run(
        self,
        spark: SparkSession,
        train_path: str,
        score_path: str,
        output_path: str,
        gaps_path: str | None = None,
    ) -> JobResult:
        """Score Parquet or well-formed CSV tables. See :meth:`run_on` for the outputs."""
        require_disjoint_paths(
            spark, [train_path, score_path], [output_path, gaps_path]
        )
        train, score = run_concurrently(
            spark,
            lambda: read_listings(spark, train_path, [*self.recipe.inputs, LABEL]),
            lambda: read_listings(spark, score_path, self.recipe.inputs),
        )
        return self.run_on(train, score, output_path, gaps_path)

    def run_on_raw_csv(
        self,
        spark: SparkSession,
        train_path: str,
        score_path: str,
        output_path: str,
        quarantine_path: str,
        gaps_path: str | None = None,
    ) -> JobResult:
        """Score raw CSV files, quarantining invalid records in ``train`` and ``score`` tables."""
        require_disjoint_paths(
            spark, [train_path, score_path], [output_path, quarantine_path, gaps_path]
        )
        staging_dir = new_scratch_path(spark, "typed")
        train, score = run_concurrently(
            spark,
            lambda: load_csv(
                spark,
                train_path,
                TRAINING_CSV,
                f"{staging_dir}/train",
                f"{quarantine_path}/train",
            ),
            lambda: load_csv(
                spark,
                score_path,
                SCORING_CSV,
                f"{staging_dir}/score",
                f"{quarantine_path}/score",
            ),
        )
        return self.run_on(train, score, output_path, gaps_path)

    def run_on(
        self,
        train: DataFrame,
        score: DataFrame,
        output_path: str,
        gaps_path: str | None = None,
    ) -> JobResult:
        """Write the predictions as CSV, overwriting existing output, and return them as written.

        A listing that still has a null feature after preprocessing is excluded from training and
        gets no probability. The report includes null counts per feature and the shape of each
        preprocessed table, and the affected listings are written to ``gaps_path``. Numeric strings
        in ``score`` are parsed once and cached for all subsequent passes.
        """
        spark = train.sparkSession
        get_scratch_root(spark)
        require_safe_to_overwrite(spark, output_path)
        parsed_df, post_parse_recipe = self.recipe.parse_numbers(score)
        encoder = self.recipe.learn(train)

        def fit_classifier() -> tuple[EncodingResult, Classifier, Solution]:
            with TrainingSet.encode(train, encoder, LABEL) as training_set:
                return training_set, *training_set.fit(self.solver, self.reduction)

        def encode_scoring_data() -> EncodingResult:
            score_encoder = replace(encoder, recipe=post_parse_recipe)
            return (
                score_encoder.relearn(parsed_df)
                if self.own_statistics
                else score_encoder
            ).summarize(parsed_df)

        def write_predictions() -> DataFrame:
            if self.own_statistics:
                scoring_model = classifier.adapted_to(scoring)
            else:
                preparation = Preparation(
                    scoring.encoder, classifier.preparation.scaler
                )
                scoring_model = replace(classifier, preparation=preparation)
            return write_csv(
                scoring_model.predict_proba(parsed_df, LABEL),
                output_path,
                self.single_file,
            )

        def write_null_features() -> None:
            if gaps_path is not None:
                train_nulls = training.null_features(train).selectExpr(
                    "'training' AS side", "*"
                )
                score_nulls = scoring.null_features(parsed_df).selectExpr(
                    "'scoring' AS side", "*"
                )
                write_table(train_nulls.union(score_nulls), gaps_path)

        with cached(parsed_df):
            (training, classifier, solution), scoring = run_concurrently(
                spark, fit_classifier, encode_scoring_data
            )
            predictions, _ = run_concurrently(
                spark, write_predictions, write_null_features
            )
        report = {"training": training.report(), "scoring": scoring.report()}
        return finalize_job(
            "scoring", predictions, report | {"passes": solution.passes}, output_path
        )


def run_saved_model(
    spark: SparkSession,
    model_folder: str,
    score_path: str,
    output_path: str,
    single_file: bool = False,
) -> DataFrame:
    """Score listings with what :func:`~tabwright.plans.training.run_fit` saved, and that alone."""
    require_disjoint_paths(spark, [model_folder, score_path], [output_path])
    classifier = load_classifier(spark, model_folder)
    listings = read_listings(
        spark, score_path, classifier.preparation.encoder.recipe.inputs
    )
    return write_csv(
        classifier.predict_proba(listings, LABEL), output_path, single_file
    )


def train_and_score_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main scoring job with the ``SCORED`` recipe and 1000 gradient descent steps."""
    return _run(spark, data_dir, ScoringJob(SCORED))


def train_and_score_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main scoring job with the ``ONEHOT`` recipe."""
    return _run(spark, data_dir, ScoringJob(ONEHOT))


def train_and_score_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main scoring job with the ``COMPACT`` recipe."""
    return _run(spark, data_dir, ScoringJob(COMPACT))


def pca_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score on 42 principal components of ``ONEHOT``, with 3000 gradient descent steps."""
    return _run(
        spark, data_dir, ScoringJob(ONEHOT, GradientDescent(steps=3000), Reduction(42))
    )


def pca_select_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the PCA scoring job, selecting the 20 components most associated with the label."""
    job = ScoringJob(ONEHOT, GradientDescent(steps=3000), Reduction(42, keep=20))
    return _run(spark, data_dir, job)


def amenity_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score an L2-regularised model on ``COMPACT`` plus the 50 most predictive amenities."""
    train = load_table(spark, data_dir, "train_listings")
    score = load_table(spark, data_dir, "score_listings")
    base_encoder, top_amenities = run_concurrently(
        spark,
        lambda: COMPACT.learn(train),
        lambda: select_top_tokens(train, "amenities", LABEL, k=50),
    )
    amenity_rule = MultiHot("amenities", "amenity", tokens=top_amenities, scaled=False)
    encoder = replace(
        base_encoder, recipe=replace(COMPACT, rules=[*COMPACT.rules, amenity_rule])
    )
    with TrainingSet.encode(train, encoder, LABEL) as training:
        classifier, _ = training.fit(Newton())
    return write_csv(
        classifier.predict_proba(score, LABEL), new_scratch_path(spark, "predictions")
    )


def csv_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``COMPACT`` scoring job end to end, from the archived raw CSV files to CSV output."""
    scratch_dir = new_scratch_path(spark, "csv-scoring")
    train_path = f"{scratch_dir}/train"
    score_path = f"{scratch_dir}/score"
    run_concurrently(
        spark,
        lambda: restore_files(
            load_table(spark, data_dir, "train_csv_lines"), train_path
        ),
        lambda: restore_files(
            load_table(spark, data_dir, "score_csv_lines"), score_path
        ),
    )
    output_paths = f"{scratch_dir}/predictions", f"{scratch_dir}/quarantine"
    return (
        ScoringJob(COMPACT)
        .run_on_raw_csv(spark, train_path, score_path, *output_paths)
        .table
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the regularised model, then reload it to score new listings."""
    scratch_dir = new_scratch_path(spark, "saved-model")
    run_fit(spark, table_path(data_dir, "train_listings"), f"{scratch_dir}/model")
    score_path = table_path(data_dir, "score_listings")
    return run_saved_model(
        spark, f"{scratch_dir}/model", score_path, f"{scratch_dir}/predictions"
    )


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored linear model's prediction for each unlabelled listing."""
    return _score_stored_models(spark, data_dir, "linear").withColumnRenamed(
        "margin", "prediction"
    )


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored logistic model's probability and class for each unlabelled listing."""
    return (
        _score_stored_models(spark, data_dir, "logistic")
        .withColumn("margin", clip(col("margin"), -MARGIN_LIMIT, MARGIN_LIMIT))
        .withColumn("probability", sigmoid(col("margin")))
        .withColumn("predicted", predict_class(col("probability")))
    )


def _run(spark: SparkSession, data_dir: str, job: ScoringJob) -> DataFrame:
    input_paths = table_path(data_dir, "train_listings"), table_path(
        data_dir, "score_listings"
    )
    scratch_dir = new_scratch_path(spark, "scoring")
    return job.run(
        spark, *input_paths, f"{scratch_dir}/predictions", f"{scratch_dir}/gaps"
    ).table


def _score_stored_models(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    terms = load_table(spark, data_dir, "model_terms").filter(col("kind") == kind)
    listings = load_table(spark, data_dir, "score_listings")
    return stored.compute_margins(listings, stored.read_models(terms), KEY)
