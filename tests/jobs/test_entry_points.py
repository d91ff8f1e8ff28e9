"""Test job entry points: output files, reports, failure handling and recovery."""

import json
import math

import pandas as pd
import pytest

from tabwright import catalog, cli
from tabwright.models import tracing
from tabwright.models.logistic import GradientDescent, Newton
from tabwright.models.pca import Reduction
from tabwright.models.recipe import Recipe
from tabwright.models.rules import MEDIAN, Number
from tabwright.operators.columns import MissingColumnError
from tabwright.plans import comparison, evaluation, preparation, training, validation
from tabwright.plans.recipes import COMPACT, ONEHOT, SCORED
from tabwright.plans.scoring import ScoringJob
from tests.support import plain
from tests.support.compare import assert_same_rows, pandas_to_rows

SMALL_RECIPE = Recipe(
    "id", [Number("beds"), Number("accommodates", MEDIAN), Number("longitude", 0.0)]
)


@pytest.fixture(scope="module")
def train_path(made_up_dir):
    return f"{made_up_dir}/train_listings.parquet"


@pytest.fixture(scope="module")
def listings(made_up_dir):
    return plain.table(made_up_dir, "train_listings")


@pytest.fixture
def recipe_file(tmp_path):
    (tmp_path / "recipe.json").write_text(json.dumps(SMALL_RECIPE.to_dict()))
    return f"{tmp_path}/recipe.json"


def build_small_features(listings):
    fill_values = {"accommodates": listings.accommodates.median(), "longitude": 0}
    return plain.standardise(
        listings[["beds", "accommodates", "longitude"]].fillna(fill_values)
    )


def test_cli_scores_csv_files(spark, listings, recipe_file, tmp_path):
    source = f"{tmp_path}/listings.csv"
    output = tmp_path / "out"
    nulls_path = f"{tmp_path}/gaps"
    listings.to_csv(source)
    options = ["--recipe", recipe_file, "--single-file", "--gaps", nulls_path]
    cli.main(["score", source, source, str(output), *options, "--steps", "1"])
    cli.main(["score", source, source, str(output), *options])

    features = build_small_features(listings)
    expected = plain.fit_gradient_descent(features, listings.expensive).probabilities(
        features
    )
    (csv_file,) = output.glob("*.csv")
    actual = pd.read_csv(csv_file, index_col="id").expensive
    pd.testing.assert_series_equal(
        actual.sort_index(), expected.sort_index(), check_names=False
    )

    null_beds_ids = listings.index[listings.beds.isna()]
    assert json.loads((output / "_report.json").read_text())["scoring"] == {
        "rows": len(listings),
        "features": 3,
        "rows_with_null_feature": len(null_beds_ids),
        "null_features": {"beds": len(null_beds_ids)},
    }
    expected_nulls = [
        (dataset, key, "beds")
        for dataset in ("training", "scoring")
        for key in null_beds_ids
    ]
    assert_same_rows(spark.read.parquet(nulls_path), expected_nulls)


def test_saved_model_scores_single_listing_without_training_data(
    spark, listings, recipe_file, tmp_path
):
    listings.reset_index().astype({"expensive": "int32"}).to_parquet(tmp_path / "train")
    cli.main(["fit", f"{tmp_path}/train", f"{tmp_path}/model", "--recipe", recipe_file])
    (tmp_path / "train").write_text("no longer readable")
    listings.reset_index()[SMALL_RECIPE.inputs][:1].to_parquet(tmp_path / "one")
    cli.main(["apply", f"{tmp_path}/model", f"{tmp_path}/one", f"{tmp_path}/out"])

    features = build_small_features(listings)
    model = plain.fit_penalised(features, listings.expensive)
    actual = spark.read.csv(f"{tmp_path}/out", header=True, inferSchema=True)
    assert_same_rows(
        actual, pandas_to_rows(model.probabilities(features[:1]).reset_index())
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/model/terms"), model.terms())
    report = json.loads((tmp_path / "model" / "_report.json").read_text())
    min_loss = plain.compute_penalised_loss(model, features, listings.expensive)
    assert report["objective"] == pytest.approx(min_loss)
    assert report["passes"] < 10


def test_scoring_rejects_missing_label_and_overlapping_paths(
    spark, made_up_dir, train_path, tmp_path
):
    with pytest.raises(MissingColumnError, match="no column expensive"):
        ScoringJob().run(
            spark, f"{made_up_dir}/score_listings.parquet", train_path, str(tmp_path)
        )
    with pytest.raises(ValueError, match="overlaps"):
        ScoringJob().run(spark, train_path, train_path, made_up_dir)


def test_reruns_overwrite_output_without_success_marker(
    spark, train_path, tmp_path, setting
):
    setting("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    job = ScoringJob(SMALL_RECIPE, GradientDescent(steps=1))
    for _ in range(2):
        scored_df = job.run(spark, train_path, train_path, f"{tmp_path}/scores").table
        features_df = preparation.run_preparation(
            spark, train_path, f"{tmp_path}/features", SMALL_RECIPE
        )
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert (
        scored_df.count()
        == features_df.count()
        == spark.read.parquet(train_path).count()
    )


@pytest.mark.parametrize("recipe", [COMPACT, ONEHOT])
def test_model_comparison_runs_without_codegen_fallback(
    spark, train_path, setting, recipe
):
    setting("spark.sql.codegen.fallback", False)
    assert (
        comparison.run_model_comparison(spark, train_path, recipe=recipe).table.count()
        == 17
    )


def test_gradient_descent_resumes_from_checkpoint(
    spark, train_path, tmp_path, monkeypatch
):
    def run(folder, solver=GradientDescent(rate=0.01)):
        return training.run_loss_curve(
            spark, train_path, f"{tmp_path}/{folder}", SMALL_RECIPE, solver
        )

    original_write_json = tracing.Location.write_json
    checkpoint_steps = []

    def interrupt_once_at_step_400(self, document):
        checkpoint_steps.append(document["milestone"]["step"])
        if len(checkpoint_steps) == 5:
            raise KeyboardInterrupt
        original_write_json(self, document)

    uninterrupted_rows = run("unbroken").collect()
    monkeypatch.setattr(tracing.Location, "write_json", interrupt_once_at_step_400)
    with pytest.raises(KeyboardInterrupt):
        run("stopped")
    assert_same_rows(run("stopped"), uninterrupted_rows)
    assert checkpoint_steps == [*range(0, 500, 100), *range(400, 1100, 100)]
    assert uninterrupted_rows[0].log_loss == pytest.approx(math.log(2))
    with pytest.raises(ValueError, match="another rate"):
        run("stopped", GradientDescent(rate=0.1))


def test_regression_reports_divergence(spark, listings, tmp_path):
    train_pdf = listings.assign(last_review="2023-01-01").reset_index()
    train_pdf.to_parquet(tmp_path / "train")
    stable = training.run_complete_case_regression(spark, f"{tmp_path}/train")
    assert stable.report == {"rows": len(train_pdf.dropna()), "problem": None}
    unstable = training.run_complete_case_regression(
        spark, f"{tmp_path}/train", rate=0.5
    )
    assert "diverges" in unstable.report["problem"]
    expected = [
        (term, None, ols_weight, n_rows)
        for term, _, ols_weight, n_rows in stable.table.collect()
    ]
    assert_same_rows(unstable.table, expected)


def test_model_comparison_reports_class_metrics_and_first_probabilities(
    spark, train_path, listings
):
    report = comparison.run_model_comparison(
        spark, train_path, recipe=SMALL_RECIPE
    ).report
    features = build_small_features(listings)
    is_test = plain.is_test(listings.index)
    model = plain.fit_penalised(features[~is_test], listings.expensive)
    expected = model.probabilities(features[is_test]).dropna().sort_index()
    first_probs, class_metrics = (
        report["logistic_l2"][key] for key in ("first_probabilities", "classes")
    )
    assert dict(first_probs) == pytest.approx(expected[:5].to_dict())
    assert class_metrics.keys() == {"0", "1", "macro", "weighted"}
    assert class_metrics["weighted"]["support"] == len(expected)
    assert report.keys() == {"logistic_gd", "logistic_l2"}


def test_leak_free_validation_handles_different_features_per_fold(
    spark, listings, tmp_path
):
    # With one non-boolean value, instant_bookable is detected as a flag only in the fold that
    # holds that row out, where the value becomes null.
    train_pdf = listings.sort_index()
    train_pdf.loc[train_pdf.index[0], ["instant_bookable", "host_verifications"]] = (
        "maybe",
        "['rare']",
    )
    train_pdf.reset_index().to_parquet(tmp_path / "train")
    result = validation.run_leak_free_validation(
        spark, f"{tmp_path}/train", None, SCORED, Newton(), Reduction(12, keep=6)
    )
    expected = plain.out_of_fold(train_pdf, "scored", components=12, keep=6)
    assert expected.p.isna().sum() == 1
    assert_same_rows(result.table, pandas_to_rows(expected))
    fold_aucs = (
        expected.set_index("id")
        .groupby("fold")
        .p.apply(plain.roc_area, train_pdf.expensive)
    )
    assert result.report["fold_auc"] == pytest.approx(list(fold_aucs))
    assert result.report["mean_auc"] == pytest.approx(fold_aucs.mean())
    assert result.report["std_auc"] == pytest.approx(fold_aucs.std(ddof=0))


def test_rerun_check_reports_whether_runs_match(spark, made_up_dir, tmp_path):
    predictions = plain.table(made_up_dir, "run_predictions").dropna().reset_index()
    predictions.to_parquet(tmp_path / "runs")
    paths = f"{tmp_path}/runs", f"{tmp_path}/out"
    assert evaluation.run_rerun_check(spark, *paths, "run_a", "run_a").report["agree"]
    assert not evaluation.run_rerun_check(spark, *paths, "run_a", "run_b").report[
        "agree"
    ]


def test_jobs_can_be_listed_and_run_by_name(spark, made_up_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.jobs())
    cli.main(["run", "detect_flags", made_up_dir, "--save", f"{tmp_path}/flags"])
    assert "instant_bookable" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/flags").count() == 17
