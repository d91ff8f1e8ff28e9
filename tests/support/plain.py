"""Naive in-memory reference implementations of the listing jobs, with one loop iteration per step.

This module shares no logic with the library, so it serves as an independent test oracle.
"""

import ast
import csv
import datetime
import hashlib
import io
import json
import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tabwright.sources.listings import NUMBER_COLUMNS, REVIEW_SCORES

AS_OF = datetime.date(2023, 7, 1)
DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
FLAG_COLUMNS = [
    "host_is_superhost",
    "host_has_profile_pic",
    "host_identity_verified",
    "instant_bookable",
]
NA_VALUES = pd.io.parsers.readers.STR_NA_VALUES

# Output columns of the compact recipe, in order.
COMPACT_COLUMNS = """
    host_response_rate host_acceptance_rate host_listings_count host_total_listings_count
    accommodates bedrooms beds amenities minimum_nights availability_30 availability_365
    number_of_reviews number_of_reviews_ltm number_of_reviews_l30d review_scores_rating
    review_scores_accuracy review_scores_cleanliness review_scores_checkin
    review_scores_communication review_scores_location review_scores_value instant_bookable
    calculated_host_listings_count calculated_host_listings_count_entire_homes
    calculated_host_listings_count_private_rooms calculated_host_listings_count_shared_rooms
    reviews_per_month host_response_time_score bathrooms_text_score
""".split()


def table(data_dir, name):
    df = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return df.set_index("id") if "id" in df else df


def percent(text):
    text = (text or "").rstrip("%").strip(" ")
    return float(text) if is_decimal(text) else math.nan


def is_decimal(text):
    return bool(DECIMAL_PATTERN.fullmatch(text)) and math.isfinite(float(text))


def is_integer(text):
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


def tenure(text):
    try:
        start_date = datetime.date.fromisoformat(text or "")
    except ValueError:
        return math.nan
    return (AS_OF - start_date).days if start_date.isoformat() == text else math.nan


def quantity(text):
    match = re.search(r"[0-9]+(\.[0-9]+)?", text or "")
    return float(match.group()) if match else 0.0


def bathrooms(text):
    if not (text or "").strip():
        return 1.5
    return quantity(text) * (1 if "shared" in text else 2 if "private" in text else 1.5)


def items(text):
    for parse in (json.loads, ast.literal_eval):
        try:
            parsed = parse((text or "").strip())
        except (ValueError, SyntaxError):
            continue
        return parsed if isinstance(parsed, list) else []
    return []


def get_first_tokens(listings):
    token_lists = listings.host_verifications.sort_index().map(items)
    return list(dict.fromkeys(token for tokens in token_lists for token in tokens))[:3]


def features(recipe, df, statistics_from=None, list_from=None):
    """Return imputed, unscaled features. Statistics and vocabularies come from ``df`` by default."""
    stats_df = df if statistics_from is None else statistics_from
    vocab_df = stats_df if list_from is None or recipe == "compact" else list_from
    result = _parse_numeric_columns(recipe, df).fillna(
        _compute_fill_values(recipe, _parse_numeric_columns(recipe, stats_df))
    )
    for column in FLAG_COLUMNS:
        if set(_impute_flag(recipe, vocab_df, vocab_df, column)) == {"t", "f"}:
            result[column] = _impute_flag(recipe, df, stats_df, column).map(
                {"t": 1.0, "f": 0.0}
            )
        elif recipe == "compact":
            result[column] = 0.0
    for token in get_first_tokens(vocab_df):
        has_token = df.host_verifications.fillna("").str.contains(token, regex=False)
        result[f"host_verification_{token}"] = has_token
    if recipe == "onehot":
        for category in vocab_df.room_type.dropna().unique():
            result[f"room_type_{category}"] = df.room_type == category
    return (result[COMPACT_COLUMNS] if recipe == "compact" else result).astype(float)


def _parse_numeric_columns(recipe, df):
    result = df[NUMBER_COLUMNS].astype(float)
    result["host_since"] = df.host_since.map(tenure)
    result["amenities"] = df.amenities.map(items).map(len)
    if recipe != "onehot":
        response_times = [
            "a few days or more",
            "within a day",
            "within a few hours",
            "within an hour",
        ]
        result["host_response_time_score"] = [
            response_times.index(text) + 1 if text in response_times else 2.5
            for text in df.host_response_time
        ]
        result["bathrooms_text_score"] = df.bathrooms_text.map(bathrooms)
        for column in ("host_response_rate", "host_acceptance_rate"):
            result[column] = df[column].map(percent)
    return result


def _compute_fill_values(recipe, numeric_df):
    medians = numeric_df.median()
    if recipe == "onehot":
        median_fills = medians.filter(regex=r"^(bed|m.*mum_m.*mum_nights|.*_ntm)")
        return {
            **median_fills,
            **dict.fromkeys([*REVIEW_SCORES, "reviews_per_month"], 0),
        }
    zero_filled = medians.filter(
        regex=r"^(bed|minimum_|reviews_per|calculated_host_listings_count$)"
    )
    review_fills = medians[REVIEW_SCORES].fillna(0)
    return {
        **medians,
        **review_fills,
        **dict.fromkeys(zero_filled.index, 0),
        "host_since": 0.5,
    }


def _impute_flag(recipe, df, stats_df, column):
    if recipe == "onehot" and column != "host_is_superhost":
        return df[column]
    fill_value = (
        "f"
        if column == "host_identity_verified"
        else min(stats_df[column].mode(), default=None)
    )
    return df[column].where(df[column].notna(), fill_value)


def standardise(df, by=None, ddof=0):
    by = df if by is None else by
    return (df - by.mean()) / by.std(ddof=ddof).where(by.nunique() > 1, math.inf)


def prepare_features(recipe, df):
    return standardise(features(recipe, df))


def compute_eigenpairs(df, num_components=None, tie_order=None):
    """Return the leading eigenvalues and sign-normalised eigenvectors of the covariance matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(df.to_numpy(), rowvar=False))
    eigenvectors = pd.DataFrame(
        eigenvectors[:, ::-1][:, :num_components], index=df.columns
    )
    ordered = eigenvectors if tie_order is None else eigenvectors.loc[tie_order]
    signs = [
        np.sign(ordered.loc[ordered[component].abs().idxmax(), component])
        for component in eigenvectors
    ]
    return eigenvalues[::-1][:num_components], eigenvectors * signs


def most_related(scores, labels, top_k):
    non_constant = scores.loc[:, scores.var() > 1e-9]
    r_squared = (non_constant.corrwith(labels) ** 2).reindex(scores.columns).fillna(0)
    return sorted(r_squared.sort_values(kind="stable").index[-top_k:])


def sigmoid(margins):
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


@dataclass
class Model:
    weights: pd.Series
    intercept: float

    @classmethod
    def of(cls, df, theta):
        return cls(pd.Series(theta[:-1], index=df.columns), float(theta[-1]))

    def margins(self, df):
        return (
            sum(df[name] * weight for name, weight in self.weights.items())
            + self.intercept
        )

    def probabilities(self, df):
        return sigmoid(self.margins(df))

    def terms(self):
        return [*self.weights.items(), ("intercept", self.intercept)]


def build_design_matrix(df, labels):
    """Return the design matrix (with an intercept column) and labels, dropping rows with nulls."""
    is_complete = df.notna().all(axis=1).to_numpy()
    labels = labels if labels.index.equals(df.index) else labels[df.index]
    return np.c_[df[is_complete], np.ones(is_complete.sum())], labels[
        is_complete
    ].to_numpy(float)


def fit_gradient_descent(df, labels, rate=0.1, steps=1000, link=sigmoid):
    x, y = build_design_matrix(df, labels)
    theta = np.zeros(x.shape[1])
    for _ in range(steps):
        theta -= rate * (link(x @ theta) - y) @ x / len(y)
    return Model.of(df, theta)


def fit_linear_gradient_descent(df, labels, rate, steps):
    return fit_gradient_descent(df, labels, rate, steps, link=lambda margins: margins)


def fit_penalised(df, labels):
    x, y = build_design_matrix(df, labels)
    ridge = np.diag([1.0] * df.shape[1] + [0.0])
    theta = np.zeros(x.shape[1])
    for iteration in range(60):
        p = sigmoid(x @ theta)
        step = np.linalg.solve(
            (x.T * p * (1 - p)) @ x + ridge, (p - y) @ x + ridge @ theta
        )
        theta -= step * (0.5 if iteration < 30 else 1)
    return Model.of(df, theta)


def compute_penalised_loss(model, df, labels):
    margins = model.margins(df).dropna()
    losses = np.logaddexp(0, margins) - labels[margins.index] * margins
    return losses.sum() + (model.weights**2).sum() / 2


def fit_least_squares(df, labels):
    x, y = build_design_matrix(df, labels)
    x = x[:, :-1]
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    return Model.of(df, np.r_[weights, y.mean() - x.mean(axis=0) @ weights])


def roc_area(scores, labels):
    scores = scores.dropna()
    labels = labels[scores.index]
    pairwise_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2 if pairwise_diffs.size else math.nan


def log_loss(probabilities, labels):
    true_class_probs = probabilities.where(
        labels[probabilities.index] == 1, 1 - probabilities
    )
    return -np.log(true_class_probs.clip(lower=1e-15)).mean()


def get_shuffled_positions(ids, seed):
    shuffled_ids = sorted(
        ids, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )
    return pd.Series(range(len(shuffled_ids)), index=shuffled_ids).reindex(ids)


def is_test(ids):
    return 5 * get_shuffled_positions(ids, 42) < len(ids)


def folds(ids):
    return get_shuffled_positions(ids, 2023) % 10


def split_line(text, width):
    """Split a CSV line into fields, mapping NA values to ``None``. Return ``None`` if malformed."""
    try:
        fields = next(csv.reader([text], strict=True))
    except csv.Error:
        return None
    return (
        [None if field in NA_VALUES else field for field in fields]
        if len(fields) == width
        else None
    )


def load_lines(lines):
    """Parse archived CSV lines into accepted records and rejected lines with rejection reasons."""
    columns = lines[lines.line_no == 1].line_text.iloc[0].split(",")
    column_types = dict.fromkeys(columns, str) | dict.fromkeys(NUMBER_COLUMNS, float)
    column_types |= dict.fromkeys(["id", "host_id", "expensive"], int)
    accepted, rejected = [], []
    for line in lines[(lines.line_no > 1) & (lines.line_text != "")].itertuples():
        location = line.line_id, line.file_name, line.line_no
        fields = split_line(line.line_text, len(columns))
        if fields is None:
            rejected.append((*location, "shape", None, line.line_text))
            continue
        record = dict(zip(columns, fields, strict=True))
        if invalid_columns := [
            column for column in columns if not is_valid_field(column, record[column])
        ]:
            reason = {"id": "id", "expensive": "label"}.get(
                invalid_columns[0], "number"
            )
            rejected.append((*location, reason, invalid_columns[0], line.line_text))
        else:
            typed_record = {
                column: text and column_types[column](text)
                for column, text in record.items()
            }
            accepted.append({"file_name": line.file_name} | typed_record)
    return pd.DataFrame(accepted, dtype=object), rejected


def parse_exported_records(lines):
    """Yield ``(file_name, record)`` for each archived record, mapping NA values to ``None``."""
    for file_name, file_lines in lines.sort_values("line_no").groupby("file_name"):
        text = "".join(f"{line}\n" for line in file_lines.line_text).removeprefix(
            "\ufeff"
        )
        for record in csv.DictReader(io.StringIO(text, newline="")):
            yield file_name, {
                column: None if value in NA_VALUES else value
                for column, value in record.items()
            }


def is_valid_field(column, text):
    if column == "expensive":
        return text in ("0", "1")
    if text is None:
        return column != "id"
    if column in ("id", "host_id"):
        return is_integer(text)
    return column not in NUMBER_COLUMNS or is_decimal(text)


def out_of_fold(df, recipe, components, keep):
    """Return each listing's fold and its probability from a model trained on the other folds."""
    fold_ids, predictions = folds(df.index), []
    for fold in range(10):
        train_df = df[fold_ids != fold]
        holdout_df = df[fold_ids == fold]
        train_features = features(recipe, train_df).dropna()
        train_scaled = standardise(train_features, ddof=1)
        eigenvectors = compute_eigenpairs(train_scaled, components)[1]
        eigenvectors = eigenvectors[
            most_related(train_scaled @ eigenvectors, train_df.expensive, keep)
        ]
        model = fit_penalised(train_scaled @ eigenvectors, train_df.expensive)
        holdout_scaled = standardise(
            features(recipe, holdout_df, train_df), train_features, ddof=1
        )
        predictions.append(
            pd.DataFrame(
                {"fold": fold, "p": model.probabilities(holdout_scaled @ eigenvectors)}
            )
        )
    return pd.concat(predictions).reset_index()
