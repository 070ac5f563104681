"""Reference metric implementations on pandas columns, used to verify the Spark results."""

import json
from pathlib import Path
from urllib.parse import urlparse

import numpy as np


def hours_class(hours):
    return np.digitize(hours, [24, 168])


def macro_f1(actual, predicted):
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    return np.mean(
        [
            2
            * np.sum((actual == c) & (predicted == c))
            / np.sum([actual == c, predicted == c])
            for c in np.union1d(actual, predicted)
        ]
    )


def error_and_f1(predictions_pdf):
    labeled_pdf = predictions_pdf.dropna(subset="actual_hours")
    actual = labeled_pdf.actual_hours
    predicted = labeled_pdf.predicted_hours
    return (actual - predicted).abs().mean(), macro_f1(
        hours_class(actual), hours_class(predicted)
    )


def rank_correlation(predictions_pdf):
    return (
        predictions_pdf[["actual_hours", "predicted_hours"]]
        .dropna()
        .rank()
        .corr()
        .iloc[0, 1]
    )


def assert_valid_hours(predictions_pdf, key="issue_id"):
    assert predictions_pdf[key].is_unique
    assert (
        np.isfinite(predictions_pdf.predicted_hours).all()
        and (predictions_pdf.predicted_hours >= 0).all()
    )


def run_folder(warehouse):
    """Return the directory of the warehouse's only model run."""
    (run_dir,) = Path(urlparse(warehouse.path("runs")).path).glob("*/*")
    return run_dir


def run_report(warehouse):
    return json.loads((run_folder(warehouse) / "report.json").read_text())
