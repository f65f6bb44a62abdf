from datetime import date, datetime

from labelflow.operators import requests
from tests.support import to_multiset


def test_identical_predictions_are_exploded_once_per_day(table, monkeypatch):
    input_counts = []
    original_fn = requests.one_row_per_label
    monkeypatch.setattr(
        requests,
        "one_row_per_label",
        lambda df: input_counts.append(df.count()) or original_fn(df),
    )
    predictions = [
        (datetime(2025, 3, 1, hour), "12" if hour < 20 else "00") for hour in range(24)
    ] + [(None, "01")]
    counts_df = requests.daily_positives(
        table("sent_at timestamp_ntz, predicted string", predictions)
    )
    day = date(2025, 3, 1)
    assert to_multiset(counts_df) == to_multiset(
        [(day, 0, 24, 20), (day, 1, 24, 0), (None, 0, 1, 0), (None, 1, 1, 1)]
    )
    assert input_counts == [3]
