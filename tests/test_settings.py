import json
from pathlib import Path

import pytest

from tillcast.settings import CleaningRules, SearchSettings, Settings


def test_settings_json_round_trip():
    settings = Settings(
        seed=7,
        cleaning=CleaningRules(log_sales_at_most=None, replacement=5),
        search=SearchSettings(learner="random_forest", space={"max_depth": [3, None]}),
    )
    assert Settings.from_dict(json.loads(json.dumps(settings.to_dict()))) == settings


def test_missing_keys_use_defaults():
    settings = Settings.from_dict({"cleaning": {"customers_below": 10}})
    assert settings == Settings(cleaning=CleaningRules(customers_below=10))


def test_example_file_matches_defaults():
    example = Settings.from_file(Path(__file__).parent.parent / "settings.example.json")
    assert example == Settings(search=SearchSettings(space=SearchSettings().dimensions))


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({"cleaning": {"max_customers": 1}}, "unknown settings"),
        (
            {"cleaning": {"log_sales_at_most": None, "log_sales_at_least": None}},
            "one bound",
        ),
        ({"search": {"method": "bayesian"}}, "unknown search method"),
        ({"search": {"learner": "linear"}}, "unknown learner"),
        ({"search": {"folds": 0}}, "at least 1"),
        ({"features": {"diff_shift": -1}}, "future"),
        ({"holdout_share": 1}, "between 0 and 1"),
    ],
)
def test_invalid_settings_are_rejected(values, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_dict(values)
