import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.language import LanguageModel
from starloom.llm.quality import QualityModel
from tests.llm.support import generate_text

TEXTS = pa.array([f"{generate_text(40, 1)}\n{generate_text(3, 2)}", "ünï 文字", ""])


def test_quality_model_round_trip_preserves_scores(tmp_path):
    rng = np.random.default_rng(0)
    path = f"{tmp_path}/models/quality.npz"
    model = QualityModel(
        *(rng.normal(zeros, 0.1) for zeros in vars(QualityModel()).values())
    )
    model.save(path)
    assert (
        QualityModel.load(path).scores(TEXTS).tolist() == model.scores(TEXTS).tolist()
    )


@pytest.mark.parametrize("languages", [("de", "pt-BR"), ()])
def test_language_model_round_trip_preserves_languages_and_weights(tmp_path, languages):
    model = LanguageModel.untrained(languages, 4, np.random.default_rng(0))
    uri = (tmp_path / "language model.npz").as_uri()
    model.save(uri)
    loaded = LanguageModel.load(uri)
    assert loaded.languages == languages
    for actual, expected in zip(loaded.weights(), model.weights(), strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)
