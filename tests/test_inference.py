"""Test inference with user-supplied models on executors. Models, prompts and API key are fake."""

import io
import json
import sys
import uuid
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock, Mock, patch
from urllib.error import HTTPError

import numpy as np
import pytest
from tokenizers import Tokenizer, pre_tokenizers, processors
from tokenizers.models import WordPiece

from crowdtone.inference import models
from crowdtone.inference.narrative import INSTRUCTIONS, write_narrative
from crowdtone.inference.steps import make_entity_annotator, make_tone_annotator
from crowdtone.jobs.datasets import store_scored_posts
from crowdtone.operators.scoring import Scorer
from crowdtone.schemas import POST_SCHEMA, TOTALS_SCHEMA
from crowdtone.settings import TONES
from tests.comparison import read_text_output, collect_sorted_tuples
from tests.samples import NOW, WEIGHTING, make_df

TAGS = ["O", "B-ORG", "I-ORG"]
TAG_OF_TOKEN = {"[UNK]": 0, "[CLS]": 1, "[SEP]": 1, "Alt": 1, "##ura": 0, "Motors": 2}


def make_tokenizer_json():
    tokenizer = Tokenizer(
        WordPiece({token: index for index, token in enumerate(TAG_OF_TOKEN)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    return tokenizer.to_str().encode()


def mock_onnx_model(predict):
    """Patch ONNX Runtime with a fake session that delegates inference to `predict`."""
    inputs = [SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")]
    session = SimpleNamespace(
        get_inputs=lambda: inputs, run=lambda _, feed: [predict(**feed)]
    )
    return patch("onnxruntime.InferenceSession", return_value=session)


def test_scorer_accepts_models_instead_of_lookup_tables(spark, folder):
    def load_entity_model():
        return lambda texts: [
            [(text[-3:], "ORG", len(text) - 2)] if text else [] for text in texts
        ]

    def load_tone_model():
        return lambda texts: [
            [1, 9 * ("up" in text), 9 * ("down" in text)] for text in texts
        ]

    classify = make_tone_annotator(
        load_tone_model, ["Neutral", "Positive", "Negative"], batch_size=2
    )
    scorer = Scorer(
        make_entity_annotator(load_entity_model, batch_size=2), classify, WEIGHTING
    )
    titles = {"a": "long " * 9000 + "up ABC", "b": None, "c": "down XYZ"}
    rows = [
        {"id": key, "title": title, "created_utc": NOW} for key, title in titles.items()
    ]
    posts = make_df(spark, POST_SCHEMA, rows)
    assert collect_sorted_tuples(
        store_scored_posts(posts.coalesce(1), folder, scorer).drop("text")
    ) == [
        ("a", [("ABC", "ORG")], "positive", 1),
        ("b", [], "neutral", 1),
        ("c", [("XYZ", "ORG")], "negative", 1),
    ]


def test_model_is_cached_across_tasks_and_processes_each_post_once(
    spark, scorer, tmp_path
):
    def load_model():
        log_path = tmp_path / uuid.uuid4().hex

        def predict(texts):
            with log_path.open("a") as log:
                log.write("." * len(texts))
            return [[("Altura", "ORG", 1)] * 3 for _ in texts]

        return predict

    num_tasks = 8 * spark.sparkContext.defaultParallelism
    posts = make_df(
        spark, POST_SCHEMA, [{"title": "text"}] * 2 * num_tasks
    ).repartition(num_tasks)
    mentions = Scorer(make_entity_annotator(load_model), scorer.classify_tone).mentions(
        posts
    )
    assert len(mentions.collect()) == 3 * 2 * num_tasks
    texts_per_model = [len(log.read_text()) for log in tmp_path.iterdir()]
    assert (
        sum(texts_per_model) == 2 * num_tasks and len(texts_per_model) < num_tasks / 2
    )


@pytest.mark.parametrize("logits", [[1, 2], [1, 2, 3, 4], [float("nan"), 0, 0]])
def test_tone_annotator_raises_on_invalid_logits(spark, logits):
    classify = make_tone_annotator(lambda: lambda texts: [logits for _ in texts], TONES)
    with pytest.raises(Exception, match="unknown tone"):
        classify(make_df(spark, "text string", [("text",)])).collect()


def test_tone_annotator_rejects_unknown_labels(spark):
    with pytest.raises(ValueError, match="LABEL_0"):
        make_tone_annotator(Mock(), ["LABEL_0", "LABEL_1", "LABEL_2"])


@pytest.mark.parametrize(("window", "overlap"), [(512, 64), (9, 3), (8, 4), (5, 0)])
def test_onnx_entity_model_windows_cover_full_text(window, overlap):
    def predict_tags(input_ids, attention_mask):
        assert input_ids.shape[1] <= window
        return np.eye(3)[np.array(list(TAG_OF_TOKEN.values()))[input_ids]]

    with mock_onnx_model(predict_tags):
        model = models.OnnxEntityModel(
            b"", make_tokenizer_json(), TAGS, window, overlap
        )
    sentence = "🚀 so Altura  Motors Altura is up. "
    expected = [
        (name, "ORG", repeat * len(sentence) + start)
        for repeat in range(150)
        for name, start in (("Altura  Motors", 6), ("Altura", 21))
    ]
    assert model(["", sentence * 150, "Altura"]) == [
        [],
        expected,
        [("Altura", "ORG", 1)],
    ]


def test_onnx_tone_model_truncates_to_512_tokens():
    with mock_onnx_model(
        lambda input_ids, attention_mask: attention_mask.sum(1, keepdims=True)
    ):
        model = models.OnnxToneModel(b"", make_tokenizer_json())
    assert model(["", "Altura", "word " * 900]) == [[2], [4], [512]]


def test_spacy_span_offsets_are_one_based():
    document = SimpleNamespace(
        ents=[SimpleNamespace(text="Altura", label_="ORG", start_char=0)]
    )
    spacy = Mock(**{"load.return_value.pipe.return_value": [document]})
    with patch.dict(sys.modules, spacy=spacy):
        assert models.spacy_entities("small")(["Altura"]) == [[("Altura", "ORG", 1)]]


def test_transformers_classifier_truncates_to_512_tokens():
    transformers = MagicMock()
    tokenizer = transformers.AutoTokenizer.from_pretrained()
    tokenizer().to.return_value = {"input_ids": [[1]]}
    classifier = transformers.AutoModelForSequenceClassification.from_pretrained().to()
    classifier().logits = np.array([[0.0, 1.0, 2.0]])
    with patch.dict(sys.modules, torch=MagicMock(), transformers=transformers):
        assert models.transformers_tone("tone")(["text"]) == [[0, 1, 2]]
    assert (
        tokenizer.call_args.kwargs.items()
        >= {"truncation": True, "max_length": 512}.items()
    )
    classifier.assert_called_with(input_ids=[[1]])


def test_chat_model_sends_prompt_with_api_key(monkeypatch):
    monkeypatch.setenv("CHAT_KEY", "made-up")
    response = io.BytesIO(
        json.dumps({"choices": [{"message": {"content": "Hold."}}]}).encode()
    )
    with patch.object(models, "urlopen", return_value=response) as mock_urlopen:
        assert models.chat_model("https://chat.example/v1", "m", "CHAT_KEY")(
            ["Well?"]
        ) == ["Hold."]
    (request,) = mock_urlopen.call_args.args
    assert request.get_header("Authorization") == "Bearer made-up"
    assert json.loads(request.data)["messages"] == [
        {"role": "user", "content": "Well?"}
    ]


def test_chat_model_retries_only_transient_errors():
    def make_http_error(code):
        return HTTPError(
            "https://chat.example/v1", code, "made up for the test", None, None
        )

    response = io.BytesIO(
        json.dumps({"choices": [{"message": {"content": "Hold."}}]}).encode()
    )
    outcomes = [make_http_error(429), TimeoutError(), response, make_http_error(401)]
    chat = models.chat_model("https://chat.example/v1", "m")
    urlopen_patch = patch.object(models, "urlopen", side_effect=outcomes)
    with urlopen_patch, patch.object(models, "time") as mock_time:
        assert chat(["Well?"]) == ["Hold."]
        with pytest.raises(HTTPError, match="401"):
            chat(["And?"])
    assert [call.args for call in mock_time.sleep.call_args_list] == [(1,), (2,)]


def test_narrative_covers_full_report_in_order(spark, folder):
    totals = make_df(
        spark, TOTALS_SCHEMA, [(f"name {n}", 10, 0, 0, 100 - n) for n in range(7)]
    )
    sections = write_narrative(totals, folder, lambda: list, entities_per_section=3)
    assert collect_sorted_tuples(sections.drop("analysis")) == [
        (1, 1, 3),
        (2, 4, 6),
        (3, 7, 7),
    ]
    echoed = read_text_output(Path(folder, "narrative_text")).replace(INSTRUCTIONS, "")
    assert (
        echoed.split()
        == read_text_output(Path(folder, "report_text")).split("\n", 2)[2].split()
    )


def test_report_is_written_even_if_llm_fails(spark, folder):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        write_narrative(
            make_df(spark, TOTALS_SCHEMA, [("Altura", 10, 0, 0, 1)]),
            folder,
            lambda: 1 / 0,
        )
    assert "Company: Altura" in read_text_output(Path(folder, "report_text"))
