"""Adapters for common model types. Wrap one in `functools.partial` to get a loader.

Model libraries are imported lazily at load time, so they are only required on executors.
"""

import json
import os
import time
from collections.abc import Sequence
from pathlib import Path
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import numpy as np

from crowdtone.inference.steps import Model
from crowdtone.operators.tone import TONE_WINDOW

Span = tuple[str, str, int]


def spacy_entities(name: str) -> Model:
    """Load an installed spaCy pipeline for NER, with the parser and tagger disabled."""
    import spacy

    pipeline = spacy.load(name, disable=["parser", "tagger"])
    return lambda texts: [
        [(span.text, span.label_, span.start_char + 1) for span in document.ents]
        for document in pipeline.pipe(texts)
    ]


def transformers_tone(
    name: str, device: str = "cpu", window: int = TONE_WINDOW
) -> Model:
    """Load a Transformers sequence classifier that truncates its input to `window` tokens."""
    import torch
    import transformers

    tokenizer = transformers.AutoTokenizer.from_pretrained(name)
    model = transformers.AutoModelForSequenceClassification.from_pretrained(name).to(
        device
    )

    def predict_logits(texts: list[str]) -> list[list[float]]:
        inputs = tokenizer(
            texts, padding=True, truncation=True, max_length=window, return_tensors="pt"
        )
        with torch.inference_mode():
            return model(**inputs.to(device)).logits.tolist()

    return predict_logits


class _OnnxEncoder:
    """An ONNX transformer and its tokenizer, each loaded from a file path or raw bytes."""

    def __init__(self, graph: str | bytes, tokenizer: str | bytes) -> None:
        import onnxruntime
        import tokenizers

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(graph, options)
        definition = (
            tokenizer if isinstance(tokenizer, bytes) else Path(tokenizer).read_bytes()
        )
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def _logits(self, sequences: Sequence[Sequence[int]]) -> np.ndarray:
        ids = np.zeros((len(sequences), max(1, *map(len, sequences))), np.int64)
        mask = np.zeros_like(ids)
        for row, sequence in enumerate(sequences):
            ids[row, : len(sequence)], mask[row, : len(sequence)] = sequence, 1
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        input_feed = {
            spec.name: inputs[spec.name] for spec in self._session.get_inputs()
        }
        return self._session.run(None, input_feed)[0]


class OnnxToneModel(_OnnxEncoder):
    """A sequence classifier that truncates each text to `window` tokens."""

    def __init__(
        self, graph: str | bytes, tokenizer: str | bytes, window: int = TONE_WINDOW
    ) -> None:
        super().__init__(graph, tokenizer)
        self._tokenizer.enable_truncation(window)

    @classmethod
    def from_folder(cls, folder: str) -> "OnnxToneModel":
        """Load `model.onnx` and `tokenizer.json`."""
        return cls(f"{folder}/model.onnx", f"{folder}/tokenizer.json")

    def __call__(self, texts: list[str]) -> list[list[float]]:
        return self._logits(
            [self._tokenizer.encode(text).ids for text in texts]
        ).tolist()


class OnnxEntityModel(_OnnxEncoder):
    """A token classifier whose outputs map to BIO `tags` such as O, B-ORG and I-ORG.

    Texts longer than `window` tokens are split into sliding windows that share `overlap` tokens.
    Each token takes its tag from the window in which it has the most context.
    """

    _WINDOWS_PER_CALL = 32

    def __init__(
        self,
        graph: str | bytes,
        tokenizer: str | bytes,
        tags: Sequence[str],
        window: int = 512,
        overlap: int = 64,
    ) -> None:
        super().__init__(graph, tokenizer)
        self._tokenizer.enable_truncation(window, stride=overlap)
        self._tags, self._overlap = list(tags), overlap

    @classmethod
    def from_folder(cls, folder: str) -> "OnnxEntityModel":
        """Load `model.onnx` and `tokenizer.json`, with tags from `id2label` in `config.json`."""
        id2label = json.loads(Path(folder, "config.json").read_bytes())["id2label"]
        tags = [id2label[index] for index in sorted(id2label, key=int)]
        return cls(f"{folder}/model.onnx", f"{folder}/tokenizer.json", tags)

    def __call__(self, texts: list[str]) -> list[list[Span]]:
        encoded = [
            [first, *first.overflowing] for first in map(self._tokenizer.encode, texts)
        ]
        sequences = [window.ids for windows in encoded for window in windows]
        predictions = (
            row
            for start in range(0, len(sequences), self._WINDOWS_PER_CALL)
            for row in self._logits(
                sequences[start : start + self._WINDOWS_PER_CALL]
            ).argmax(-1)
        )
        return [
            self._spans(
                text, self._tokens(windows, [next(predictions) for _ in windows])
            )
            for text, windows in zip(texts, encoded)
        ]

    def _tokens(
        self, windows: Sequence[Any], predictions: Sequence[np.ndarray]
    ) -> list[tuple]:
        """Merge windows into (word_id, offsets, tag_id) tuples, splitting each overlap in half."""
        tokens: list[tuple] = []
        for window, tag_ids in zip(windows, predictions):
            rows = zip(window.word_ids, window.offsets, tag_ids.tolist())
            word_tokens = [row for row in rows if row[0] is not None]
            if tokens:
                half_overlap = self._overlap // 2
                tokens[len(tokens) - half_overlap :] = word_tokens[
                    self._overlap - half_overlap :
                ]
            else:
                tokens = word_tokens
        return tokens

    def _spans(self, text: str, tokens: list[tuple]) -> list[Span]:
        """Merge tagged words into entity spans. Each word uses the tag of its first subword."""
        spans: list[list] = []
        label, prev_word_id = "", None
        for word_id, (start, end), tag_id in tokens:
            if word_id != prev_word_id:
                prefix, _, new_label = self._tags[tag_id].partition("-")
                if new_label and (prefix == "B" or new_label != label):
                    spans.append([start, end, new_label])
                label, prev_word_id = new_label, word_id
            if label:
                spans[-1][1] = end
        return [(text[start:end], label, start + 1) for start, end, label in spans]


def chat_model(
    url: str,
    name: str,
    key_variable: str | None = None,
    timeout: float = 120,
    retries: int = 6,
) -> Model:
    """Return a model that sends prompts to a chat-completions endpoint.

    The API key is read from the executor's environment variable `key_variable`, so it never appears
    in a query plan or log. Rate limits, server errors and connection failures are retried up to
    `retries` times with exponential backoff, since a task retry would repeat all its earlier calls.
    """
    headers = {"Content-Type": "application/json"}
    if key_variable:
        headers["Authorization"] = f"Bearer {os.environ[key_variable]}"

    def request_completion(prompt: str) -> str:
        body = json.dumps(
            {"model": name, "messages": [{"role": "user", "content": prompt}]}
        )
        request = Request(url, body.encode(), headers)
        attempt = 0
        while True:
            try:
                with urlopen(request, timeout=timeout) as response:
                    return json.load(response)["choices"][0]["message"]["content"]
            except OSError as error:
                if attempt == retries or not _is_retryable(error):
                    raise
            time.sleep(2**attempt)
            attempt += 1

    return lambda prompts: [request_completion(prompt) for prompt in prompts]


def _is_retryable(error: OSError) -> bool:
    return (
        not isinstance(error, HTTPError)
        or error.code in (408, 429)
        or error.code >= 500
    )
