"""Sentence scorers: a model trained on labelled texts, an adapter for a
user-supplied model and a native stand-in.

A scorer takes a frame with a ``sentence`` column and adds ``logits`` (array
of three doubles in class order); all other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sentiment import punctuation_logits
from ..session import ship_package

Scorer = Callable[[DataFrame], DataFrame]


def punctuation_scorer(sentences: DataFrame) -> DataFrame:
    """Stand-in scores from punctuation counts, computed in the JVM."""
    return sentences.withColumn("logits", punctuation_logits(F.col("sentence")))


class TrainedScorer:
    """Naive Bayes over hashed words and word pairs, counted in one pass.

    Word pairs let a denied word count differently. The model has a fixed
    size, and Spark ML fits and applies it without Python workers.
    """

    def __init__(self, model: PipelineModel):
        self.model = model

    @classmethod
    def fit(cls, texts: DataFrame, features: int = 1 << 14, smoothing: float = 1.0) -> TrainedScorer:
        """Fit on rows of ``text`` and ``label`` (1 positive, 0 neutral, -1 negative); rows lacking either don't count."""
        rows = (texts.filter("text is not null and label in (1, 0, -1)")
                .select(F.col("text").alias("sentence"), (1 - F.col("label")).cast("double").alias("class_index")))
        return cls(Pipeline(stages=[
            RegexTokenizer(inputCol="sentence", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="word_counts", numFeatures=features, binary=True),
            HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=features, binary=True),
            VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
            NaiveBayes(labelCol="class_index", smoothing=smoothing),
        ]).fit(rows))

    @classmethod
    def load(cls, path: str) -> TrainedScorer:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    def __call__(self, sentences: DataFrame) -> DataFrame:
        kept = F.struct(*sentences.columns).alias("row")
        scored = self.model.transform(sentences.select(kept, F.coalesce("sentence", F.lit("")).alias("sentence")))
        return scored.select("row.*", vector_to_array("rawPrediction").alias("logits"))


def windows(ids: list[int], max_length: int, cls_id: int, sep_id: int) -> list[list[int]]:
    """Cut token ids into consecutive model inputs of at most ``max_length``
    tokens, each framed by the classifier and separator tokens."""
    body = max_length - 2
    ids = ids or [sep_id]
    return [[cls_id, *ids[start:start + body], sep_id] for start in range(0, len(ids), body)]


class ModelScorer:
    """Score sentences with a model loaded once per Python worker.

    ``load`` runs on the worker and returns ``(encode, predict, cls_id,
    sep_id)``: ``encode`` maps a sentence to token ids and ``predict`` maps a
    padded id matrix and its attention mask to logits (one row per input,
    classes in order). A sentence longer than ``max_length`` tokens is scored
    in consecutive windows and the window logits are averaged, so the whole
    sentence counts, not only its start.
    """

    def __init__(self, load, max_length: int = 512, batch_size: int = 64):
        self.load = load
        self.max_length = max_length
        self.batch_size = batch_size

    def _score_batches(self):
        load, max_len, batch_size = self.load, self.max_length, self.batch_size

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            import numpy as np

            encode, predict, cls_id, sep_id = load()
            for pdf in batches:
                inputs, owner = [], []
                for row, text in enumerate(pdf["sentence"]):
                    for w in windows(encode(text or ""), max_len, cls_id, sep_id):
                        inputs.append(w)
                        owner.append(row)
                logits = np.zeros((len(pdf), 3))
                counts = np.zeros(len(pdf))
                for b in range(0, len(inputs), batch_size):
                    chunk = inputs[b:b + batch_size]
                    width = max(len(w) for w in chunk)
                    ids = np.zeros((len(chunk), width), dtype=np.int64)
                    mask = np.zeros_like(ids)
                    for k, w in enumerate(chunk):
                        ids[k, :len(w)] = w
                        mask[k, :len(w)] = 1
                    out = np.asarray(predict(ids, mask))
                    for k, row in enumerate(owner[b:b + batch_size]):
                        logits[row] += out[k, :3]
                        counts[row] += 1
                logits /= np.maximum(counts, 1)[:, None]
                result = pdf.copy()
                result["logits"] = [list(map(float, r)) for r in logits]
                yield result
        return run

    def __call__(self, sentences: DataFrame) -> DataFrame:
        ship_package(sentences.sparkSession)
        schema = T.StructType([*sentences.schema.fields, T.StructField("logits", T.ArrayType(T.DoubleType()))])
        return sentences.mapInPandas(self._score_batches(), schema)


class _OnnxLoader:
    """Loads an ONNX classifier and a ``tokenizers`` JSON file on a worker."""

    def __init__(self, model_path: str, tokenizer_path: str):
        self.model_path = model_path
        self.tokenizer_path = tokenizer_path

    def __call__(self):
        import numpy as np
        import onnxruntime
        from tokenizers import Tokenizer

        session = onnxruntime.InferenceSession(self.model_path)
        tokenizer = Tokenizer.from_file(self.tokenizer_path)
        names = {i.name for i in session.get_inputs()}

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        def predict(ids, mask):
            feed = {"input_ids": ids, "attention_mask": mask, "token_type_ids": np.zeros_like(ids)}
            return session.run(None, {k: v for k, v in feed.items() if k in names})[0]

        return (encode, predict, tokenizer.token_to_id("[CLS]") or 0, tokenizer.token_to_id("[SEP]") or 0)


class OnnxScorer(ModelScorer):
    """A three-class sequence classifier exported to ONNX, with its tokenizer."""

    def __init__(self, model_path: str, tokenizer_path: str, max_length: int = 512, batch_size: int = 64):
        super().__init__(_OnnxLoader(model_path, tokenizer_path), max_length, batch_size)
