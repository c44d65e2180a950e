"""Tone classifiers. Each reads the ``model_text`` column and adds ``tone_scores``, an array of (label, score)."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import literal
from scorevane.functions.tone import TONE_SCORES_SCHEMA, TONES
from scorevane.operators.layout import create_names_df
from scorevane.sources import files

Classifier = Callable[[DataFrame], DataFrame]

# Texts are truncated to MAX_TOKENS tokens. The batch size applies only to the pretrained classifier.
MAX_TOKENS = 256
INFERENCE_BATCH_SIZE = 32

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
# The ONNX format's size limit for a single-file model.
MAX_MODEL_BYTES = 2**31

NUM_HASH_FEATURES = 2**16
SMOOTHING = 1.0

_SCORES_TYPE = pa.list_(pa.struct({"label": pa.string(), "score": pa.float64()}))


def _with_term_frequencies(rows: DataFrame) -> DataFrame:
    tokens_expr = rf"slice(regexp_extract_all(lower(model_text), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0), 1, {MAX_TOKENS})"
    hashing_tf = HashingTF(
        inputCol="_tokens",
        outputCol="_words",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(rows.withColumn("_tokens", F.expr(tokens_expr)))


@dataclass(frozen=True)
class LearnedClassifier:
    """Naive Bayes over hashed tokens. Training takes a single aggregation, and inference needs no Python UDF."""

    model: NaiveBayesModel

    @classmethod
    def fit(cls, labeled_df: DataFrame) -> "LearnedClassifier":
        """Train on rows with ``model_text`` and a ``tone_label`` from ``TONES``."""
        # Add one empty text per tone so that tones with no training examples stay in the model.
        placeholders_df = create_names_df(
            labeled_df.sparkSession, TONES, "tone_label"
        ).selectExpr("'' AS model_text", "tone_label")
        label_expr = (
            f"double(array_position({literal(TONES)}, tone_label) - 1) AS label"
        )
        train_df = (
            labeled_df.select(*placeholders_df.columns)
            .union(placeholders_df)
            .selectExpr("model_text", label_expr)
        )
        estimator = NaiveBayes(
            featuresCol="_words",
            probabilityCol="_shares",
            predictionCol="",
            rawPredictionCol="",
            smoothing=SMOOTHING,
        )
        return cls(estimator.fit(_with_term_frequencies(train_df)))

    def __call__(self, rows: DataFrame) -> DataFrame:
        scored_df = self.model.transform(_with_term_frequencies(rows)).withColumn(
            "_shares", vector_to_array(F.col("_shares"))
        )
        scores = F.expr(
            f"CAST(arrays_zip({literal(TONES)}, _shares) AS {TONE_SCORES_SCHEMA})"
        )
        return scored_df.withColumn("tone_scores", scores).drop(
            "_tokens", "_words", "_shares"
        )


@dataclass(frozen=True)
class PretrainedClassifier:
    """A sequence classifier exported to ONNX. Executors need ``onnxruntime`` and ``tokenizers``.

    ``folder`` contains ``model.onnx``, ``tokenizer.json`` and a ``config.json`` whose ``id2label`` gives the
    class labels. The files are broadcast, and each task loads the model once.
    """

    folder: str
    max_tokens: int = MAX_TOKENS

    def __call__(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        max_tokens = self.max_tokens
        artifacts = [
            files.read_bytes(spark, f"{self.folder}/{name}", MAX_MODEL_BYTES)
            for name in MODEL_FILES
        ]
        broadcast_artifacts = spark.sparkContext.broadcast(artifacts)

        @F.arrow_udf(TONE_SCORES_SCHEMA)
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            onnx_model = _OnnxModel(*broadcast_artifacts.value, max_tokens)
            for texts in batches:
                yield onnx_model.scores(texts.fill_null("").to_pylist())

        return rows.withColumn("tone_scores", classify("model_text"))


class _OnnxModel:
    """A loaded ONNX model with its tokenizer."""

    def __init__(self, model: bytes, tokenizer: bytes, config: bytes, max_tokens: int):
        import onnxruntime
        from tokenizers import Tokenizer

        model_config = json.loads(config)
        self.labels = [
            model_config["id2label"][key]
            for key in sorted(model_config["id2label"], key=int)
        ]
        self.pad_id = model_config.get("pad_token_id") or 0
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(max_tokens)
        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            model, options, ["CPUExecutionProvider"]
        )

    def scores(self, texts: list[str]) -> pa.Array:
        """Return the class probabilities of each text. Texts are batched by length to minimize padding."""
        token_ids = [self.tokenizer.encode(text).ids for text in texts]
        length_order = np.argsort([len(ids) for ids in token_ids], kind="stable")
        logits = np.empty((len(texts), len(self.labels)))
        for start in range(0, len(texts), INFERENCE_BATCH_SIZE):
            batch_indices = length_order[start : start + INFERENCE_BATCH_SIZE]
            logits[batch_indices] = self._logits(
                [token_ids[index] for index in batch_indices]
            )
        probabilities = np.exp(logits - logits.max(axis=1, keepdims=True))
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        return pa.array(
            [list(zip(self.labels, row)) for row in probabilities.tolist()],
            _SCORES_TYPE,
        )

    def _logits(self, token_ids: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in token_ids])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.full(mask.shape, self.pad_id, np.int64)
        input_ids[mask] = [token_id for ids in token_ids for token_id in ids]
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": 0 * input_ids,
        }
        return self.session.run(
            None, {spec.name: inputs[spec.name] for spec in self.session.get_inputs()}
        )[0]
