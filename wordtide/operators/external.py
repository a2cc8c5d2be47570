"""Document annotation with a user-supplied language model or service."""

from __future__ import annotations

import re
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from wordtide.functions.tags import NOUN, NUM, PUNCT, SUFFIXES_BY_TAG
from wordtide.operators.annotate import document_keys

ANNOTATION_SCHEMA = (
    "tokens array<struct<token:string,tag:string,begin_offset:int>>, "
    "polarity double, score double, magnitude double, "
    "entities array<struct<name:string,type:string,mentions:bigint>>, "
    "error string"
)

EMOTICON_WEIGHTS = {
    ":)": 0.5,
    "🎉": 0.75,
    "👍": 0.75,
    ":(": -0.5,
    "😢": -0.75,
    "👎": -0.75,
    "😡": -1.0,
}

Model = Callable[[str], Mapping[str, Any]]


def annotate_with_model(
    documents: DataFrame,
    model_factory: Callable[[], Model],
    *,
    attempts: int = 3,
    backoff_seconds: float = 0.2,
    retry_on: tuple[type[Exception], ...] = (OSError,),
    concurrency: int = 1,
    timeout_seconds: float | None = 60.0,
) -> DataFrame:
    """Annotate each ``text`` with a custom model, returning the columns of ``entities.annotate``.

    ``model_factory`` is called once per task, on the executor. It returns a callable that maps a
    text to a mapping with any of ``tokens``, ``polarity``, ``score``, ``magnitude`` and
    ``entities``. If the callable has a ``close`` method, it is called when the task ends. Each task
    runs up to ``concurrency`` calls at once, and texts are deduplicated within each Arrow batch.

    A call that exceeds ``timeout_seconds`` is abandoned with a ``TimeoutError`` but may keep
    running in the background. Exceptions in ``retry_on`` (by default, connection errors and
    timeouts) are retried with exponential backoff. If a text still fails, or its result does not
    match the schema, its row gets nulls and an ``error``, and the job continues. Spark may rerun a
    task, so calls must be idempotent.
    """
    if attempts < 1 or concurrency < 1:
        raise ValueError("attempts and concurrency must be at least 1")
    keys = document_keys(documents)
    annotation_schema = DataType.fromDDL(ANNOTATION_SCHEMA)
    arrow_type = to_arrow_type(annotation_schema)

    # Nested functions are pickled by value, so executors don't need this package installed.
    def call_with_timeout(model: Model, text: str) -> Mapping[str, Any]:
        if timeout_seconds is None:
            return model(text)
        future = Future()

        def call_model() -> None:
            try:
                future.set_result(model(text))
            except Exception as error:
                future.set_exception(error)

        # Threads can't be killed; use a daemon so a hung call blocks neither task nor worker.
        thread = threading.Thread(target=call_model, daemon=True)
        thread.start()
        thread.join(timeout_seconds)
        if not future.done():
            raise TimeoutError(f"no answer within {timeout_seconds} seconds")
        return future.result()

    def call_with_retries(model: Model, text: str) -> Mapping[str, Any]:
        for attempt in range(attempts - 1):
            try:
                return call_with_timeout(model, text)
            except retry_on:
                time.sleep(backoff_seconds * 2**attempt)
        return call_with_timeout(model, text)

    def try_annotate(model: Model, text: str) -> dict[str, Any]:
        try:
            return {**call_with_retries(model, text), "error": None}
        except Exception as error:
            return {"error": ascii(error)}

    def to_arrow_array(results: list[dict[str, Any]]) -> pa.Array:
        try:
            return pa.array(results, arrow_type)
        except Exception as error:
            if len(results) == 1:
                return pa.array([{"error": ascii(error)}], arrow_type)
            return pa.concat_arrays([to_arrow_array([result]) for result in results])

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_factory()
        try:
            with ThreadPoolExecutor(concurrency) as pool:
                map_fn = pool.map if concurrency > 1 else map
                for batch in batches:
                    texts = batch["text"].fill_null("").dictionary_encode()
                    results = map_fn(
                        partial(try_annotate, model), texts.dictionary.to_pylist()
                    )
                    records = to_arrow_array(list(results)).take(texts.indices)
                    columns = [*batch.select(keys).columns, *records.flatten()]
                    yield pa.record_batch(
                        columns, names=[*keys, *annotation_schema.names]
                    )
        finally:
            if hasattr(model, "close"):
                model.close()

    output_schema = StructType([*documents.select(*keys).schema, *annotation_schema])
    return documents.mapInArrow(annotate_batches, output_schema)


def _make_heuristic_model() -> Callable[[], Model]:
    """Create a model factory that needs no files or network, for examples and dry runs.

    The model uses simple heuristics: suffixes for tags, emoticons and emoji for sentiment, and
    sequences of capitalized words for entities. Like many services, it rejects blank text.
    """
    suffixes_by_tag = dict(SUFFIXES_BY_TAG)
    emoticon_weights = dict(EMOTICON_WEIGHTS)

    def infer_tag(token: str) -> str:
        if not token[0].isalnum():
            return PUNCT
        matching_tags = (
            tag
            for tag, suffixes in suffixes_by_tag.items()
            if token.lower().endswith(suffixes)
        )
        return NUM if token.isdigit() else next(matching_tags, NOUN)

    def annotate(text: str) -> Mapping[str, Any]:
        if not text.strip():
            raise ValueError("the text is blank")
        tokens, offset = [], 0
        for token in re.findall(r"https?://\S+|\w+(?:'\w+)*|\s+|\S", text):
            if not token.isspace():
                tokens.append(
                    {"token": token, "tag": infer_tag(token), "begin_offset": offset}
                )
            offset += len(token.encode("utf-16-le")) // 2
        weights = [
            weight
            for emoticon, weight in emoticon_weights.items()
            for _ in range(text.count(emoticon))
        ]
        entity_counts = Counter(re.findall(r"\b[A-Z]\w+(?: [A-Z]\w+)+", text))
        magnitude = float(sum(map(abs, weights)))
        return {
            "tokens": tokens,
            "polarity": sum(weights) / magnitude if weights else 0.0,
            "score": sum(weights) / len(weights) if weights else 0.0,
            "magnitude": magnitude,
            "entities": [
                {"name": name, "type": "OTHER", "mentions": mentions}
                for name, mentions in sorted(entity_counts.items())
            ],
        }

    return lambda: annotate


open_surface_model = _make_heuristic_model()
