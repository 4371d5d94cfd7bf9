"""Input tables in a mail data folder, each a Parquet file or folder with an explicit schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from mailtide.functions.features import FeatureSettings
from mailtide.functions.text import StopWords
from mailtide.models import MODEL_TYPES, Model
from mailtide.operators import mails
from mailtide.session import limit_arrow_batch_size
from mailtide.sources.lines import LINE_SCHEMA, read_parquet_stream
from mailtide.sources.model_store import ModelTable

MAIL_SCHEMA = (
    "mail_id bigint, batch_no int, subject string, message string, label_raw string"
)
SCHEMAS = {
    "train_lines": LINE_SCHEMA,
    "test_lines": LINE_SCHEMA,
    "delivered_lines": f"{LINE_SCHEMA}, delivery_no int",
    "train_mails": MAIL_SCHEMA,
    "test_mails": MAIL_SCHEMA,
    "stop_words": "word string, list_name string",
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Capped because stop word lists are serialised with every task and every saved model.
MAX_STOP_WORDS = 100_000


def read_stop_words(spark: SparkSession, path: str) -> StopWords:
    """Read the ``token`` and ``term`` stop word lists from a ``(word, list_name)`` table."""
    df = spark.read.schema(SCHEMAS["stop_words"]).parquet(path)
    rows = df.filter("word is not null").limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"{path} holds more than {MAX_STOP_WORDS:,} stop words")

    def get_words(list_name: str) -> tuple[str, ...]:
        return tuple(
            sorted({word for word, row_list_name in rows if row_list_name == list_name})
        )

    return StopWords(get_words("token"), get_words("term"))


def english_stop_words() -> StopWords:
    """Return Spark's English stop words for both passes, as a fallback when there is no table."""
    words = tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))
    return StopWords(words, words)


class Catalog:
    """Reads the tables at ``<folder>/<name>.parquet``, either raw or prepared as model input."""

    def __init__(self, spark: SparkSession, folder: str):
        limit_arrow_batch_size(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return read_parquet_stream(self.spark, self.path(name))

    @cached_property
    def settings(self) -> FeatureSettings:
        return FeatureSettings(read_stop_words(self.spark, self.path("stop_words")))

    @cached_property
    def saved_models(self) -> ModelTable:
        return ModelTable(
            self.spark, self.path("saved_models"), self.settings, exclusive=True
        )

    def current_models(self, *kinds: str) -> dict[str, Model]:
        return {
            version.model.kind: version.model
            for version in self.saved_models.current(*kinds)
        }

    def current_model(self, kind: str) -> Model:
        return self.current_models(kind)[kind]

    def untrained(self, kind: str) -> Model:
        return MODEL_TYPES[kind].untrained(self.settings.n_buckets)

    def valid_mails(self, name: str) -> DataFrame:
        return mails.valid_mails(self.table(name))

    def examples(self, name: str) -> DataFrame:
        return mails.examples(self.table(name))

    def mail_features(self, name: str) -> DataFrame:
        """Return valid mails, regardless of label, with a ``features`` column."""
        return mails.with_features(self.valid_mails(name), self.settings)

    def example_features(self, name: str) -> DataFrame:
        """Return valid mails labelled spam or ham, with a ``features`` column."""
        return mails.with_features(self.examples(name), self.settings)
