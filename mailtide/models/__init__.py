"""The four incremental models and their multiclass variants."""

from mailtide.models.base import Model
from mailtide.models.kmeans import KMeans
from mailtide.models.linear_svm import LinearSvm
from mailtide.models.multiclass import OneVsRestSvm, OpenBayes, SoftmaxNetwork
from mailtide.models.naive_bayes import NaiveBayes
from mailtide.models.network import Network

MODEL_TYPES: dict[str, type[Model]] = {
    model_type.kind: model_type
    for model_type in (NaiveBayes, LinearSvm, Network, KMeans)
}
CLASSIFIER_KINDS = tuple(
    kind for kind, type_ in MODEL_TYPES.items() if type_.needs_labels
)
STORED_TYPES = MODEL_TYPES | {
    model_type.kind: model_type
    for model_type in (OpenBayes, OneVsRestSvm, SoftmaxNetwork)
}

__all__ = [
    "CLASSIFIER_KINDS",
    "MODEL_TYPES",
    "STORED_TYPES",
    "KMeans",
    "LinearSvm",
    "Model",
    "NaiveBayes",
    "Network",
    "OneVsRestSvm",
    "OpenBayes",
    "SoftmaxNetwork",
]
